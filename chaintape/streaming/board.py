"""A live quote board with the latest quote for each contract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from chaintape.functions import contracts
from chaintape.operators.quotes import VERSION_ORDER, top_row_with_aggregates
from chaintape.schemas import CONTRACT_KEY
from chaintape.sources import catalog
from chaintape.streaming.journal import MergeOnReadTable
from chaintape.streaming.runtime import StreamRun


def start_board(feed: DataFrame, board_path: str, run: StreamRun) -> StreamingQuery:
    """Upsert each micro-batch into the board by appending one row per contract in the batch.

    A contract's rows are merged by taking maxima, so upserts are idempotent and order-independent.
    The board table is the only state.
    """
    board = _open_board_log(feed.sparkSession, board_path)
    entries = feed.withColumns(
        {
            "day_volume": expr("greatest(cum_volume, 0)"),
            "expiration_month": contracts.expiration_month(),
        }
    )
    entries = entries.selectExpr(*board.table.schema.names)
    return run.each_batch(entries, lambda batch: board.add(_get_latest_entries(batch)))


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    """Return each contract's latest quote and its maximum cumulative volume on that day."""
    return (
        _open_board_log(spark, board_path)
        .read()
        .drop("download_date", "landed_ts", "expiration_month")
    )


def _open_board_log(spark: SparkSession, path: str) -> MergeOnReadTable:
    return MergeOnReadTable(catalog.board(spark, path), _get_latest_entries)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest_day_max_volume = "max(struct(download_date, day_volume)).day_volume AS high"
    latest = top_row_with_aggregates(
        entries, CONTRACT_KEY, ["download_ts", *VERSION_ORDER], latest_day_max_volume
    )
    return latest.drop("day_volume").withColumnRenamed("high", "day_volume")
