"""Streaming aggregations: volume per bucket, page failure rates and a ledger of pulls.

State is kept in the tables themselves, so there is no watermark and late rows are always counted.
Each batch appends rows only for the affected keys; the ``read_`` functions return one row per key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window
from pyspark.sql.streaming import StreamingQuery

from chaintape.functions import clock
from chaintape.operators.activity import assign_buckets, label_buckets
from chaintape.operators.crawl import IS_PULL_TIMER, IS_REQUEST, PULL_KEY
from chaintape.operators.pages import IS_LOADED
from chaintape.operators.quotes import deduplicate_by_key, top_row_per_key
from chaintape.schemas import DATED_PULL_KEY, SYMBOL_DAY_KEY
from chaintape.settings import GRID, BucketGrid
from chaintape.sources import catalog
from chaintape.sources.tables import PullSpan, Table
from chaintape.streaming.journal import MergeOnReadTable
from chaintape.streaming.runtime import StreamRun

_PERIOD_KEY = ["period_date", "period_start", "kind"]


def start_bucket_totals(
    snapshots: DataFrame, table_path: str, run: StreamRun, grid: BucketGrid = GRID
) -> StreamingQuery:
    """Incrementally aggregate volume and row count per symbol and bucket as the history grows."""
    totals_table = _open_bucket_totals(snapshots.sparkSession, table_path)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        buckets = assign_buckets(batch, grid).groupBy(*SYMBOL_DAY_KEY, "bucket")
        totals = buckets.agg(
            F.sum("volume").alias("volume"), count("*").alias("row_count")
        )
        totals_table.add(label_buckets(totals, grid), batch_name)

    return run.each_named_batch(
        snapshots.select(*DATED_PULL_KEY, "volume"), process_batch
    )


def read_bucket_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the volume and row count per symbol, day and bucket."""
    return _open_bucket_totals(spark, table_path).read()


def start_failure_rates(
    loads: DataFrame,
    table_path: str,
    run: StreamRun,
    window_duration: timedelta = timedelta(minutes=60),
    every: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Track the failure rates of index and chain page loads over a sliding window."""
    rates_table = _open_failure_rates(loads.sparkSession, table_path)
    window_args = [
        f"{clock.to_micros(duration)} microseconds"
        for duration in (window_duration, every)
    ]

    def compute_rates(requests: DataFrame) -> DataFrame:
        return (
            requests.groupBy(
                window(clock.to_event_time("download_ts"), *window_args), "kind"
            )
            .agg(
                count("*").alias("loads"), count_if("has_failed").alias("failed_loads")
            )
            .withColumn("period_start", clock.from_event_time("window.start"))
            .selectExpr(
                "* EXCEPT (window)",
                "failed_loads / loads AS failure_rate",
                "CAST(period_start AS DATE) AS period_date",
            )
        )

    def process_batch(batch: DataFrame) -> None:
        nearby_events = _store_and_read_nearby_events(
            batch, table_path, ["load_id"], margin=window_duration
        )
        rates_table.add(
            compute_rates(nearby_events).join(
                compute_rates(batch), _PERIOD_KEY, "left_semi"
            )
        )

    requests = loads.filter(IS_REQUEST).selectExpr(
        "load_id", "download_ts", "kind", f"NOT {IS_LOADED} AS has_failed"
    )
    return run.each_batch(requests, process_batch)


def read_failure_rates(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the load count, failure count and failure rate per window and page kind."""
    return _open_failure_rates(spark, table_path).read().drop("period_date")


def start_pull_ledger(
    loads: DataFrame, timings: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain one record per pull from load and timer events; a timer event marks it finished.

    The streams are unioned and aggregated rather than joined, so a pull appears as soon as it is in
    either stream. A stream-stream outer join would delay it.
    """
    ledger_table = _open_pull_ledger(loads.sparkSession, table_path)

    def process_batch(batch: DataFrame) -> None:
        pulls = _store_and_read_nearby_events(
            batch, table_path, ["event_id", "is_load"]
        ).groupBy(*DATED_PULL_KEY)
        records = pulls.agg(
            count_if("is_load").alias("loads"),
            count_if("has_failed").alias("failed_loads"),
            F.sum("elapsed_s").alias("total_s"),
            expr("count(elapsed_s) > 0 AS finished"),
        )
        ledger_table.add(
            records.join(batch.select(*PULL_KEY).distinct(), PULL_KEY, "left_semi")
        )

    load_events = loads.selectExpr(
        *PULL_KEY,
        "true AS is_load",
        "load_id AS event_id",
        f"{IS_REQUEST} AND NOT {IS_LOADED} AS has_failed",
    )
    timer_events = timings.filter(f"{IS_PULL_TIMER} AND symbol IS NOT NULL").selectExpr(
        *PULL_KEY, "false AS is_load", "timing_id AS event_id", "elapsed_s"
    )
    return run.each_batch(
        load_events.unionByName(timer_events, allowMissingColumns=True), process_batch
    )


def read_pull_ledger(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the current record for each pull."""
    return _open_pull_ledger(spark, table_path).read().drop("download_date")


def _store_and_read_nearby_events(
    events: DataFrame,
    table_path: str,
    key_cols: Sequence[str],
    margin: timedelta = timedelta(0),
) -> DataFrame:
    """Append new events to a hidden table and read back their time span, padded by ``margin``."""
    unique_events = deduplicate_by_key(events, key_cols).withColumn(
        "download_date", col("download_ts").cast("date")
    )
    events_table = Table(
        events.sparkSession, f"{table_path}/_seen/events", unique_events.schema
    )
    span = PullSpan.of(events, margin)
    events_table.append_new(unique_events, key_cols, span)
    return events_table.read_span(span)


def _open_bucket_totals(spark: SparkSession, path: str) -> MergeOnReadTable:
    sum_exprs = [F.sum(name).alias(name) for name in ("volume", "row_count")]
    table = catalog.bucket_totals(spark, path)
    return MergeOnReadTable(
        table,
        lambda subtotals: subtotals.groupBy(*SYMBOL_DAY_KEY, "bucket_start").agg(
            *sum_exprs
        ),
    )


def _open_failure_rates(spark: SparkSession, path: str) -> MergeOnReadTable:
    table = catalog.failure_rates(spark, path)
    return MergeOnReadTable(
        table, lambda versions: top_row_per_key(versions, _PERIOD_KEY, ["loads"])
    )


def _open_pull_ledger(spark: SparkSession, path: str) -> MergeOnReadTable:
    table = catalog.pull_ledger(spark, path)
    return MergeOnReadTable(
        table,
        lambda versions: top_row_per_key(
            versions, DATED_PULL_KEY, ["loads", "total_s"]
        ),
    )
