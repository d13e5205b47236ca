"""Queries that read, repair and compact the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from chaintape.operators import increments, quotes, sketches, symbol_lists
from chaintape.plans import collect, upkeep
from chaintape.schemas import READING_KEY
from chaintape.sources import catalog, scans
from chaintape.sources.dataset import Dataset
from chaintape.sources.scratch import new_scratch_path


def scan_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the latest day's snapshots for the symbols in the latest list."""
    dataset = Dataset(spark, sf_dir)
    (latest_date,) = dataset.snapshots.agg(F.max("download_date")).first()
    latest_list = symbol_lists.get_latest_list(dataset.lists)
    snapshots = scans.scan_snapshots(
        spark, dataset.path("option_snapshots"), latest_date, latest_list
    )
    contract_cols = ["expiration_date", "option_type", "strike"]
    value_cols = ["last_price", "volume", "underlying_price", "source_time"]
    return snapshots.select(
        "row_id", "download_date", *READING_KEY, *contract_cols, *value_cols
    )


def filter_trading_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the snapshots pulled during a trading session."""
    snapshots = quotes.filter_trading_session(Dataset(spark, sf_dir).snapshots)
    return snapshots.select("row_id", *READING_KEY, "volume")


def union_history_and_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the stored history with the pending feed rows."""
    dataset = Dataset(spark, sf_dir)
    value_cols = ["last_price", "volume", "cum_volume", "open_interest"]
    combined_df = quotes.union_quotes(dataset.snapshots, dataset.quotes)
    return combined_df.select(
        "row_id", "quote_id", "landed_ts", *READING_KEY, *value_cols
    )


def contract_volume_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the volume per contract and day."""
    return increments.contract_volume_baseline(Dataset(spark, sf_dir).snapshots)


def rebuild_volume_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fully recompute the history for the dates in the feed."""
    history = upkeep.rebuild_history(
        Dataset(spark, sf_dir).quotes, new_scratch_path(spark, "history")
    )
    return history.read().select(
        "quote_id", "download_date", *READING_KEY, "cum_volume", "volume"
    )


def repair_late_increments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the feed in arrival order, like the live collector, then repair the increments."""
    path = new_scratch_path(spark, "history")
    collect.append_increments(
        Dataset(spark, sf_dir).quotes, path, order=increments.ARRIVAL_ORDER
    )
    return upkeep.repair_increments(spark, path).drop("download_date")


def dedupe_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the deduplicated history and return the dropped duplicates."""
    return upkeep.dedupe_history(
        Dataset(spark, sf_dir).snapshots, new_scratch_path(spark, "history")
    )


def compact_unchanged_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a compacted history that omits unchanged snapshots."""
    table = upkeep.compact_history(
        Dataset(spark, sf_dir).snapshots, new_scratch_path(spark, "history")
    )
    value_cols = ["volume", "last_price", "bid", "ask"]
    return table.read().select(
        "row_id", *READING_KEY, *value_cols, "last_seen_ts", "row_count"
    )


def merge_closed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate three workers writing history, compact closed partitions and list their files."""
    snapshots = Dataset(spark, sf_dir).snapshots
    history = catalog.history(spark, new_scratch_path(spark, "history")).unsorted()
    for worker_id in range(3):
        history.write(snapshots.filter(pmod(F.hash("symbol"), lit(3)) == worker_id))
    return upkeep.compact_closed_partitions(spark, history.path)


def contract_master(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the contract master table from the history, then upsert the feed into it."""
    dataset = Dataset(spark, sf_dir)
    path = new_scratch_path(spark, "contracts")
    upkeep.upsert_contracts(dataset.snapshots, path, is_new=False)
    return (
        upkeep.upsert_contracts(dataset.quotes, path, is_new=True)
        .read()
        .drop("expiration_month")
    )


def approx_traded_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store daily contract sketches and estimate distinct counts from the sketches alone."""
    snapshots = Dataset(spark, sf_dir).snapshots
    table = upkeep.store_contract_sketches(
        snapshots, new_scratch_path(spark, "sketches")
    )
    return sketches.estimate_contracts_per_day(table.read())
