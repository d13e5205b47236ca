"""Maintenance jobs for the history table and the tables derived from it."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    input_file_name,
    lead,
    row_number,
    struct,
)

from chaintape.operators import history, increments, quotes, sketches
from chaintape.plans import collect
from chaintape.schemas import READING_KEY
from chaintape.sources import catalog
from chaintape.sources.scratch import materialize, create_scratch_folder, stage
from chaintape.sources.tables import Table, collect_partition_values

# About 100 MB of Parquet.
ROWS_PER_FILE = 2_000_000


def rebuild_history(feed: DataFrame, history_path: str) -> Table:
    """Recompute the feed's days from cumulative quotes and overwrite only those partitions."""
    table = catalog.history(feed.sparkSession, history_path)
    table.recover()
    snapshots = increments.volume_deltas(collect.FEED.stamp(feed), sort_by=table.order)
    table.unsorted().replace_partitions(snapshots)
    return table


def repair_increments(
    spark: SparkSession, history_path: str, day: date | None = None
) -> DataFrame:
    """Reassign volume misattributed because of late-arriving quotes, and return the corrections.

    Only partitions with corrections are rewritten.
    """
    table = catalog.history(spark, history_path)
    table.recover()
    pending_corrections = increments.late_corrections(
        quotes.filter_by_day_and_symbols(table.read(), day)
    )

    def apply_corrections(df: DataFrame) -> DataFrame:
        joined = df.join(
            corrections.drop("download_date"), ["quote_id", *READING_KEY], "left"
        )
        volume = coalesce("new_volume", "volume")
        return joined.withColumn("volume", volume).drop("old_volume", "new_volume")

    with create_scratch_folder(spark, "corrections") as scratch_dir:
        corrections = stage(pending_corrections, scratch_dir)
        table.rewrite(collect_partition_values(corrections), apply_corrections)
        return materialize(corrections)


def dedupe_history(snapshots: DataFrame, output_path: str) -> DataFrame:
    """Deduplicate snapshots by reading into a separate table and return the removed rows."""
    with create_scratch_folder(snapshots.sparkSession, "repeats") as scratch_dir:
        duplicates = stage(
            history.find_duplicate_snapshots(snapshots, scratch_dir), scratch_dir
        )
        deduplicated = snapshots.join(duplicates, ["row_id", *READING_KEY], "left_anti")
        catalog.history(snapshots.sparkSession, output_path).replace_partitions(
            deduplicated
        )
        return materialize(duplicates)


def compact_closed_partitions(
    spark: SparkSession,
    history_path: str,
    file_rows: int = ROWS_PER_FILE,
    day: date | None = None,
) -> DataFrame:
    """Compact all partitions except the latest into time-ordered files of ``file_rows`` rows.

    Partitions that are already compacted are skipped, so an interrupted run is safe to retry.
    Returns file statistics for all closed partitions, or only for ``day`` if given.
    """
    table = replace(catalog.history(spark, history_path), file_rows=file_rows)
    table.recover()
    closed_partitions = [
        name
        for name in table.partitions()[:-1]
        if day is None or name == day.isoformat()
    ]
    file_window = Window.partitionBy("download_date").orderBy("first")
    needs_compaction = expr(
        f"next IS NOT NULL AND (last > next OR row_count < {file_rows})"
    )
    file_stats = _compute_file_stats(table, closed_partitions).withColumn(
        "next", lead("first").over(file_window)
    )
    table.rewrite(
        collect_partition_values(file_stats.filter(needs_compaction)), lambda df: df
    )
    return _compute_file_stats(table, closed_partitions).select(
        "download_date",
        (row_number().over(file_window) - 1).alias("file_no"),
        "row_count",
        col("first.download_ts").alias("first_ts"),
        col("last.download_ts").alias("last_ts"),
        "volume",
    )


def _compute_file_stats(table: Table, days: list[str]) -> DataFrame:
    sort_key = struct(*table.sort_by)
    df = table.read(days).withColumn("file", input_file_name())
    return df.groupBy("download_date", "file").agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        count("*").alias("row_count"),
        F.sum("volume").alias("volume"),
    )


def compact_history(snapshots: DataFrame, output_path: str) -> Table:
    """Write only the snapshots with trades or changed values to a separate table."""
    table = catalog.compacted_history(snapshots.sparkSession, output_path)
    table.replace_partitions(history.compact_snapshots(snapshots))
    return table


def upsert_contracts(df: DataFrame, contracts_path: str, is_new: bool) -> Table:
    """Upsert the contracts in ``df`` into the contracts table, creating it if needed.

    Set ``is_new`` to True for a feed that is not stored yet, and to False for the history.
    """
    table = catalog.contracts(df.sparkSession, contracts_path)
    table.merge(
        materialize(history.summarize_contracts(df, is_new)), history.combine_sightings
    )
    return table


def store_contract_sketches(snapshots: DataFrame, sketches_path: str) -> Table:
    """Write each day's contract sketches, overwriting any existing partition for that day."""
    table = catalog.contract_sketches(snapshots.sparkSession, sketches_path)
    table.replace_partitions(sketches.build_contract_sketches(snapshots))
    return table
