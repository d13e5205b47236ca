"""Publish the end-of-day analysis as tables partitioned by date."""

from datetime import date

from pyspark.sql import SparkSession

from chaintape.operators import activity
from chaintape.settings import GRID, SHARD_SIZE, BucketGrid
from chaintape.sources import catalog, scans
from chaintape.sources.scratch import create_scratch_folder, stage
from chaintape.sources.tables import Table


def publish_analysis(
    spark: SparkSession,
    history_path: str,
    lists_path: str,
    folder: str,
    day: date | None = None,
    shard_size: int = SHARD_SIZE,
    grid: BucketGrid = GRID,
) -> dict[str, Table]:
    """Write the ``pulls``, ``runs``, ``symbols`` and ``heatmap`` tables under ``folder``.

    The history is scanned once, for one day or all days, and only those partitions are overwritten.
    """
    lists = catalog.symbol_lists(spark, lists_path).read()
    snapshots = scans.scan_snapshots(spark, history_path, day)
    with create_scratch_folder(spark, "pulls") as scratch_dir:
        pulls = stage(
            activity.tag_volume_runs(activity.volume_by_pull(snapshots)), scratch_dir
        )
        results = {
            "pulls": pulls,
            "runs": activity.volume_runs(pulls),
            "symbols": activity.daily_report(pulls),
            "heatmap": activity.activity_heatmap(
                pulls, lists, shard_size=shard_size, grid=grid
            ),
        }
        tables = {}
        for name, df in results.items():
            tables[name] = Table(spark, f"{folder}/{name}", df.schema)
            tables[name].replace_partitions(df)
    return tables
