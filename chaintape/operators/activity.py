"""Intraday trading activity: volume per pull and bucket, heatmaps, daily totals and gaps.

Rows are pre-aggregated per pull or bucket before any window function, so heavily traded symbols
do not skew the window partitions.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    when,
)

from chaintape.functions import clock
from chaintape.functions.expressions import evaluate_once
from chaintape.operators.numbering import number_rows
from chaintape.operators.quotes import filter_by_day_and_symbols
from chaintape.operators.shards import attach_shards
from chaintape.schemas import CONTRACT_DAY_KEY, DATED_PULL_KEY, SYMBOL_DAY_KEY
from chaintape.settings import GRID, SHARD_SIZE, BucketGrid

SYMBOL_BUCKET_KEY = [*SYMBOL_DAY_KEY, "bucket"]

# Traded volume per row: null and negative increments are treated as zero.
TRADED_VOLUME_SQL = "greatest(volume, 0)"


def volume_by_pull(snapshots: DataFrame) -> DataFrame:
    """Return each pull's total ``volume`` (null if all values are null) and ``row_count``."""
    return snapshots.groupBy(*DATED_PULL_KEY).agg(
        F.sum("volume").alias("volume"), count("*").alias("row_count")
    )


def traded_volume_by_pull(snapshots: DataFrame) -> DataFrame:
    """Return each pull's traded ``volume``, which is never null or negative."""
    return snapshots.groupBy(*DATED_PULL_KEY).agg(
        expr(f"sum({TRADED_VOLUME_SQL}) AS volume")
    )


def assign_buckets(df: DataFrame, grid: BucketGrid = GRID) -> DataFrame:
    """Add the ``bucket`` index and drop rows outside the grid."""
    bucketed = df.withColumn("bucket", evaluate_once(grid.index()))
    return bucketed.filter(f"bucket BETWEEN 0 AND {grid.size - 1}")


def label_buckets(df: DataFrame, grid: BucketGrid = GRID) -> DataFrame:
    """Replace the ``bucket`` index with ``bucket_start``, preserving column order."""
    return df.withColumn("bucket", grid.label()).withColumnRenamed(
        "bucket", "bucket_start"
    )


def bucket_totals(snapshots: DataFrame, grid: BucketGrid = GRID) -> DataFrame:
    """Sum ``volume`` per symbol, day and bucket index."""
    return (
        assign_buckets(snapshots, grid)
        .groupBy(*SYMBOL_BUCKET_KEY)
        .agg(F.sum("volume").alias("volume"))
    )


def volume_by_bucket(snapshots: DataFrame, grid: BucketGrid = GRID) -> DataFrame:
    """Sum ``volume`` and count ``pulls`` per symbol, day and bucket."""
    buckets = assign_buckets(volume_by_pull(snapshots), grid).groupBy(
        *SYMBOL_BUCKET_KEY
    )
    totals = buckets.agg(F.sum("volume").alias("volume"), count("*").alias("pulls"))
    return label_buckets(totals, grid)


def pivot_buckets(
    buckets: DataFrame, value_col: str = "volume", grid: BucketGrid = GRID
) -> DataFrame:
    """Pivot ``value_col`` to one row per symbol and day, with one column per grid bucket."""
    pivoted = (
        buckets.groupBy(*SYMBOL_DAY_KEY)
        .pivot("bucket", list(range(grid.size)))
        .sum(value_col)
    )
    return pivoted.toDF(*SYMBOL_DAY_KEY, *grid.column_names)


def normalize_activity(buckets: DataFrame) -> DataFrame:
    """Add ``score``: the square root of the ratio of bucket volume to the symbol's daily peak.

    The square root keeps one spike from dominating the scale. Undefined scores are set to -1.
    """
    peaks = buckets.withColumn(
        "peak", F.max("volume").over(Window.partitionBy(*SYMBOL_DAY_KEY))
    )
    score = "if(volume >= 0 AND peak > 0, sqrt(volume / peak), -1D) AS score"
    return peaks.selectExpr("* EXCEPT (peak)", score)


def activity_heatmap(
    snapshots: DataFrame,
    symbol_lists: DataFrame,
    day: date | None = None,
    shard_size: int = SHARD_SIZE,
    grid: BucketGrid = GRID,
) -> DataFrame:
    """Build a symbol-by-bucket matrix of activity scores for one day or all days.

    ``row_no`` orders each day's symbols by their shard in the latest symbol list, with unlisted
    symbols last, so a failed worker appears as a contiguous block of -1.
    """
    scores = normalize_activity(
        bucket_totals(filter_by_day_and_symbols(snapshots, day), grid)
    )
    matrix = attach_shards(
        pivot_buckets(scores, "score", grid).fillna(-1.0), symbol_lists, shard_size
    )
    ranked = number_rows(matrix, ["download_date"], [asc_nulls_last("shard"), "symbol"])
    return ranked.selectExpr(
        *SYMBOL_DAY_KEY, "position + 1 AS row_no", *grid.column_names
    )


def feed_activity_scores(quotes: DataFrame, grid: BucketGrid = GRID) -> DataFrame:
    """Compute bucket volumes and scores directly from cumulative quotes, without stored history.

    Only a contract's maximum cumulative volume per bucket is used. Quotes before the grid starts
    set its initial high-water mark.
    """
    bucket_maxima = (
        quotes.withColumn("bucket", evaluate_once(greatest(grid.index(), lit(-1))))
        .filter(f"bucket < {grid.size}")
        .groupBy(*CONTRACT_DAY_KEY, "bucket")
        .agg(F.max("cum_volume").alias("high"))
    )
    window = Window.partitionBy(*CONTRACT_DAY_KEY).orderBy("bucket")
    high_water_mark = F.max("high").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = (
        bucket_maxima.withColumn("mark", high_water_mark)
        .filter("bucket >= 0")
        .groupBy(*SYMBOL_BUCKET_KEY)
        .agg(expr("sum(greatest(0, mark, high) - greatest(0, mark)) AS volume"))
    )
    return label_buckets(normalize_activity(buckets), grid)


def tag_volume_runs(pulls: DataFrame) -> DataFrame:
    """Add ``run_tag``, a run ID per symbol and day that increments at each pull with trades."""
    window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("download_ts")
    return pulls.withColumn("run_tag", expr("count_if(volume > 0)").over(window))


def volume_runs(tagged_pulls: DataFrame) -> DataFrame:
    """Aggregate tagged pulls per run, with the seconds between its trade and the next run's."""
    runs = tagged_pulls.groupBy(*SYMBOL_DAY_KEY, "run_tag").agg(
        count("*").alias("pulls"),
        F.min("download_ts").alias("start_ts"),
        F.max("download_ts").alias("end_ts"),
        expr(f"sum({TRADED_VOLUME_SQL}) AS volume"),
    )
    next_start = lead("start_ts").over(
        Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("run_tag")
    )
    gap = when(col("run_tag") > 0, clock.seconds_between("start_ts", "next_ts"))
    return (
        runs.withColumn("next_ts", next_start).withColumn("gap_s", gap).drop("next_ts")
    )


def daily_report(snapshots: DataFrame, day: date | None = None) -> DataFrame:
    """Report volume, pull counts and the min/max gap between traded pulls per symbol and day."""
    pulls = volume_by_pull(filter_by_day_and_symbols(snapshots, day))
    window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("download_ts")
    previous_trade = F.max("traded_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pulls.selectExpr("*", "if(volume > 0, download_ts, NULL) AS traded_ts")
        .withColumn("previous_ts", previous_trade)
        .withColumn("gap_s", clock.seconds_between("previous_ts", "traded_ts"))
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            F.sum("volume").alias("volume"),
            count("*").alias("pulls"),
            count("traded_ts").alias("traded_pulls"),
            F.min("gap_s").alias("min_gap_s"),
            F.max("gap_s").alias("max_gap_s"),
        )
    )


def intraday_volume_profile(snapshots: DataFrame, grid: BucketGrid = GRID) -> DataFrame:
    """Compute each symbol's traded volume distribution over all buckets, across all days."""
    traded = (
        bucket_totals(snapshots.filter("volume > 0"), grid)
        .groupBy("symbol", "bucket")
        .agg(expr("struct(sum(volume) AS volume, count(*) AS days) AS cell"))
        .groupBy("symbol")
        .agg(
            expr("map_from_entries(collect_list(struct(bucket, cell))) AS cells"),
            F.sum("cell.volume").alias("total"),
        )
    )
    zero_filled = traded.withColumn("bucket", grid.every_index()).selectExpr(
        "symbol",
        "bucket",
        "total",
        "coalesce(cells[bucket].volume, 0) AS volume",
        "coalesce(cells[bucket].days, 0) AS traded_days",
    )
    volume_shares = zero_filled.selectExpr(
        "* EXCEPT (total)",
        "volume / total AS volume_share",
        "sum(volume) OVER (PARTITION BY symbol ORDER BY bucket) / total AS running_share",
    )
    return label_buckets(volume_shares, grid)


def spread_volume_over_gaps(snapshots: DataFrame, grid: BucketGrid = GRID) -> DataFrame:
    """Compute bucket volumes by prorating each pull's volume over the time since the previous pull.

    This smooths the catch-up spike in the first pull after an outage.
    """
    width = clock.to_micros(grid.width)
    window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("finish")
    intervals = (
        assign_buckets(traded_volume_by_pull(snapshots), grid)
        .withColumn("finish", grid.offset())
        .withColumn("begin", lag("finish", default=0).over(window))
        .withColumn(
            "bucket", expr(f"explode(sequence(CAST(begin div {width} AS INT), bucket))")
        )
    )
    overlap = (
        f"least(finish, (bucket + 1) * {width}L) - greatest(begin, bucket * {width}L)"
    )
    prorated_volume = expr(f"sum(({overlap}) / (finish - begin) * volume) AS volume")
    return label_buckets(
        intervals.groupBy(*SYMBOL_BUCKET_KEY).agg(prorated_volume), grid
    )
