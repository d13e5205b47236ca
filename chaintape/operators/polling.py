"""Measure polling cadence, simulate slower polling and plan polling intervals per symbol."""

from collections.abc import Sequence
from datetime import time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    median,
    when,
)

from chaintape.functions import clock
from chaintape.operators import shards, symbol_lists
from chaintape.operators.activity import assign_buckets, traded_volume_by_pull
from chaintape.schemas import DATED_PULL_KEY, SYMBOL_DAY_KEY
from chaintape.settings import SHARD_SIZE, BucketGrid

HALF_HOUR_GRID = BucketGrid(time(9, 45), time(15, 45), timedelta(minutes=30))


def with_pull_gaps(pulls: DataFrame) -> DataFrame:
    """Add ``gap_s``, the seconds since the symbol's previous pull that day; null for its first."""
    symbol_day_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("download_ts")
    return (
        pulls.withColumn("previous_ts", lag("download_ts").over(symbol_day_window))
        .withColumn("gap_s", clock.seconds_between("previous_ts", "download_ts"))
        .drop("previous_ts")
    )


def pull_cadence(snapshots: DataFrame) -> DataFrame:
    """Return the pull count, first and last pull times, and gap statistics per symbol and day."""
    gaps = with_pull_gaps(snapshots.select(*DATED_PULL_KEY).distinct())
    return gaps.groupBy(*SYMBOL_DAY_KEY).agg(
        count("*").alias("pulls"),
        F.min("download_ts").alias("first_ts"),
        F.max("download_ts").alias("last_ts"),
        avg("gap_s").alias("mean_gap_s"),
        median("gap_s").alias("median_gap_s"),
        F.max("gap_s").alias("max_gap_s"),
    )


def simulate_slower_polling(
    snapshots: DataFrame, interval_minutes: Sequence[int] = (15, 30, 60)
) -> DataFrame:
    """Simulate downsampling each symbol to its first pull per interval, for each interval length.

    A dropped pull's volume is delayed until the next retained pull, or missed if none follows
    that day.
    """
    symbol_day_window = Window.partitionBy(*SYMBOL_DAY_KEY, "interval_min")
    bucket = expr("(hour(download_ts) * 60 + minute(download_ts)) div interval_min")
    is_first_in_bucket = ~bucket.eqNullSafe(
        lag(bucket).over(symbol_day_window.orderBy("download_ts"))
    )
    observed_volume_expr = "sum(if(delay_s >= 0, volume, 0))"
    return (
        traded_volume_by_pull(snapshots)
        .withColumn("interval_min", explode(lit(list(interval_minutes))))
        .withColumn("kept_ts", when(is_first_in_bucket, col("download_ts")))
        .withColumn(
            "seen_ts",
            F.min("kept_ts").over(symbol_day_window.orderBy(desc("download_ts"))),
        )
        .withColumn("delay_s", clock.seconds_between("download_ts", "seen_ts"))
        .groupBy("symbol", "interval_min")
        .agg(
            count("*").alias("pulls"),
            count("kept_ts").alias("kept_pulls"),
            expr("sum(if(delay_s > 0, volume, 0)) AS delayed_volume"),
            expr("sum(if(delay_s IS NULL, volume, 0)) AS missed_volume"),
            expr(
                f"try_divide(sum(volume * delay_s), {observed_volume_expr}) AS mean_delay_s"
            ),
        )
    )


def estimate_trade_rates(
    snapshots: DataFrame, grid: BucketGrid = HALF_HOUR_GRID
) -> DataFrame:
    """Estimate trades per second by symbol and bucket from the fraction of pulls with volume.

    A pull only shows whether any trade occurred since the previous pull, so this uses the
    estimator from Cho and Garcia-Molina, "Estimating frequency of change" (2003).
    """
    gaps = with_pull_gaps(
        assign_buckets(traded_volume_by_pull(snapshots), grid)
    ).filter("gap_s IS NOT NULL")
    return gaps.groupBy("symbol", "bucket").agg(
        count("*").alias("observed_pulls"),
        expr(
            "ln((count(*) + 0.5D) / (count_if(volume = 0) + 0.5D)) / avg(gap_s) AS trade_rate"
        ),
    )


def plan_update_frequency(
    snapshots: DataFrame,
    timings: DataFrame,
    lists: DataFrame,
    shard_size: int = SHARD_SIZE,
    grid: BucketGrid = HALF_HOUR_GRID,
    utilization: float = 0.8,
    min_interval: timedelta = timedelta(minutes=1),
    max_interval: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Recommend a polling interval in seconds for each listed symbol and time bucket.

    Every symbol is pulled at least once per ``max_interval``. Remaining worker capacity, up to
    ``utilization``, is allocated to extra pulls in proportion to sqrt(trade rate / crawl time),
    which minimises the mean delay in detecting a trade. Extra pulls are capped at the symbol's
    trade rate, and no interval is shorter than ``min_interval``.
    """
    shard_assignments = shards.assign_shards(
        symbol_lists.get_latest_list(lists), shard_size
    )
    symbol_buckets = (
        shards.with_crawl_costs(shard_assignments, timings)
        .withColumn("bucket", grid.every_index())
        .join(estimate_trade_rates(snapshots, grid), ["symbol", "bucket"], "left")
        .fillna({"observed_pulls": 0, "trade_rate": 0.0})
    )
    min_freq = 1 / max_interval.total_seconds()
    max_freq = 1 / min_interval.total_seconds()
    shard_window = "OVER (PARTITION BY shard, bucket)"
    spare_capacity_expr = (
        f"greatest({utilization}D - sum(cost_s * {min_freq}D) {shard_window}, 0)"
    )
    share_expr = f"try_divide(sqrt(trade_rate * cost_s), sum(sqrt(trade_rate * cost_s)) {shard_window})"
    extra_freq_expr = (
        f"least(try_divide({spare_capacity_expr} * {share_expr}, cost_s), trade_rate)"
    )
    schedule = symbol_buckets.selectExpr(
        "*", f"least({min_freq}D + {extra_freq_expr}, {max_freq}D) AS frequency"
    )
    return schedule.withColumn("period_start", grid.label()).selectExpr(
        "symbol",
        "period_start",
        "shard",
        "observed_pulls",
        "try_divide(1, trade_rate) AS trade_gap_s",
        "cost_s",
        "1 / frequency AS interval_s",
        "cost_s * frequency AS worker_share",
    )
