"""Bounded-size summaries: mergeable distinct counts, approximate quantiles and heavy hitters."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    row_number,
    when,
    xxhash64,
)

from chaintape.schemas import CONTRACT_KEY

# 2^14 registers take 8 KB and give a standard error of about 0.8%.
HLL_PRECISION = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_contract_sketches(snapshots: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of ``quoted`` and ``traded`` contracts."""
    contract_hash = xxhash64(*CONTRACT_KEY)
    return snapshots.groupBy("download_date").agg(
        hll_sketch_agg(contract_hash, HLL_PRECISION).alias("quoted"),
        hll_sketch_agg(when(expr("volume > 0"), contract_hash), HLL_PRECISION).alias(
            "traded"
        ),
    )


def estimate_contracts_per_day(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct contracts quoted, traded and traded to date for each day.

    The unpartitioned window processes only one row per day.
    """
    cumulative_sketch = hll_union_agg("traded").over(Window.orderBy("download_date"))
    return sketches.select(
        "download_date",
        hll_sketch_estimate("quoted").alias("quoted"),
        hll_sketch_estimate("traded").alias("traded"),
        hll_sketch_estimate(cumulative_sketch).alias("traded_to_date"),
    )


def estimate_contracts_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct contracts quoted and traded over an inclusive date range."""
    return sketches.filter(col("download_date").between(start_date, end_date)).agg(
        hll_sketch_estimate(hll_union_agg("quoted")).alias("quoted"),
        hll_sketch_estimate(hll_union_agg("traded")).alias("traded"),
    )


def stage_percentiles(timings: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 duration in seconds per crawl stage and hour of day."""
    grouped = timings.groupBy("stage", F.hour("download_ts").alias("hour_of_day"))
    summary = grouped.agg(
        count("*").alias("timings"),
        percentile_approx("elapsed_s", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return summary.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50_s", "q[1] AS p95_s", "q[2] AS p99_s"
    )


def volume_distribution(snapshots: DataFrame) -> DataFrame:
    """Estimate quantiles of positive contract volume between consecutive pulls, per day and hour."""
    hour = F.hour("download_ts").alias("hour_of_day")
    grouped = snapshots.filter("volume > 0").groupBy("download_date", hour)
    summary = grouped.agg(
        count("*").alias("row_count"),
        F.max("volume").alias("max_volume"),
        percentile_approx("volume", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return summary.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def find_heavy_hitter_contracts(
    snapshots: DataFrame, min_share: float = 0.1
) -> DataFrame:
    """Find contracts with at least ``min_share`` of their symbol's volume over the whole history.

    At most k = ceil(1 / min_share) contracts per symbol qualify, so each task emits only its top k
    per symbol. This bounds the shuffle by symbol as a sketch would, while keeping volumes exact.
    """
    contract_volumes = (
        snapshots.filter("volume > 0")
        .groupBy(*CONTRACT_KEY)
        .agg(F.sum("volume").alias("volume"))
    )
    symbol_totals = contract_volumes.groupBy("symbol").agg(
        F.sum("volume").alias("symbol_volume")
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("volume"))
    return (
        contract_volumes.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= math.ceil(1 / min_share))
        .join(symbol_totals, "symbol")
        .filter(f"volume >= symbol_volume * CAST({min_share} AS DECIMAL(10, 9))")
        .selectExpr(*CONTRACT_KEY, "volume AS estimated_volume", "symbol_volume")
    )
