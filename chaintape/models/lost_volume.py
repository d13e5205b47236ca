"""Full-day volume estimates for symbols whose pulls stopped before the end of the day."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, element_at, expr, lit, try_divide

from chaintape.operators.activity import (
    SYMBOL_BUCKET_KEY,
    TRADED_VOLUME_SQL,
    assign_buckets,
)
from chaintape.schemas import SYMBOL_DAY_KEY
from chaintape.settings import GRID, BucketGrid
from chaintape.sources.scratch import materialize


def estimate_lost_volume(
    snapshots: DataFrame,
    grid: BucketGrid = GRID,
    tolerance: float = 1e-9,
    max_iter: int = 100,
) -> DataFrame:
    """Estimate full-day volume, modelled as a level per symbol and day times a shared curve.

    ``covered`` counts the buckets through the day's last pull, and ``full_volume`` is the fitted
    level. Days with equal coverage affect the fit only through their sums, so a single pass over
    the history yields a ``grid.size`` by ``grid.size`` matrix for fitting the intraday curve.
    """
    daily_volumes = materialize(
        assign_buckets(snapshots, grid)
        .groupBy(*SYMBOL_BUCKET_KEY)
        .agg(expr(f"sum({TRADED_VOLUME_SQL}) AS volume"))
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            expr("max(bucket) + 1 AS covered"),
            F.sum("volume").alias("seen_volume"),
            expr("collect_list(struct(bucket, volume)) AS cells"),
        )
    )
    sums = (
        daily_volumes.selectExpr("covered", "inline(cells)")
        .groupBy("covered", "bucket")
        .sum("volume")
    )
    volumes = np.zeros((grid.size, grid.size))
    for covered, bucket, volume in sums.collect():
        volumes[covered - 1, bucket] = volume
    cumulative_shares = lit(
        fit_intraday_curve(volumes, tolerance, max_iter).cumsum().tolist()
    )
    level = try_divide("seen_volume", element_at(cumulative_shares, col("covered")))
    return daily_volumes.drop("cells").withColumn(
        "full_volume", coalesce(level, lit(0.0))
    )


def fit_intraday_curve(
    volumes: np.ndarray, tolerance: float, max_iter: int
) -> np.ndarray:
    """Fit bucket weights that sum to 1 by alternating level and weight updates until convergence.

    ``volumes[last, bucket]`` is the bucket's volume on the days covered through bucket ``last``.
    """
    weights = np.full(len(volumes), 1 / len(volumes))
    for _ in range(max_iter):
        levels = _safe_divide(volumes.sum(axis=1), weights.cumsum())
        bucket_exposure = levels[::-1].cumsum()[::-1]
        raw_weights = _safe_divide(volumes.sum(axis=0), bucket_exposure)
        previous_weights = weights
        weights = _safe_divide(raw_weights, raw_weights.sum())
        if np.abs(weights - previous_weights).max() <= tolerance:
            break
    return weights


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )
