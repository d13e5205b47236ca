"""Linear regression of pull duration on the number of loaded pages and other loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chaintape.operators.crawl import IS_PULL_TIMER, PULL_KEY
from chaintape.operators.pages import IS_LOADED


def fit_crawl_time(loads: DataFrame, timings: DataFrame) -> DataFrame:
    """Return a single-row least-squares fit of pull duration (seconds) to the two load counts.

    With two predictors there is a closed-form solution, so the fit needs only one aggregation.
    The coefficients are null when the counts are constant or collinear.
    """
    load_counts = (
        loads.selectExpr(*PULL_KEY, "load_id", f"{IS_LOADED} AS is_loaded")
        .distinct()
        .groupBy(*PULL_KEY)
        .agg(expr("count_if(is_loaded) AS a"), expr("count_if(NOT is_loaded) AS b"))
    )
    durations = (
        timings.filter(IS_PULL_TIMER)
        .groupBy(*PULL_KEY)
        .agg(F.sum("elapsed_s").alias("y"))
    )
    moments = load_counts.join(durations, PULL_KEY).selectExpr(
        "count(*) AS pulls",
        "avg(a) AS mean_a",
        "avg(b) AS mean_b",
        "avg(y) AS mean_y",
        f"{_exact_covariance('a', 'a')} AS aa",
        f"{_exact_covariance('a', 'b')} AS ab",
        f"{_exact_covariance('b', 'b')} AS bb",
        "covar_pop(a, y) AS ay",
        "covar_pop(b, y) AS by",
        "if(min(y) < max(y), var_pop(y), NULL) AS yy",
    )
    determinant = "if(aa * bb - ab * ab > 1e-14 * aa * bb, aa * bb - ab * ab, NULL)"
    slopes = moments.selectExpr(
        "*",
        f"(ay * bb - by * ab) / {determinant} AS per_loaded_s",
        f"(by * aa - ay * ab) / {determinant} AS per_other_s",
    )
    return slopes.selectExpr(
        "pulls",
        "mean_y - per_loaded_s * mean_a - per_other_s * mean_b AS base_s",
        "per_loaded_s",
        "per_other_s",
        "try_divide(per_loaded_s * ay + per_other_s * by, yy) AS r_squared",
    )


def _exact_covariance(left: str, right: str) -> str:
    """Build covariance SQL for two counts, using integer sums so a constant yields exactly 0."""
    left, right = (f"CAST({name} AS DECIMAL(9, 0))" for name in (left, right))
    numerator = f"count(*) * sum({left} * {right}) - sum({left}) * sum({right})"
    return f"try_divide(CAST({numerator} AS DOUBLE), pow(count(*), 2))"
