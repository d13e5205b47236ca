"""Join helpers for large tables with potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

# Tens of megabytes, assuming rows with a few short columns.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Count a narrow, already materialized DataFrame and add a broadcast hint if it is small."""
    return broadcast(side) if side.count() <= MAX_BROADCAST_ROWS else side


def lookup(
    rows: DataFrame, side: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``side``, a lookup table with one row per key, mitigating key skew.

    Spark broadcasts ``side`` if its size is below the session's threshold. Otherwise, adaptive query
    execution splits skewed partitions, but only when no aggregate before or after the join shares
    its partitioning. Adding a hash of the key as an extra join column ensures that none does.
    """
    key_hash = xxhash64(*on)
    left = rows.withColumn("_digest", key_hash)
    right = side.withColumn("_digest", key_hash)
    return left.join(right, ["_digest", *on], how).drop("_digest")
