"""Number rows and days without shuffling an entire group into one partition."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from chaintape.sources.scratch import materialize

# Sorting this many full quote rows takes about 250 MB of task memory.
ROWS_PER_PARTITION = 500_000


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    block: Column | None = None,
    weight: str = "1",
) -> DataFrame:
    """Add ``group_size`` and a zero-based ``position`` within each group, sorted by ``order_cols``.

    Each row occupies ``weight`` positions. Rows are numbered per block, and only block sizes are
    gathered in one task. ``block`` must be non-decreasing in sort order. If omitted, even range
    partitions serve as blocks, materialized because their sampled bounds may change on recomputation.
    """
    if block is None:
        partitioned = rows.repartitionByRange(*group_cols, *order_cols)
        rows_with_block = materialize(
            partitioned.withColumn("_block", spark_partition_id())
        )
    else:
        rows_with_block = rows.withColumn("_block", block)
    block_key = [*group_cols, "_block"]
    group_window = Window.partitionBy(*group_cols)
    block_sizes = rows_with_block.groupBy(*block_key).agg(
        expr(f"sum({weight}) AS _size")
    )
    offsets = block_sizes.withColumns(
        {
            "_end": F.sum("_size").over(group_window.orderBy("_block")),
            "group_size": F.sum("_size").over(group_window),
        }
    )
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = expr(f"sum({weight})").over(running_window) + expr(
        f"_end - _size - ({weight})"
    )
    numbered = rows_with_block.join(offsets, block_key).withColumn("position", position)
    return numbered.drop("_block", "_size", "_end")


def repartition_by_range(
    rows: DataFrame, order_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition about ``row_count`` rows by ``order_cols`` so each task can sort in memory.

    If the session's shuffle partition count is sufficient, Spark may still coalesce small partitions.
    """
    num_partitions = math.ceil(row_count / ROWS_PER_PARTITION)
    if num_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return rows.repartitionByRange(*order_cols)
    return rows.repartitionByRange(num_partitions, *order_cols)


def assign_chunks(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    chunk_size: int,
    exact: bool = False,
) -> tuple[DataFrame, int]:
    """Add ``stretch``, a chunk ID per ``chunk_size`` sorted rows, and also return the chunk count.

    Each group starts a new chunk. Boundaries come from key counts, so the rows are not shuffled and
    only one key per chunk is collected. Equal keys are never split: a boundary among them moves to
    their first row, or is dropped if chunks must be ``exact`` multiples of ``chunk_size``.
    """
    key_cols = [*group_cols, *order_cols]
    boundaries = _find_chunk_boundaries(rows, group_cols, order_cols, chunk_size)
    if exact:
        boundaries = boundaries.filter(f"position % {chunk_size} = 0")
    # Cast to string so timestamps round-trip through Python without time zone conversion.
    string_keys = boundaries.orderBy(*key_cols).select(
        *(col(name).cast("string") for name in key_cols)
    )
    split_points = [row.asDict() for row in string_keys.collect()[1:]]
    bounds = from_json(
        lit(json.dumps(split_points)), ArrayType(string_keys.schema.toNullable())
    )
    bounds = bounds.cast(ArrayType(rows.select(*key_cols).schema.toNullable()))
    chunk_id = col("stretch")
    chunked = rows.withColumn("stretch", lit(0))
    for step in (1 << bit for bit in reversed(range(len(split_points).bit_length()))):
        is_at_or_after_bound = get(bounds, chunk_id + step - 1) <= struct(*key_cols)
        chunked = chunked.withColumn(
            "stretch", when(is_at_or_after_bound, chunk_id + step).otherwise(chunk_id)
        )
    return chunked, len(split_points) + 1


def _find_chunk_boundaries(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    chunk_size: int,
) -> DataFrame:
    """Return the key of every ``chunk_size``-th row per group, with that key's first ``position``.

    Rows are counted by the first sort column, and by the others only where a boundary falls.
    """
    has_boundary = f"pmod(-position, {chunk_size}) < _rows"
    row_count = count("*").alias("_rows")
    key_prefix = struct(*group_cols, order_cols[0]).alias("_tie")
    prefix_positions = number_rows(
        rows.groupBy(*group_cols, order_cols[0]).agg(row_count),
        group_cols,
        order_cols[:1],
        weight="_rows",
    )
    boundary_prefixes = prefix_positions.filter(has_boundary).select(
        key_prefix, col("position").alias("_before")
    )
    candidates = rows.select(*group_cols, *order_cols, key_prefix).join(
        broadcast(boundary_prefixes), "_tie"
    )
    key_positions = number_rows(
        candidates.groupBy(*candidates.columns).agg(row_count),
        ["_tie"],
        order_cols,
        weight="_rows",
    )
    return key_positions.withColumn("position", expr("_before + position")).filter(
        has_boundary
    )


def number_days(rows: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct dates with a zero-based ``day_no`` and the ``next_day`` in the data.

    The result has at most one row per calendar day, so it is safe to broadcast.
    """
    days = (
        rows.select(date_col)
        .distinct()
        .agg(sort_array(collect_list(date_col)).alias("days"))
    )
    numbered = days.selectExpr("days", f"posexplode(days) AS (day_no, {date_col})")
    return numbered.selectExpr(date_col, "day_no", "get(days, day_no + 1) AS next_day")
