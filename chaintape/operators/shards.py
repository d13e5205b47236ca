"""Split symbol lists into shards, one per crawl worker, and report load, liveness and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lag,
    lit,
)

from chaintape.functions import clock
from chaintape.operators import symbol_lists
from chaintape.operators.crawl import IS_PULL_TIMER
from chaintape.operators.joins import lookup
from chaintape.operators.numbering import number_rows
from chaintape.schemas import DATED_PULL_KEY, SYMBOL_DAY_KEY
from chaintape.settings import GRID, SESSION, SHARD_SIZE, BucketGrid, TradingSession

SHARD_DAY_KEY = ["download_date", "shard"]


def assign_shards(
    lists: DataFrame, shard_size: int = SHARD_SIZE, shard: int | None = None
) -> DataFrame:
    """Split each list's distinct symbols into contiguous shards, optionally keeping one ``shard``.

    Shards are equal-width, right-closed bins of list position. Unlike ``ntile``, which puts larger
    bins first, this spreads them out: ten symbols with a shard size of three give 3, 2, 2, 3.
    """
    return _bin_by_position(lists, _shard_count_expr("list_size", shard_size), shard)


def attach_shards(
    df: DataFrame, lists: DataFrame, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Add each row's ``shard`` from the latest list. Unlisted symbols get a null shard."""
    assignments = assign_shards(symbol_lists.get_latest_list(lists), shard_size)
    return lookup(df, assignments.select("symbol", "shard"), ["symbol"], "left")


def get_daily_shards(
    df: DataFrame,
    lists: DataFrame,
    shard_size: int = SHARD_SIZE,
    shard: int | None = None,
) -> DataFrame:
    """Return the effective list's symbols and shards for each ``download_date`` in ``df``."""
    effective_dates = broadcast(symbol_lists.get_effective_list_dates(df, lists))
    assignments = assign_shards(lists, shard_size, shard).join(
        effective_dates, "list_date"
    )
    return assignments.select(*SYMBOL_DAY_KEY, "shard")


def get_worker_symbols(
    df: DataFrame, lists: DataFrame, worker: int, num_workers: int
) -> DataFrame:
    """Like ``get_daily_shards``, for one ``worker`` when each list has ``num_workers`` shards."""
    if not 0 <= worker < num_workers:
        raise ValueError(f"worker must be from 0 to {num_workers - 1}")
    effective_dates = broadcast(symbol_lists.get_effective_list_dates(df, lists))
    return (
        _bin_by_position(lists, str(num_workers), worker)
        .join(effective_dates, "list_date")
        .select(*SYMBOL_DAY_KEY, "shard")
    )


def shard_load(
    snapshots: DataFrame, lists: DataFrame, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Compute each symbol's share of its shard's rows per day. Unlisted symbols form one group."""
    counts = snapshots.groupBy(*SYMBOL_DAY_KEY).agg(F.count("*").alias("row_count"))
    sharded_counts = attach_shards(counts, lists, shard_size).fillna({"shard": -1})
    shard_totals = sharded_counts.groupBy(*SHARD_DAY_KEY).agg(
        F.sum("row_count").alias("shard_rows")
    )
    return lookup(sharded_counts, shard_totals, SHARD_DAY_KEY).selectExpr(
        *SYMBOL_DAY_KEY,
        "nullif(shard, -1) AS shard",
        "row_count",
        "shard_rows",
        "row_count / shard_rows AS row_share",
    )


def shard_liveness(
    snapshots: DataFrame,
    lists: DataFrame,
    shard_size: int = SHARD_SIZE,
    grid: BucketGrid = GRID,
) -> DataFrame:
    """Count the symbols pulled per shard and time bucket; zero means the worker was down.

    Zero-volume pulls count too, which distinguishes a worker outage from a lack of trading.
    """
    pulls = snapshots.select(*DATED_PULL_KEY).distinct()
    seen_buckets = pulls.groupBy(*SYMBOL_DAY_KEY).agg(
        collect_set(grid.index()).alias("seen")
    )
    return (
        get_daily_shards(snapshots, lists, shard_size)
        .join(seen_buckets, SYMBOL_DAY_KEY, "left")
        .withColumn("bucket", grid.every_index())
        .groupBy(*SHARD_DAY_KEY, grid.label().alias("bucket_start"))
        .agg(expr("count_if(array_contains(seen, bucket)) AS symbols_seen"))
        .selectExpr("*", "symbols_seen = 0 AS is_dead")
    )


def find_shard_outages(
    snapshots: DataFrame,
    lists: DataFrame,
    shard_size: int = SHARD_SIZE,
    session: TradingSession = SESSION,
    tolerance: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Find gaps longer than ``tolerance`` in each shard's pulls during session hours."""
    # An outage cannot fit in a tolerance-sized bucket, so only its first and last pull are needed.
    bucket_bounds = (
        snapshots.filter(session.within_hours())
        .groupBy(
            *SYMBOL_DAY_KEY,
            clock.time_bucket_index("download_ts", tolerance).alias("slot"),
        )
        .agg(
            F.min("download_ts").alias("first_ts"),
            F.max("download_ts").alias("last_ts"),
        )
    )
    session_start = clock.timestamp_at("download_date", session.start)
    session_end = clock.timestamp_at("download_date", session.end)
    shard_day_window = Window.partitionBy(*SHARD_DAY_KEY).orderBy("end_ts")
    return (
        get_daily_shards(snapshots, lists, shard_size)
        .join(bucket_bounds, SYMBOL_DAY_KEY, "left")
        .withColumn(
            "end_ts", explode(array(session_start, "first_ts", "last_ts", session_end))
        )
        .filter("end_ts IS NOT NULL")
        .select(
            *SHARD_DAY_KEY,
            lag("end_ts").over(shard_day_window).alias("start_ts"),
            "end_ts",
        )
        .withColumn("outage_s", clock.seconds_between("start_ts", "end_ts"))
        .filter(col("outage_s") > tolerance.total_seconds())
        .withColumn("recovered", col("end_ts") < session_end)
    )


def with_crawl_costs(symbols: DataFrame, timings: DataFrame) -> DataFrame:
    """Add ``cost_s``, each symbol's mean seconds per pull, defaulting to the overall mean."""
    pull_timings = timings.filter(IS_PULL_TIMER)
    # Decimal sums do not depend on the order of addition, so equal costs stay equal between runs.
    exact_sum_expr = "CAST(try_sum(try_cast(elapsed_s AS DECIMAL(28, 15))) AS DOUBLE)"
    mean_cost = expr(
        f"if(max(elapsed_s) < 1e12, {exact_sum_expr} / count(*), avg(elapsed_s))"
    )
    costs = symbols.join(
        pull_timings.groupBy("symbol").agg(mean_cost.alias("cost_s")), "symbol", "left"
    )
    return costs.withColumn(
        "cost_s", coalesce("cost_s", pull_timings.agg(mean_cost).scalar(), lit(0.0))
    )


def balance_shards(
    lists: DataFrame, timings: DataFrame, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Assign the latest list's symbols to shards in snake order by descending crawl time.

    Each symbol in a round costs at least as much as any in the next, so no shard's total cost
    exceeds another's by more than its most expensive symbol. Shard sizes differ by at most one.
    """
    costs = with_crawl_costs(symbol_lists.get_latest_list(lists), timings)
    ranked = number_rows(costs, ["list_date"], [desc("cost_s"), "symbol"])
    count = _shard_count_expr("group_size", shard_size)
    offset_expr = f"position % (2 * {count})"
    shard_expr = f"least({offset_expr}, 2 * {count} - 1 - {offset_expr})"
    return ranked.selectExpr("symbol", "cost_s", f"{shard_expr} AS shard")


def _bin_by_position(lists: DataFrame, count: str, shard: int | None) -> DataFrame:
    shard_expr = (
        f"if(list_pos = 0, 0, (list_pos * {count} - 1) div greatest(list_size - 1, 1))"
    )
    positions = symbol_lists.with_positions(symbol_lists.members(lists))
    assignments = positions.selectExpr(
        "list_date", "symbol", "list_pos", f"{shard_expr} AS shard"
    )
    return assignments if shard is None else assignments.filter(col("shard") == shard)


def _shard_count_expr(symbol_count_col: str, shard_size: int) -> str:
    if shard_size < 1:
        raise ValueError("shard_size must be at least 1")
    return f"(({symbol_count_col} - 1) div {shard_size} + 1)"
