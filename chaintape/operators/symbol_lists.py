"""Build dated symbol lists, find the effective list for a date and track membership changes.

Lists grow with the market, so they are never explicitly broadcast or numbered in a single task.
Only tables with one row per day are broadcast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    shiftright,
)

from chaintape.functions import markup, values
from chaintape.operators import pages
from chaintape.operators.numbering import number_days, number_rows
from chaintape.schemas import SYMBOL_DAY_KEY
from chaintape.settings import EXTRA_SYMBOLS

# Low bits dropped from an entry ID to get its block. IDs are unique, so block size is bounded.
_BLOCK_BITS = 16


def build_lists(
    listings: DataFrame, extra_symbols: Sequence[str] = EXTRA_SYMBOLS
) -> DataFrame:
    """Build a symbol list for each day with a valid listing page, appending ``extra_symbols``.

    A page is valid if its first two tables have a ``Symbol`` header. Only each URL's first valid
    fetch of the day is used. Entry IDs derive from the date and position, so they are deterministic.
    """
    symbol_expr = values.under_header("Symbol", "t.headers", "cells")
    members_expr = f"""CASE WHEN size(tables) = 2
                        AND forall(tables, t -> array_contains(t.headers, 'Symbol'))
        THEN flatten(transform(tables, t -> transform(t.rows, cells -> nullif({symbol_expr}, '')))) END"""
    fetch_order_expr = "if(members IS NULL, NULL, struct(fetched_ts, listing_id))"
    valid_pages = (
        pages.with_page(listings)
        .withColumn("tables", F.slice(markup.tables("page"), 1, 2))
        .selectExpr(
            "*", "CAST(fetched_ts AS DATE) AS list_date", f"{members_expr} AS members"
        )
        .groupBy("list_date", "page_url")
        .agg(expr(f"min_by(members, {fetch_order_expr}) AS members"))
        .filter("members IS NOT NULL")
    )
    page_offsets = number_rows(
        valid_pages, ["list_date"], ["page_url"], weight="size(members)"
    )
    end_offsets = page_offsets.selectExpr(
        "list_date", "group_size AS position"
    ).distinct()
    return (
        page_offsets.select("list_date", "position", "members")
        .unionByName(
            end_offsets.withColumn(
                "members", lit(list(extra_symbols)).cast("array<string>")
            )
        )
        .selectExpr("list_date", "position", "posexplode(members) AS (place, symbol)")
        .selectExpr(
            "shiftleft(CAST(unix_date(list_date) AS BIGINT), 32) + position + place AS entry_id",
            "symbol",
            "list_date",
        )
    )


def members(lists: DataFrame) -> DataFrame:
    """Return each list's distinct symbols with the ``entry_id`` of their first occurrence."""
    non_null_entries = lists.filter("symbol IS NOT NULL")
    return non_null_entries.groupBy("list_date", "symbol").agg(
        F.min("entry_id").alias("entry_id")
    )


def with_positions(entries: DataFrame) -> DataFrame:
    """Add ``list_pos`` (zero-based, in entry order) and ``list_size``."""
    block_id = shiftright("entry_id", _BLOCK_BITS)
    numbered = number_rows(entries, ["list_date"], ["entry_id"], block_id)
    return numbered.withColumnsRenamed(
        {"position": "list_pos", "group_size": "list_size"}
    )


def get_latest_list_date(lists: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the latest ``list_date``, on or before ``as_of`` if given; empty if there is none."""
    candidates = lists if as_of is None else lists.filter(col("list_date") <= as_of)
    return candidates.agg(F.max("list_date").alias("list_date")).dropna()


def get_latest_list(lists: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the ``members`` of the latest list, on or before ``as_of`` if given."""
    return members(
        lists.filter(col("list_date") == get_latest_list_date(lists, as_of).scalar())
    )


def get_effective_list_dates(df: DataFrame, lists: DataFrame) -> DataFrame:
    """Map each ``download_date`` in ``df`` to the latest ``list_date`` on or before it, or null."""
    list_dates = lists.agg(collect_set("list_date")).scalar()
    download_dates = (
        df.select("download_date").distinct().withColumn("list_dates", list_dates)
    )
    return download_dates.selectExpr(
        "download_date",
        "array_max(filter(list_dates, day -> day <= download_date)) AS list_date",
    )


def get_daily_symbols(df: DataFrame, lists: DataFrame) -> DataFrame:
    """Return the effective ``list_date`` and its symbols for each ``download_date`` in ``df``."""
    daily_entries = lists.join(
        broadcast(get_effective_list_dates(df, lists)), "list_date"
    )
    return daily_entries.select(*SYMBOL_DAY_KEY, "list_date").dropna().distinct()


def list_freshness(df: DataFrame, lists: DataFrame) -> DataFrame:
    """Report the effective list's date, age and size for each ``download_date`` in ``df``."""
    list_sizes = lists.groupBy("list_date").agg(
        count_distinct("symbol").alias("symbols")
    )
    effective_lists = get_effective_list_dates(df, lists).join(
        broadcast(list_sizes), "list_date", "left"
    )
    return effective_lists.selectExpr(
        "download_date",
        "list_date AS last_list_date",
        "list_date <=> download_date AS is_fresh",
        "datediff(download_date, list_date) AS age_days",
        "coalesce(symbols, 0) AS symbols",
    )


def membership_periods(lists: DataFrame) -> DataFrame:
    """Find each symbol's periods of continuous list membership (gaps and islands).

    ``valid_to`` is the date of the next list without the symbol, or null if it is still listed.
    """
    memberships = members(lists).join(
        broadcast(number_days(lists, "list_date")), "list_date"
    )
    lists_missed = expr(
        "day_no - row_number() OVER (PARTITION BY symbol ORDER BY day_no)"
    )
    return (
        memberships.withColumn("lists_missed", lists_missed)
        .groupBy("symbol", "lists_missed")
        .agg(
            F.min("list_date").alias("valid_from"),
            max_by("next_day", "list_date").alias("valid_to"),
            count("*").alias("list_count"),
        )
        .drop("lists_missed")
    )


def list_coverage(snapshots: DataFrame, lists: DataFrame) -> DataFrame:
    """Classify each symbol per day as ``covered``, ``missing`` from the data or ``unlisted``."""
    pull_counts = snapshots.groupBy(*SYMBOL_DAY_KEY).agg(
        count_distinct("download_ts").alias("pulls")
    )
    return pull_counts.join(
        get_daily_symbols(snapshots, lists), SYMBOL_DAY_KEY, "full"
    ).selectExpr(
        *SYMBOL_DAY_KEY,
        """CASE WHEN pulls IS NULL THEN 'missing'
                WHEN list_date IS NULL THEN 'unlisted'
                ELSE 'covered' END AS status""",
        "coalesce(pulls, 0) AS pulls",
        """max(if(pulls > 0, download_date, NULL))
           OVER (PARTITION BY symbol ORDER BY download_date) AS last_pull_date""",
    )
