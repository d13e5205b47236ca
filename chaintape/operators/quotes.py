"""Filter, union, validate and deduplicate quote rows."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from chaintape.functions import contracts
from chaintape.operators.joins import lookup
from chaintape.schemas import CONTRACT_DAY_KEY, QUOTE_KEY, READING_KEY, SYMBOL_DAY_KEY
from chaintape.settings import SESSION, TradingSession

SymbolFilter = str | Sequence[str] | DataFrame | None

# Maps each rejection reason to the SQL predicate that triggers it, in reporting order.
QUOTE_RULES = {
    "bad_name": "NOT has_good_name",
    "bad_strike": "(strike > 0) IS NOT TRUE",
    "crossed": "bid > ask",
    "negative_volume": "cum_volume < 0",
    "no_expiration": "expiration_date IS NULL",
    "no_price": "(underlying_price > 0) IS NOT TRUE",
}

# The current version of a reading is the one that sorts highest by these columns.
VERSION_ORDER = ["landed_ts", "quote_id"]


def filter_by_day_and_symbols(
    df: DataFrame, day: date | None = None, symbols: SymbolFilter = None
) -> DataFrame:
    """Filter by day and by one symbol, a list of symbols or a DataFrame with a ``symbol`` column.

    Filters on the day and on a Python list of symbols are pushed down to the Parquet scan.
    """
    if day is not None:
        df = df.filter(col("download_date") == day)
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        return lookup(df, symbols.select("symbol").distinct(), ["symbol"], "left_semi")
    return df.filter(
        col("symbol").isin([symbols] if isinstance(symbols, str) else [*symbols])
    )


def filter_trading_session(
    df: DataFrame, session: TradingSession = SESSION
) -> DataFrame:
    """Keep the rows that were pulled during a trading session."""
    return df.filter(session.contains())


def union_quotes(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        other_dfs,
        first_df,
    )


def with_rejection_reasons(quotes: DataFrame) -> DataFrame:
    """Add ``reasons``, the names of the ``QUOTE_RULES`` that a quote violates."""
    reason_exprs = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in QUOTE_RULES.items()
    )
    flagged = quotes.withColumn("has_good_name", contracts.is_well_formed())
    return flagged.selectExpr(
        *quotes.columns, f"array_compact(array({reason_exprs})) AS reasons"
    )


def top_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row per key by the ``order_by`` SQL expressions, descending with nulls last.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles only a few rows.
    """
    rank_window = Window.partitionBy(*key_cols).orderBy(
        *(F.expr(expr).desc() for expr in order_by)
    )
    ranked = df.withColumn("_rank", row_number().over(rank_window))
    return ranked.filter("_rank = 1").drop("_rank")


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str] = QUOTE_KEY) -> DataFrame:
    """Keep one row per key. On wide rows this is over twice as fast as ``dropDuplicates``."""
    return top_row_per_key(df, key_cols, key_cols[:1])


def top_row_with_aggregates(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Like ``top_row_per_key``, but also compute SQL ``aggregates`` over all rows of each key."""
    value_cols = ", ".join(name for name in df.columns if name not in key_cols)
    top_row_expr = (
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS _winner"
    )
    aggregated = df.groupBy(*key_cols).agg(*map(F.expr, [top_row_expr, *aggregates]))
    return aggregated.selectExpr("* EXCEPT (_winner)", "_winner.*")


def get_latest_readings(versions: DataFrame) -> DataFrame:
    """Return each reading's latest version and its version count. Expects deduplicated quotes."""
    return top_row_with_aggregates(
        versions, READING_KEY, VERSION_ORDER, "count(*) AS versions"
    )


def get_max_volume_readings(df: DataFrame, tiebreak_cols: Sequence[str]) -> DataFrame:
    """Keep the row with the highest cumulative volume per reading, then drop ``tiebreak_cols``."""
    return top_row_per_key(df, READING_KEY, ["cum_volume", *tiebreak_cols]).drop(
        *tiebreak_cols
    )


def get_closing_chains(quotes: DataFrame) -> DataFrame:
    """Return the latest version of every contract in each symbol's last pull of each day."""
    last_pulls = quotes.groupBy(*SYMBOL_DAY_KEY).agg(
        F.max("download_ts").alias("download_ts")
    )
    closing_quotes = quotes.join(last_pulls, ["symbol", "download_ts"], "left_semi")
    return top_row_per_key(closing_quotes, CONTRACT_DAY_KEY, VERSION_ORDER)
