"""Streaming jobs that filter quotes by symbol list or route them as accepted, duplicate or late.

The output tables serve as the deduplication state. Each micro-batch is checked against the stored
rows for its own pull times; partition pruning and Parquet statistics skip the rest.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from chaintape.functions import clock
from chaintape.operators import quotes, symbol_lists
from chaintape.operators.joins import lookup
from chaintape.schemas import QUOTE_KEY, READING_KEY, SYMBOL_DAY_KEY
from chaintape.sources import catalog
from chaintape.sources.scratch import create_scratch_folder, stage
from chaintape.sources.tables import PullSpan, Table
from chaintape.streaming.runtime import StreamRun

ALLOWED_LATENESS = timedelta(minutes=60)
ROUTES = ("accepted", "repeat", "late")


def is_late(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Flag quotes delayed beyond ``allowed_lateness``, regardless of batching (unlike a watermark)."""
    return clock.micros_between("download_ts", "landed_ts") > clock.to_micros(
        allowed_lateness
    )


def start_symbol_filter(
    feed: DataFrame, lists_path: str, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Store quotes for symbols in the effective list. New lists apply from the next micro-batch."""
    lists_table = catalog.symbol_lists(feed.sparkSession, lists_path)
    output_table = catalog.listed_quotes(feed.sparkSession, table_path)

    def write_listed_quotes(batch_df: DataFrame) -> None:
        span = PullSpan.of(batch_df)
        symbols_df = symbol_lists.get_daily_symbols(
            span.calendar(output_table.spark), lists_table.read()
        )
        with create_scratch_folder(output_table.spark, "batch") as folder:
            listed_df = lookup(batch_df, stage(symbols_df, folder), SYMBOL_DAY_KEY)
            output_table.append_new(
                quotes.deduplicate_by_key(listed_df), QUOTE_KEY, span
            )

    return run.each_batch(feed, write_listed_quotes)


def start_routing(
    feed: DataFrame,
    routes_path: str,
    run: StreamRun,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Route each quote to one of three tables under ``routes_path``.

    The first on-time quote per reading key goes to ``accepted``, other on-time quotes go to
    ``repeat``, and the rest go to ``late``.
    """
    accepted_table, repeat_table, late_table = _route_tables(
        feed.sparkSession, routes_path
    )

    def route_batch(batch_df: DataFrame) -> None:
        on_time_df = batch_df.filter(~is_late(allowed_lateness))
        if (span := PullSpan.of(on_time_df)).days:
            order_by = ["download_ts - landed_ts", "cum_volume", "~quote_id"]
            earliest_df = quotes.top_row_per_key(on_time_df, READING_KEY, order_by)
            accepted_table.append_new(earliest_df, READING_KEY, span)
            accepted_df = accepted_table.read_span(span)
            duplicates_df = quotes.deduplicate_by_key(on_time_df).join(
                accepted_df, QUOTE_KEY, "left_anti"
            )
            repeat_table.append_new(duplicates_df, QUOTE_KEY, span)
        late_df = batch_df.filter(is_late(allowed_lateness))
        if (span := PullSpan.of(late_df)).days:
            late_table.append_new(quotes.deduplicate_by_key(late_df), QUOTE_KEY, span)

    return run.each_batch(feed, route_batch)


def read_routes(spark: SparkSession, routes_path: str) -> DataFrame:
    """Return the union of the three route tables, with a ``route`` column."""
    tables = zip(ROUTES, _route_tables(spark, routes_path), strict=True)
    return quotes.union_quotes(
        *(table.read().withColumn("route", lit(route)) for route, table in tables)
    )


def _route_tables(spark: SparkSession, routes_path: str) -> list[Table]:
    return [catalog.quotes(spark, f"{routes_path}/{route}") for route in ROUTES]
