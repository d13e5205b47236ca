"""Queries that replay the archived tables through a streaming job until all input is processed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaintape.schemas import DATED_PULL_KEY, READING_KEY
from chaintape.sources import catalog
from chaintape.sources.dataset import Dataset
from chaintape.sources.scratch import new_scratch_path
from chaintape.streaming import board, collector, deltas, monitors, routing, silence
from chaintape.streaming.page_collector import PageCollector
from chaintape.streaming.replay import replay


def live_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the live collector against a copy of the history and return the appended rows."""
    dataset = Dataset(spark, sf_dir)
    lists_path = dataset.path("symbol_lists")
    path = dataset.copy_of_history()
    start_query = partial(
        collector.start_collector, lists_path=lists_path, history_path=path
    )
    replay(start_query, "landed_ts", dataset.quotes)
    appended_df = catalog.history(spark, path).read().filter("quote_id IS NOT NULL")
    return appended_df.select("quote_id", "download_date", *READING_KEY, "volume")


def stream_collection_from_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the page load stream into a copy of the history and return the appended rows."""
    dataset = Dataset(spark, sf_dir)
    path = dataset.copy_of_history()
    page_collector = PageCollector(
        spark, dataset.path("symbol_lists"), path, new_scratch_path(spark, "parsed")
    )
    replay(page_collector.start, "download_ts", dataset.loads)
    page_collector.finish()
    appended_df = catalog.history(spark, path).read().filter("origin IS NOT NULL")
    return appended_df.select(*READING_KEY, "cum_volume", "volume")


def stream_volume_deltas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute volume increments in pull order for quotes that arrive within an hour."""
    feed = Dataset(spark, sf_dir).quotes
    path = new_scratch_path(spark, "increments")
    readings = feed.select(
        "quote_id", "landed_ts", "download_date", *READING_KEY, "cum_volume"
    )
    replay(partial(deltas.start_volume_deltas, table_path=path), "landed_ts", readings)
    return deltas.read_volume_deltas(spark, path).drop("download_date", "cum_volume")


def stream_symbol_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter quotes by the symbol list in effect on their download date."""
    dataset = Dataset(spark, sf_dir)
    lists_path = dataset.path("symbol_lists")
    path = new_scratch_path(spark, "quotes")
    start_query = partial(
        routing.start_symbol_filter, lists_path=lists_path, table_path=path
    )
    replay(start_query, "landed_ts", dataset.quotes)
    listed_quotes = catalog.listed_quotes(spark, path).read()
    return listed_quotes.select("quote_id", *READING_KEY, "cum_volume", "list_date")


def stream_late_and_repeated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route late and duplicate quotes and return every quote with its destination table."""
    feed = Dataset(spark, sf_dir).quotes
    path = new_scratch_path(spark, "routes")
    replay(partial(routing.start_routing, routes_path=path), "landed_ts", feed)
    return routing.read_routes(spark, path).select("quote_id", *READING_KEY, "route")


def stream_latest_board(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain and return the quote board, which holds the latest quote for each contract."""
    feed = Dataset(spark, sf_dir).quotes
    path = new_scratch_path(spark, "board")
    replay(partial(board.start_board, board_path=path), "landed_ts", feed)
    return board.read_board(spark, path)


def stream_silence_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inactivity alerts that remain raised after the feed has ended."""
    pulls = Dataset(spark, sf_dir).quotes.select(*DATED_PULL_KEY, "landed_ts")
    path = new_scratch_path(spark, "alerts")
    replay(partial(silence.start_silence_watch, table_path=path), "landed_ts", pulls)
    return silence.read_alerts(spark, path, as_of=datetime.max)


def stream_volume_by_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate volume by symbol and 15-minute bucket as history is appended."""
    snapshots = Dataset(spark, sf_dir).snapshots.select(*DATED_PULL_KEY, "volume")
    path = new_scratch_path(spark, "buckets")
    replay(
        partial(monitors.start_bucket_totals, table_path=path), "download_ts", snapshots
    )
    return monitors.read_bucket_totals(spark, path)


def stream_page_failure_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the page load failure rate over one-hour windows that slide every 15 minutes."""
    loads = Dataset(spark, sf_dir).loads.drop("html")
    path = new_scratch_path(spark, "rates")
    replay(partial(monitors.start_failure_rates, table_path=path), "download_ts", loads)
    return monitors.read_failure_rates(spark, path)


def stream_pull_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine the page load and crawl timing streams into one record per pull."""
    dataset = Dataset(spark, sf_dir)
    path = new_scratch_path(spark, "ledger")
    start_query = partial(monitors.start_pull_ledger, table_path=path)
    replay(start_query, "download_ts", dataset.loads.drop("html"), dataset.timings)
    return monitors.read_pull_ledger(spark, path)
