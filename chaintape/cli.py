"""Command-line interface. Run ``python -m chaintape COMMAND --help`` for each job's usage."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, time
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chaintape import queries, schemas
from chaintape.operators import activity, quotes
from chaintape.plans import analysis, collect, daily, intake, upkeep
from chaintape.session import build_session
from chaintape.settings import SESSION, SHARD_SIZE, SITE, Site, TradingSession
from chaintape.sources import catalog, csv_files, scans
from chaintape.sources.dataset import Dataset
from chaintape.sources.scratch import create_scratch_folder
from chaintape.streaming import board, collector, deltas, monitors, routing, silence
from chaintape.streaming.page_collector import PageCollector
from chaintape.streaming.runtime import StreamRun, read_parquet_stream

Arguments = argparse.Namespace

VIEW_READERS = {
    "deltas": deltas.read_volume_deltas,
    "routes": routing.read_routes,
    "board": board.read_board,
    "silence": silence.read_alerts,
    "buckets": monitors.read_bucket_totals,
    "failures": monitors.read_failure_rates,
    "ledger": monitors.read_pull_ledger,
}

OPTIONS = {
    "view": {"choices": list(VIEW_READERS), "help": "the stream that keeps the table"},
    "name": {"help": "the query to run; the command 'queries' lists them"},
    "--data": {
        "required": True,
        "help": "folder with the input tables as NAME.parquet",
    },
    "--feed": {"required": True, "help": "Parquet files of cumulative quotes"},
    "--pages": {"required": True, "help": "Parquet files of page loads"},
    "--timings": {"required": True, "help": "Parquet files of crawl timers"},
    "--listings": {"required": True, "help": "Parquet files of fetched member pages"},
    "--csv": {"required": True, "help": "folder of CSV files"},
    "--lists": {"required": True, "help": "the symbol list table"},
    "--history": {"required": True, "help": "the history table"},
    "--table": {"required": True, "help": "the job's own table"},
    "--rejected": {"required": True, "help": "the quarantine table"},
    "--versions": {"required": True, "help": "the log of all delivered quotes"},
    "--checkpoint": {"required": True, "help": "where the stream keeps its progress"},
    "--every": {
        "help": "run on at this interval, e.g. '30 seconds'; else stop when caught up"
    },
    "--max-files": {"type": int, "default": 1000, "help": "most files in one batch"},
    "--finish": {
        "action": "store_true",
        "help": "store the open pulls too when the stream ends",
    },
    "--folder": {"required": True, "help": "where the tables of the analysis are kept"},
    "--worker": {"type": int, "default": 0, "help": "this worker's number, from 0"},
    "--workers": {"type": int, "default": 1, "help": "how many workers share the list"},
    "--file-rows": {
        "type": int,
        "default": upkeep.ROWS_PER_FILE,
        "help": "rows in a merged file",
    },
    "--all": {
        "action": "store_true",
        "help": "every quote, in the layout of a download",
    },
    "--out": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--day": {"type": date.fromisoformat, "help": "only this day, as YYYY-MM-DD"},
    "--symbols": {"nargs": "+", "help": "only these symbols"},
    "--shard": {"type": int, "help": "only this shard"},
    "--shard-size": {
        "type": int,
        "default": SHARD_SIZE,
        "help": "most symbols in a shard",
    },
    "--max-tries": {"type": int, "default": SITE.max_tries, "help": "tries per page"},
    "--base-url": {"default": SITE.base_url, "help": "address of the quote site"},
    "--if-exists": {"choices": ["append", "replace", "fail"], "default": "append"},
    "--start": {
        "type": time.fromisoformat,
        "default": SESSION.start,
        "help": "session start",
    },
    "--end": {
        "type": time.fromisoformat,
        "default": SESSION.end,
        "help": "session end",
    },
    "--weekdays": {
        "type": int,
        "nargs": "+",
        "default": SESSION.weekdays,
        "help": "Monday is 0",
    },
}
SESSION_OPTIONS = "--start --end --weekdays"
STREAM_OPTIONS = "--checkpoint --every --max-files"

COMMANDS: dict[str, tuple[Callable, list[str]]] = {}


def command(*options: str) -> Callable:
    """Register a function as a subcommand named after it, accepting the given ``OPTIONS``."""

    def register(handler: Callable) -> Callable:
        COMMANDS[handler.__name__.strip("_").replace("_", "-")] = (
            handler,
            " ".join(options).split(),
        )
        return handler

    return register


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="chaintape")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    args.run(build_session(), args)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``chaintape.queries``, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if not module.ispkg
    ]
    return {
        name: query_fn
        for module in (
            import_module(f"{queries.__name__}.{name}") for name in module_names
        )
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


@command()
def _queries(_spark: SparkSession, _args: Arguments) -> None:
    """List the built-in queries."""
    for name, query_fn in sorted(get_builtin_queries().items()):
        print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")


@command("name --data --day --out")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query without modifying the dataset."""
    builtin_queries = get_builtin_queries()
    if args.name not in builtin_queries:
        raise SystemExit(
            f"there is no query {args.name!r}; the command 'queries' lists them"
        )
    if args.day is None:
        _write_or_show(builtin_queries[args.name](spark, args.data), args)
        return
    with create_scratch_folder(spark, "day") as scratch_folder:
        Dataset(spark, args.data).copy_of_day(args.day, scratch_folder.path)
        _write_or_show(builtin_queries[args.name](spark, scratch_folder.path), args)


@command("--data --lists --history")
def _init(spark: SparkSession, args: Arguments) -> None:
    """Initialise the symbol list and history tables from a dataset."""
    dataset = Dataset(spark, args.data)
    dataset.copy_of_lists(args.lists)
    dataset.copy_of_history(args.history, sort=True)


@command("--listings --lists")
def _refresh_lists(spark: SparkSession, args: Arguments) -> None:
    """Write a symbol list for each day that has listing pages but no list yet."""
    daily.refresh_lists(
        spark.read.schema(schemas.LISTING_PAGES).parquet(args.listings), args.lists
    )


@command("--lists --pages --table --base-url")
def _plan_requests(spark: SparkSession, args: Arguments) -> None:
    """Write the URLs for the next crawl."""
    page_loads_df = scans.scan_page_loads(spark, args.pages)
    daily.plan_requests(
        _lists(spark, args), page_loads_df, args.table, Site(base_url=args.base_url)
    )


@command("--pages --table --symbols --day --max-tries")
def _scrape(spark: SparkSession, args: Arguments) -> None:
    """Parse landed option-chain pages and append their rows to a quote table."""
    site = Site(max_tries=args.max_tries)
    collect.scrape_chains(spark, args.pages, args.table, args.symbols, args.day, site)


@command("--pages --lists --history --day --max-tries", SESSION_OPTIONS)
def _collect_pages(spark: SparkSession, args: Arguments) -> None:
    """Append volume increments from landed option-chain pages to the history table."""
    lists_df = _lists(spark, args)
    site = Site(max_tries=args.max_tries)
    collect.collect_pages(
        spark,
        args.pages,
        lists_df,
        args.history,
        args.day,
        _build_trading_session(args),
        site,
    )


@command("--feed --lists --history --day --shard --shard-size", SESSION_OPTIONS)
def _collect(spark: SparkSession, args: Arguments) -> None:
    """Append the feed's volume increments to the history table, for one shard or all shards."""
    feed_df = quotes.filter_by_day_and_symbols(_read_feed(spark, args), args.day)
    lists_df = _lists(spark, args)
    collect.collect_shards(
        feed_df,
        lists_df,
        args.history,
        args.shard,
        args.shard_size,
        _build_trading_session(args),
    )


@command("--feed --lists --history --day --worker --workers", SESSION_OPTIONS)
def _work(spark: SparkSession, args: Arguments) -> None:
    """Append one worker's symbols to a history table shared by concurrent writers."""
    feed_df = quotes.filter_by_day_and_symbols(_read_feed(spark, args), args.day)
    lists_df = _lists(spark, args)
    collect.collect_as_worker(
        feed_df,
        lists_df,
        args.history,
        args.worker,
        args.workers,
        _build_trading_session(args),
    )


@command("--feed --history")
def _append(spark: SparkSession, args: Arguments) -> None:
    """Append volume increments for the whole feed, without filtering by time or symbol."""
    collect.append_increments(_read_feed(spark, args), args.history)


@command("--listings --feed --lists --history --day --out", SESSION_OPTIONS)
def _daily(spark: SparkSession, args: Arguments) -> None:
    """Refresh the symbol list, ingest the feed and produce the daily report."""
    paths = args.listings, args.feed, args.lists, args.history
    _write_or_show(
        daily.run_daily(spark, *paths, args.day, _build_trading_session(args)), args
    )


@command("--history --lists --day --shard-size --out")
def _heatmap(spark: SparkSession, args: Arguments) -> None:
    """Compute the activity heatmap by symbol and 15-minute bucket."""
    snapshots_df = _history(spark, args)
    lists_df = _lists(spark, args)
    heatmap_df = activity.activity_heatmap(
        snapshots_df, lists_df, shard_size=args.shard_size
    )
    _write_or_show(heatmap_df.orderBy("download_date", "row_no"), args)


@command("--history --day --out")
def _report(spark: SparkSession, args: Arguments) -> None:
    """Report each symbol's daily volume, pulls and gaps between trades."""
    _write_or_show(activity.daily_report(_history(spark, args)), args)


@command("--history --day --symbols --out")
def _pulls(spark: SparkSession, args: Arguments) -> None:
    """List each pull's volume and run number, where runs are delimited by trades."""
    history_df = quotes.filter_by_day_and_symbols(
        _history(spark, args), symbols=args.symbols
    )
    _write_or_show(activity.tag_volume_runs(activity.volume_by_pull(history_df)), args)


@command("--history --lists --folder --day --shard-size")
def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Publish pulls, runs, daily metrics and the heatmap as tables partitioned by day."""
    paths = args.history, args.lists, args.folder
    analysis.publish_analysis(spark, *paths, args.day, args.shard_size)


@command("--feed --table --if-exists")
def _save_quotes(spark: SparkSession, args: Arguments) -> None:
    """Write the raw feed to a table."""
    catalog.quotes(spark, args.table).write(_read_feed(spark, args), args.if_exists)


@command("--feed --table --rejected")
def _validate(spark: SparkSession, args: Arguments) -> None:
    """Write the feed's valid quotes and quarantine the invalid ones."""
    feed_df = spark.read.option("mergeSchema", True).parquet(args.feed)
    intake.validate_quotes(feed_df, args.table, args.rejected)


@command("--feed --table --versions")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch into the table of current quotes."""
    intake.upsert_quotes(_read_feed(spark, args), args.table, args.versions)


@command("--feed --csv --all")
def _export_csv(spark: SparkSession, args: Arguments) -> None:
    """Export the closing chains or all quotes as CSV, overwriting any previous export."""
    export_fn = intake.export_all_quotes if args.all else intake.export_closing_chains
    export_fn(_read_feed(spark, args), args.csv)


@command("--csv --table --rejected")
def _import_csv(spark: SparkSession, args: Arguments) -> None:
    """Load end-of-day CSV downloads into a typed table."""
    intake.import_exports(
        csv_files.read_lines(spark, args.csv), args.table, args.rejected
    )


@command("--csv --history")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill gaps in the history table from end-of-day CSV downloads."""
    intake.backfill_from_exports(csv_files.read_lines(spark, args.csv), args.history)


@command("--feed --history --day")
def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Recompute volume increments and overwrite the history for the days in the feed."""
    upkeep.rebuild_history(
        quotes.filter_by_day_and_symbols(_read_feed(spark, args), args.day),
        args.history,
    )


@command("--history --day --out")
def _repair(spark: SparkSession, args: Arguments) -> None:
    """Reassign volume attributed to the wrong pull because of late-arriving quotes."""
    _write_or_show(upkeep.repair_increments(spark, args.history, args.day), args)


@command("--history --table --day --out")
def _dedupe(spark: SparkSession, args: Arguments) -> None:
    """Write a deduplicated copy of the history to another table."""
    _write_or_show(upkeep.dedupe_history(_history(spark, args), args.table), args)


@command("--history --table --day")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Copy the history to another table, dropping unchanged snapshots."""
    upkeep.compact_history(_history(spark, args), args.table)


@command("--history --day --file-rows --out")
def _merge_files(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in closed history partitions into large files sorted by time."""
    _write_or_show(
        upkeep.compact_closed_partitions(spark, args.history, args.file_rows, args.day),
        args,
    )


@command("--feed --lists --history", STREAM_OPTIONS, SESSION_OPTIONS)
def _live(spark: SparkSession, args: Arguments) -> None:
    """Run the live collector."""
    feed_df = _read_stream(spark, args, args.feed, schemas.QUOTES)
    run_config = _run(args)
    collector.start_collector(
        feed_df, args.lists, args.history, run_config, _build_trading_session(args)
    ).awaitTermination()


@command(
    "--pages --lists --history --max-tries --finish", STREAM_OPTIONS, SESSION_OPTIONS
)
def _live_pages(spark: SparkSession, args: Arguments) -> None:
    """Run the live collector on a stream of page loads."""
    paths = args.lists, args.history, f"{args.checkpoint}/parsed"
    page_collector = PageCollector(
        spark, *paths, _build_trading_session(args), Site(max_tries=args.max_tries)
    )
    page_collector.start(
        _read_stream(spark, args, args.pages, schemas.PAGE_LOADS), _run(args)
    ).awaitTermination()
    if args.finish:
        page_collector.finish()


@command("view --table --out")
def _show(spark: SparkSession, args: Arguments) -> None:
    """Show or export the current rows of a streaming command's output table."""
    _write_or_show(VIEW_READERS[args.view](spark, args.table), args)


@command("--feed --table", STREAM_OPTIONS)
def _stream_deltas(spark: SparkSession, args: Arguments) -> None:
    """Write volume increments in pull order from a stream of quotes."""
    feed_df = _read_stream(spark, args, args.feed, schemas.QUOTES)
    deltas.start_volume_deltas(feed_df, args.table, _run(args)).awaitTermination()


@command("--feed --lists --table", STREAM_OPTIONS)
def _stream_listed(spark: SparkSession, args: Arguments) -> None:
    """Filter the quote stream to listed symbols and write it to a table."""
    feed_df = _read_stream(spark, args, args.feed, schemas.QUOTES)
    routing.start_symbol_filter(
        feed_df, args.lists, args.table, _run(args)
    ).awaitTermination()


@command("--feed --table", STREAM_OPTIONS)
def _stream_routes(spark: SparkSession, args: Arguments) -> None:
    """Route streamed quotes as accepted, duplicate or late."""
    feed_df = _read_stream(spark, args, args.feed, schemas.QUOTES)
    routing.start_routing(feed_df, args.table, _run(args)).awaitTermination()


@command("--feed --table", STREAM_OPTIONS)
def _stream_board(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table of the latest quote for each contract."""
    feed_df = _read_stream(spark, args, args.feed, schemas.QUOTES)
    board.start_board(feed_df, args.table, _run(args)).awaitTermination()


@command("--feed --table", STREAM_OPTIONS, SESSION_OPTIONS)
def _stream_silence(spark: SparkSession, args: Arguments) -> None:
    """Maintain alerts for symbols that have stopped receiving quotes."""
    feed_df = _read_stream(spark, args, args.feed, schemas.QUOTES)
    silence.start_silence_watch(
        feed_df, args.table, _run(args), _build_trading_session(args)
    ).awaitTermination()


@command("--history --table", STREAM_OPTIONS)
def _stream_buckets(spark: SparkSession, args: Arguments) -> None:
    """Maintain 15-minute volume totals from an append-only history table."""
    snapshots_df = _read_stream(spark, args, args.history, schemas.SNAPSHOTS)
    monitors.start_bucket_totals(
        snapshots_df, args.table, _run(args)
    ).awaitTermination()


@command("--pages --table", STREAM_OPTIONS)
def _stream_failures(spark: SparkSession, args: Arguments) -> None:
    """Maintain hourly page-load failure rates."""
    page_loads_df = _read_stream(spark, args, args.pages, schemas.PAGE_LOADS)
    monitors.start_failure_rates(
        page_loads_df, args.table, _run(args)
    ).awaitTermination()


@command("--pages --timings --table", STREAM_OPTIONS)
def _stream_ledger(spark: SparkSession, args: Arguments) -> None:
    """Maintain one record per pull from page loads and crawl timings."""
    page_loads_df = _read_stream(spark, args, args.pages, schemas.PAGE_LOADS)
    timings_df = _read_stream(spark, args, args.timings, schemas.CRAWL_TIMINGS)
    monitors.start_pull_ledger(
        page_loads_df, timings_df, args.table, _run(args)
    ).awaitTermination()


def _read_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.QUOTES).parquet(args.feed)


def _lists(spark: SparkSession, args: Arguments) -> DataFrame:
    return catalog.symbol_lists(spark, args.lists).read()


def _history(spark: SparkSession, args: Arguments) -> DataFrame:
    return quotes.filter_by_day_and_symbols(
        spark.read.schema(schemas.HISTORY).parquet(args.history), args.day
    )


def _build_trading_session(args: Arguments) -> TradingSession:
    return TradingSession(args.start, args.end, tuple(args.weekdays))


def _read_stream(
    spark: SparkSession, args: Arguments, path: str, schema: StructType
) -> DataFrame:
    return read_parquet_stream(spark, path, schema, args.max_files)


def _run(args: Arguments) -> StreamRun:
    return StreamRun(args.checkpoint, args.every)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=False)
