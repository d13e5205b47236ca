"""Streaming tests that stop the query after each input batch and restart it from its checkpoint."""

import os
import time
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from chaintape.schemas import CRAWL_TIMINGS, PAGE_LOADS, QUOTES, SNAPSHOTS, SYMBOL_LISTS
from chaintape.sources import catalog
from chaintape.streaming import (
    board,
    collector,
    deltas,
    journal,
    monitors,
    routing,
    silence,
)
from chaintape.streaming.replay import replay
from chaintape.streaming.runtime import StreamRun, read_parquet_stream
from tests import rows
from tests.compare import to_sorted_rows
from tests.rows import TUESDAY, WEDNESDAY, at, create_df, append_parquet_file, quote
from tests.stops import fail_after_first_file, fail_after_partial_write

NEXT_WEEK = TUESDAY + timedelta(7)


@pytest.fixture
def deliver(spark, path):
    """Append rows to the source directory and run a query until all input is processed."""

    def append_and_process(start, records, schema=QUOTES):
        stream = read_parquet_stream(
            spark, append_parquet_file(path("landed"), schema, records), schema
        )
        start(stream, run=StreamRun(path("progress"))).awaitTermination()

    return append_and_process


@pytest.fixture
def store_list(spark, path):
    lists_table = catalog.symbol_lists(spark, path("lists"))
    return lambda *args: lists_table.write(
        create_df(spark, SYMBOL_LISTS, rows.make_symbol_list(*args))
    )


def test_collector_resumes_from_history(spark, path, deliver, store_list):
    history = catalog.history(spark, path("history"))
    history.write(create_df(spark, SNAPSHOTS, [rows.snapshot(1, "10:00", 10)]))
    start = partial(
        collector.start_collector, lists_path=path("lists"), history_path=history.path
    )
    store_list(["AAA"])
    valid_quotes = [quote(n, f"11:0{n}", 20 + n) for n in range(8)]
    ignored_quotes = [
        quote(20, "10:00", 90),
        quote(21, "09:00", 90),
        quote(22, "11:00", 90, "BBB"),
    ]
    store_list(["BBB"], WEDNESDAY)
    with fail_after_first_file(), pytest.raises(StreamingQueryException):
        deliver(
            start,
            [
                *valid_quotes,
                *ignored_quotes,
                quote(10, at("09:50", WEDNESDAY), 0, "BBB"),
            ],
        )
    assert 1 < history.read().count() < 10

    next_day_quotes = [
        quote(8, at("10:00", WEDNESDAY), 4, "BBB"),
        quote(23, at("10:00", WEDNESDAY), 4),
    ]
    deliver(start, next_day_quotes)
    deliver(start, [valid_quotes[7], quote(9, "10:30", 30, minutes_late=20_000)])
    stored_rows = to_sorted_rows(history.read(), "quote_id", "volume")
    assert stored_rows == [(None, 10), *enumerate([10, 1, 1, 1, 1, 1, 1, 1, 4, 3, 0])]


def test_out_of_order_quote_reduces_later_volume_delta(spark, path, deliver):
    start = partial(deltas.start_volume_deltas, table_path=path("log"))

    def read_volumes():
        return dict(
            to_sorted_rows(
                deltas.read_volume_deltas(spark, path("log")), "quote_id", "volume"
            )
        )

    deliver(start, [quote(1, "10:00", 10), quote(2, "10:40", 30)])
    assert read_volumes() == {1: 10, 2: 20}
    on_time_quote = quote(3, "10:20", 25, minutes_late=60)
    late_quote = quote(4, "10:20", 99, minutes_late=61)
    deliver(
        start, [on_time_quote, late_quote, quote(2, "10:40", 30), quote(5, "11:20", 28)]
    )
    assert read_volumes() == {1: 10, 2: 5, 3: 15, 5: 0}
    deliver(start, [quote(6, at("10:00", WEDNESDAY), 4)])
    assert read_volumes() == {1: 10, 2: 5, 3: 15, 5: 0, 6: 4}
    assert to_sorted_rows(
        spark.read.parquet(path("log")), "quote_id", "volume"
    ) == list(read_volumes().items())
    deliver(start, [quote(7, "07:00", 8)])
    assert read_volumes() == {1: 2, 2: 5, 3: 15, 5: 0, 6: 4, 7: 8}


def test_collector_ingests_file_with_old_modification_time(
    spark, path, deliver, store_list
):
    store_list(["AAA"])
    history = catalog.history(spark, path("history"))
    start = partial(
        collector.start_collector, lists_path=path("lists"), history_path=history.path
    )
    deliver(start, [quote(1, "10:00", 5)])
    (old_file,) = Path(
        append_parquet_file(path("landed/old"), QUOTES, [quote(2, "11:00", 7)])
    ).iterdir()
    os.utime(old_file, (time.time() - 30 * 86_400,) * 2)
    deliver(start, [])
    assert to_sorted_rows(history.read(), "volume") == [(2,), (5,)]


@pytest.mark.parametrize(
    ("start", "schema", "make"),
    [
        (board.start_board, QUOTES, quote),
        (silence.start_silence_watch, QUOTES, quote),
        (monitors.start_bucket_totals, SNAPSHOTS, rows.snapshot),
    ],
)
def test_single_row_batch_appends_one_row_until_compaction(
    path, deliver, monkeypatch, start, schema, make
):
    def deliver_and_list_files(*records):
        deliver(
            lambda stream, run: start(stream, path("table"), run), list(records), schema
        )
        return rows.list_data_files(path("table"))

    def count_rows(files):
        return sum(pq.read_metadata(file).num_rows for file in files)

    monkeypatch.setattr(journal, "FOLD_EVERY", 2)
    files_before = deliver_and_list_files(
        *(make(n, "10:05", 5, f"S{n}") for n in range(50))
    )
    files_after = deliver_and_list_files(make(50, "10:06", 6, "S1"))
    assert files_after > files_before and count_rows(files_after - files_before) == 1
    assert count_rows(deliver_and_list_files(make(51, "10:07", 7, "S1"))) == 51


def test_bucket_totals_count_late_row_and_retried_batch_once(spark, path, deliver):
    start = partial(monitors.start_bucket_totals, table_path=path("totals"))
    deliver(start, [rows.snapshot(1, at("10:00", NEXT_WEEK), 1)], SNAPSHOTS)
    late_batch = [
        rows.snapshot(2, "10:00", 70),
        rows.snapshot(3, at("10:00", NEXT_WEEK), 2),
    ]
    with fail_after_first_file(), pytest.raises(StreamingQueryException):
        deliver(start, late_batch, SNAPSHOTS)
    deliver(start, [rows.snapshot(4, "10:00", None)], SNAPSHOTS)
    totals_df = monitors.read_bucket_totals(spark, path("totals")).drop(
        "symbol", "bucket_start"
    )
    assert to_sorted_rows(totals_df) == [(TUESDAY, 70, 2), (NEXT_WEEK, 3, 2)]


def test_symbol_filter_picks_up_new_list_without_restart(spark, path, store_list):
    store_list(["AAA"])
    stream = read_parquet_stream(
        spark,
        append_parquet_file(path("landed"), QUOTES, [quote(1, "10:00", 1)]),
        QUOTES,
    )
    run_config = StreamRun(path("progress"), "50 milliseconds")
    query = routing.start_symbol_filter(stream, path("lists"), path("kept"), run_config)
    try:
        query.processAllAvailable()
        store_list(["BBB"], WEDNESDAY)
        next_day_ts = at("10:00", WEDNESDAY)
        batch = [
            quote(1, "10:00", 1),
            quote(2, next_day_ts, 1, "BBB"),
            quote(3, next_day_ts, 1),
        ]
        append_parquet_file(path("landed"), QUOTES, batch)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    filtered_df = catalog.listed_quotes(spark, path("kept")).read()
    assert to_sorted_rows(filtered_df, "quote_id", "list_date") == [
        (1, TUESDAY),
        (2, WEDNESDAY),
    ]


def test_routing_recovers_from_failure_between_writes(spark, path, deliver):
    start = partial(routing.start_routing, routes_path=path("routes"))
    first_batch = [quote(1, "10:00", 5), quote(2, "10:00", 6)]
    with fail_after_partial_write(written="true"), pytest.raises(
        StreamingQueryException
    ):
        deliver(start, first_batch)
    resent_quotes = [
        quote(3, "10:00", 9, minutes_late=60),
        quote(4, "10:00", 9, minutes_late=61),
    ]
    deliver(start, first_batch + resent_quotes)
    routes = to_sorted_rows(
        routing.read_routes(spark, path("routes")), "quote_id", "route"
    )
    assert routes == [(1, "repeat"), (2, "accepted"), (3, "repeat"), (4, "late")]


def test_board_does_not_overwrite_newer_quote_with_older(spark, path, deliver):
    start = partial(board.start_board, board_path=path("board"))
    deliver(
        start,
        [quote(1, at("11:00", WEDNESDAY), 3), quote(2, "11:00", 1, name=rows.PUT)],
    )
    with fail_after_first_file(), pytest.raises(StreamingQueryException):
        deliver(start, [quote(3, at("10:00", WEDNESDAY), 8)])
    deliver(start, [quote(4, "15:00", 500, minutes_late=5000)])
    board_df = board.read_board(spark, path("board"))
    assert to_sorted_rows(board_df, "quote_id", "day_volume") == [(1, 8), (2, 1)]


def test_alert_fires_as_other_symbols_advance_and_is_retracted_by_late_data(
    spark, path, deliver
):
    start = partial(silence.start_silence_watch, table_path=path("alerts"))

    def read_alerts(as_of=None):
        return [
            row[1:4]
            for row in to_sorted_rows(silence.read_alerts(spark, path("alerts"), as_of))
        ]

    deliver(start, [quote(1, "10:00", 0), quote(2, "10:40", 0, "BBB")])
    assert read_alerts() == []
    assert read_alerts(at("10:50")) == [("AAA", at("10:00"), None)]
    deliver(start, [quote(3, "11:00", 0, "BBB")])
    assert read_alerts() == [("AAA", at("10:00"), None)]
    deliver(start, [quote(4, "11:20", 0)])
    assert read_alerts() == [("AAA", at("10:00"), at("11:20"))]
    deliver(start, [quote(5, at("08:00", WEDNESDAY), 0)])
    assert len(read_alerts()) == 3
    deliver(start, [quote(6, "10:45", 0, minutes_late=9000)])
    assert (
        read_alerts()
        == read_alerts(datetime.max)
        == [("AAA", at("11:20"), None), ("BBB", at("11:00"), None)]
    )


def test_failure_rates_deduplicate_loads_across_restarts_regardless_of_lateness(
    spark, path, deliver
):
    start = partial(monitors.start_failure_rates, table_path=path("rates"))
    successful_load = rows.load(1, None)
    failed_load = rows.load(2, None, final_url=None)
    deliver(
        start,
        [successful_load, rows.load(3, None, download_ts=at("00:10", NEXT_WEEK))],
        PAGE_LOADS,
    )
    with fail_after_first_file("_seen"), pytest.raises(StreamingQueryException):
        deliver(start, [successful_load, failed_load], PAGE_LOADS)
    deliver(start, [failed_load], PAGE_LOADS)
    rates_df = monitors.read_failure_rates(spark, path("rates"))
    rates = to_sorted_rows(rates_df, "period_start", "failure_rate")
    first_window_starts = at("09:45"), at("23:15", NEXT_WEEK - timedelta(1))
    window_starts = [
        [first + timedelta(minutes=15 * n) for n in range(4)]
        for first in first_window_starts
    ]
    assert rates == [(start, 0.5) for start in window_starts[0]] + [
        (start, 0) for start in window_starts[1]
    ]


def test_replay_emits_one_batch_per_day_in_order(spark, path):
    feed = [quote(n, at("10:00", TUESDAY + timedelta(n // 2)), 1) for n in range(6)]
    batches = []

    def start(stream, run):
        return run.each_batch(
            stream,
            lambda batch_df: batches.append(to_sorted_rows(batch_df, "quote_id")),
        )

    replay(
        start,
        "landed_ts",
        spark.read.parquet(append_parquet_file(path("feed"), QUOTES, feed[::-1])),
    )
    assert batches == [[(0,), (1,)], [(2,), (3,)], [(4,), (5,)]]


def test_ledger_includes_pulls_seen_in_only_one_stream(spark, path):
    def run_ledger(loads, timings):
        load_stream = read_parquet_stream(
            spark, append_parquet_file(path("loads"), PAGE_LOADS, loads), PAGE_LOADS
        )
        timing_stream = read_parquet_stream(
            spark,
            append_parquet_file(path("timers"), CRAWL_TIMINGS, timings),
            CRAWL_TIMINGS,
        )
        run_config = StreamRun(path("progress"))
        query = monitors.start_pull_ledger(
            load_stream, timing_stream, path("ledger"), run_config
        )
        query.awaitTermination()
        ledger_df = monitors.read_pull_ledger(spark, path("ledger"))
        return to_sorted_rows(ledger_df, "symbol", "loads", "finished")

    def make_timing(timing_id, symbol):
        pull_key = {"symbol": symbol, "download_ts": at("10:30")}
        return pull_key | {
            "timing_id": timing_id,
            "stage": "Total Time",
            "elapsed_s": 2.0,
        }

    assert run_ledger([rows.load(1, None)], [make_timing(1, "BBB")]) == [
        ("AAA", 1, False),
        ("BBB", 0, True),
    ]
    run_ledger(
        [rows.load(3, None, symbol="CCC", download_ts=at("10:00", NEXT_WEEK))], []
    )
    after_late_data = run_ledger(
        [rows.load(2, None, symbol="BBB")] * 2, [make_timing(2, "AAA")]
    )
    assert after_late_data == [("AAA", 1, True), ("BBB", 1, True), ("CCC", 1, False)]
