"""Small boundary-case tests for the queries, with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from chaintape.queries import activity, audits, lists, market
from chaintape.sources.dataset import TABLES
from tests import rows
from tests.compare import assert_same_rows, to_sorted_rows
from tests.rows import CALL, PUT, TUESDAY, WEDNESDAY, at, quote, snapshot

MARCH, APRIL, MAY = (date(2024, month, 15) for month in (3, 4, 5))
# Sixteen symbols make two shards of eight.
TWO_SHARD_SYMBOLS = rows.make_symbol_list([f"S{n}" for n in range(16)])


@pytest.fixture
def run(spark, path):
    """Run a query on a dataset containing only the given tables."""

    def run_query(query, **tables):
        for name, records in tables.items():
            rows.append_parquet_file(path(f"{name}.parquet"), TABLES[name], records)
        return query(spark, path(""))

    return run_query


def test_shard_liveness_uses_end_inclusive_buckets(run):
    pulls = [
        ("09:45", "S0"),
        ("10:00", "S0"),
        ("09:50", "S0"),
        ("10:00", "S7"),
        ("16:15", "S8"),
    ]
    pulls.append(("12:00", "UNLISTED"))
    snapshots = [snapshot(n, ts, None, symbol) for n, (ts, symbol) in enumerate(pulls)]
    result_df = run(
        lists.shard_liveness, option_snapshots=snapshots, symbol_lists=TWO_SHARD_SYMBOLS
    )
    live_buckets = to_sorted_rows(
        result_df.filter("NOT is_dead"), "shard", "bucket_start", "symbols_seen"
    )
    assert (
        live_buckets == [(0, "09:45:00", 2), (1, "16:00:00", 1)]
        and result_df.count() == 52
    )


def test_outage_requires_gap_over_15_minutes(run):
    times = ["10:00:30", "10:15:30.000001", "16:15"]
    snapshots = [snapshot(n, ts, 0, f"S{n}") for n, ts in enumerate(times)]
    assert to_sorted_rows(
        run(
            lists.shard_outages,
            option_snapshots=snapshots,
            symbol_lists=TWO_SHARD_SYMBOLS,
        )
    ) == [
        (TUESDAY, 0, at(times[0]), at(times[1]), 900.000001, True),
        (TUESDAY, 0, at(times[1]), at("16:15"), 21569.999999, False),
        (TUESDAY, 1, at("09:45:30"), at("16:15"), 23370, False),
    ]


def test_symbol_resolution_uses_latest_lookup_and_is_not_transitive(run):
    lookup_results = [("A", "quote?p=X"), ("A", "quote?q=1&p=B#top")]
    lookup_results += [("B", "quote?p=Y"), ("B", "lookup?p=Z")]
    lookups = [
        {"lookup_id": n, "symbol": symbol, "lookup_ts": at("10:00"), "result_url": url}
        for n, (symbol, url) in enumerate(lookup_results)
    ]
    symbol_list = rows.make_symbol_list(["A", "B", "a", None])
    result_df = run(
        lists.resolve_renamed_symbols, symbol_lists=symbol_list, symbol_lookups=lookups
    )
    assert to_sorted_rows(result_df) == [
        ("A", True, "B"),
        ("B", True, None),
        ("a", False, "a"),
    ]


def test_volume_decrease_is_measured_against_strictly_earlier_pulls(run):
    totals = [("10:00", 25), ("10:00", 9), ("10:10", 20), ("10:20", None)]
    totals += [("10:30", 25), ("10:40", -1)]
    feed = [quote(n, *reading) for n, reading in enumerate(totals)] * 2
    result_df = run(audits.volume_corrections, option_quotes=feed)
    expected = [(2, 5, at("10:30")), (5, 26, None)]
    assert (
        to_sorted_rows(result_df, "quote_id", "shortfall", "recovered_ts") == expected
    )


def test_atm_tie_break_prefers_lower_strike(run):
    def make_snapshot(row_id, ts, name, strike, volatility):
        fields = dict(
            strike=Decimal(strike), underlying_price=Decimal(11), expiration_date=MARCH
        )
        return snapshot(
            row_id, ts, 0, name=name, implied_volatility=volatility, **fields
        )

    snapshots = [
        make_snapshot(1, "10:00", PUT, 11, 50),
        make_snapshot(2, "11:00", PUT, 12, 40),
    ]
    snapshots += [
        make_snapshot(3, "11:00", CALL, 10, 30),
        make_snapshot(4, "11:00", CALL, 10, 20),
    ]
    snapshots += [make_snapshot(5, "12:00", PUT, 11, 0)]
    result_df = run(market.atm_term_structure, option_snapshots=snapshots)
    assert to_sorted_rows(result_df) == [
        (TUESDAY, "AAA", MARCH, at("11:00"), 11, 10, 30, None)
    ]


def test_as_of_uses_latest_row_at_or_before_grid_time_even_if_null(run):
    readings = [("15:45", None, Decimal(1)), ("16:01", 2, Decimal(2))]
    readings += [("16:01", 3, None), ("16:16", 9, None)]
    snapshots = [
        snapshot(n, ts, volume, bid=bid) for n, (ts, volume, bid) in enumerate(readings)
    ]
    result_df = run(market.chain_as_of_buckets, option_snapshots=snapshots)
    expected = [(at("15:45"), 1, 0), (at("16:00"), 1, 0), (at("16:15"), None, 5)]
    assert to_sorted_rows(result_df, "grid_ts", "bid", "day_volume") == expected


def test_correlation_requires_at_least_three_pairs(run):
    # Correlate imbalances 1, 0, -1 with returns 0.1, -0.1, 0.
    snapshots = []
    symbols = [("A", 4, 0, [11, 12]), ("B", 2, 2, [9, 9]), ("C", 0, 4, [10])]
    for symbol, call_volume, put_volume, closes in symbols:
        readings = [(0, CALL, call_volume, 10), (0, PUT, put_volume, 10)]
        readings += [
            (day_offset, CALL, 0, close)
            for day_offset, close in enumerate(closes, start=1)
        ]
        for day_offset, name, volume, close in readings:
            ts = at("12:00", TUESDAY + timedelta(day_offset))
            price = Decimal(close)
            snapshots.append(
                snapshot(
                    len(snapshots), ts, volume, symbol, name, underlying_price=price
                )
            )
    result_df = run(market.flow_return_correlation, option_snapshots=snapshots)
    assert_same_rows(result_df, [(TUESDAY, 1, 3, 0.5), (TUESDAY, 2, 2, None)])


def test_slower_polling_delays_volume_to_next_sampled_pull_or_misses_it(run):
    pulls = [("10:00", 1), ("10:10", 2), ("10:15", 3), ("10:30", 4)]
    snapshots = [snapshot(n, *pull) for n, pull in enumerate(pulls)]
    assert to_sorted_rows(
        run(activity.slower_polling_cost, option_snapshots=snapshots)
    ) == [
        ("AAA", 15, 4, 3, 2, 0, 60),
        ("AAA", 30, 4, 2, 5, 0, 510),
        ("AAA", 60, 4, 1, 0, 9, 0),
    ]


def test_volume_is_prorated_by_gap_overlap_with_each_bucket(run):
    snapshots = [
        snapshot(1, "09:45", 99),
        snapshot(2, "09:50", 7),
        snapshot(3, "10:30", 80),
    ]
    result_df = run(activity.spread_volume_over_gaps, option_snapshots=snapshots)
    expected = [("09:45:00", 27), ("10:00:00", 30), ("10:15:00", 30)]
    assert_same_rows(result_df.select("bucket_start", "volume"), expected)


def test_stale_feed_period_exceeds_15_minutes_and_ends_when_notice_changes(run):
    stale_notice = "Priced at 9:45 AM, market open"
    closed_notice = "Priced at 4:00 PM, market closed"
    notices = [
        ("10:00", stale_notice),
        ("10:15", stale_notice),
        ("10:20", None),
        ("10:30", stale_notice),
    ]
    notices += [
        ("10:45:01", stale_notice),
        ("16:20", closed_notice),
        ("17:00", closed_notice),
    ]
    snapshots = [
        snapshot(n, ts, 0, source_time=notice) for n, (ts, notice) in enumerate(notices)
    ]
    result_df = run(audits.frozen_feed_spells, option_snapshots=snapshots)
    assert to_sorted_rows(result_df) == [
        (TUESDAY, "AAA", at("10:30"), at("10:45:01"), 2, stale_notice)
    ]


def test_pull_is_truncated_only_if_trailing_expirations_are_missing(run):
    pulls = {
        at("10:00"): [MARCH, MARCH],
        at("11:00"): [APRIL, MAY],
        at("12:00"): [None],
    }
    pages = [
        (ts, expiration)
        for ts, expirations in pulls.items()
        for expiration in expirations
    ]
    pages.append((at("10:00", WEDNESDAY), MAY))
    snapshots = [
        snapshot(n, ts, 0, expiration_date=expiration)
        for n, (ts, expiration) in enumerate(pages)
    ]
    assert [
        row[2:]
        for row in to_sorted_rows(
            run(audits.incomplete_pulls, option_snapshots=snapshots)
        )
    ] == [
        (at("10:00"), 3, [APRIL, MAY], True),
        (at("11:00"), 3, [MARCH], False),
        (at("12:00"), 3, [MARCH, APRIL, MAY], True),
    ]
