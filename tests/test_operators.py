"""Example-based tests for the most error-prone operator rules."""

from collections import Counter
from datetime import time, timedelta

import duckdb
import pytest
from pyspark.sql.functions import desc

from chaintape.operators import (
    activity,
    audits,
    chains,
    history,
    numbering,
    quotes,
    renames,
    shards,
    symbol_lists,
)
from chaintape.queries import sql
from chaintape.schemas import (
    PAGE_LOADS,
    QUOTES,
    SNAPSHOTS,
    SYMBOL_LISTS,
    SYMBOL_LOOKUPS,
)
from chaintape.settings import BucketGrid, Site
from chaintape.sources.dataset import Dataset
from tests import rows
from tests.compare import assert_same_rows, to_sorted_rows
from tests.rows import TUESDAY, WEDNESDAY, at, create_df, quote, snapshot


@pytest.fixture
def one_day(spark):
    pulls = {
        "AAA": {"09:45": 7, "09:50": 9, "10:00": 7, "10:00:00.000001": 0, "10:40": 64}
        | {"16:15": 4, "16:15:01": 5},
        "BBB": {"10:05": 0, "10:20": 0},
        "CCC": {"10:05": None, "10:20": 9},
    }
    records = [
        (ts, volume, symbol)
        for symbol, volumes in pulls.items()
        for ts, volume in volumes.items()
    ]
    return create_df(
        spark, SNAPSHOTS, [snapshot(n, *pull) for n, pull in enumerate(records)]
    )


def test_heatmap_scores_and_order(spark, one_day):
    lists_df = create_df(spark, SYMBOL_LISTS, rows.make_symbol_list(["CCC", "AAA"]))
    heatmap = activity.activity_heatmap(one_day, lists_df, TUESDAY, shard_size=1)
    actual = [
        (
            row.symbol,
            {name: row[name] for name in heatmap.columns[3:] if row[name] != -1},
        )
        for row in heatmap.orderBy("row_no").collect()
    ]
    assert actual == [
        ("CCC", {"b1015": 1}),
        ("AAA", {"b0945": 0.5, "b1000": 0, "b1030": 1, "b1600": 0.25}),
        ("BBB", {}),
    ]
    assert activity.activity_heatmap(one_day, lists_df, WEDNESDAY).isEmpty()


def test_daily_report_and_run_tags(one_day):
    assert to_sorted_rows(
        activity.daily_report(one_day, TUESDAY).drop("download_date")
    ) == [
        ("AAA", 96, 7, 6, 1, 20100),
        ("BBB", 0, 2, 0, None, None),
        ("CCC", 9, 2, 1, None, None),
    ]
    tagged_df = activity.tag_volume_runs(activity.volume_by_pull(one_day))
    assert [row[-1] for row in to_sorted_rows(tagged_df)] == [
        1,
        2,
        3,
        3,
        4,
        5,
        6,
        0,
        0,
        0,
        1,
    ]


def test_volume_by_bucket_with_custom_grid(one_day):
    grid = BucketGrid(time(9, 50), time(10, 15), timedelta(minutes=25))
    buckets = activity.volume_by_bucket(
        quotes.filter_by_day_and_symbols(one_day, symbols="AAA"), grid
    )
    assert [row[2:] for row in to_sorted_rows(buckets)] == [
        ("09:50:00", 7, 2),
        ("10:15:00", 64, 1),
    ]


def test_shards_are_equal_width_bins(spark):
    cases = {
        (1, 5): [1],
        (7, 3): [3, 2, 2],
        (10, 3): [3, 2, 2, 3],
        (107, 15): [14, 13, 13, 14, 13, 13, 13, 14],
    }
    for (num_symbols, shard_size), expected in cases.items():
        lists_df = create_df(
            spark,
            SYMBOL_LISTS,
            rows.make_symbol_list(map(str, range(num_symbols)), first_id=65_530),
        )
        sizes = Counter(
            to_sorted_rows(shards.assign_shards(lists_df, shard_size), "shard")
        )
        assert list(sizes.values()) == expected
    assert shards.assign_shards(lists_df, shard=3).count() == 14


def test_latest_list_as_of_date(spark):
    entries = rows.make_symbol_list(["B", "A", "B", None]) + rows.make_symbol_list(
        ["C"], WEDNESDAY, 9
    )
    lists_df = create_df(spark, SYMBOL_LISTS, entries)
    assert to_sorted_rows(symbol_lists.get_latest_list(lists_df), "symbol") == [("C",)]
    assert to_sorted_rows(
        symbol_lists.get_latest_list(lists_df, TUESDAY), "entry_id", "symbol"
    ) == [(1, "B"), (2, "A")]
    assert symbol_lists.get_latest_list_date(lists_df, TUESDAY - timedelta(1)).isEmpty()


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as large ones would."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    yield
    spark.conf.unset(conf_key)


@pytest.mark.usefixtures("many_slices")
def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(1000).selectExpr("id", "id % 10 = 0 AS is_tenth")
    numbered_df = numbering.number_rows(df, ["is_tenth"], [desc("id")])
    expected = df.selectExpr(
        "id",
        "row_number() OVER (PARTITION BY is_tenth ORDER BY id DESC) - 1",
        "if(is_tenth, 100, 900)",
    )
    assert_same_rows(numbered_df.select("id", "position", "group_size"), expected)


def test_snapshot_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = history.compact_snapshots(Dataset(spark, awkward_dir).snapshots)
    assert_same_rows(history.compact_snapshots(compacted_df), compacted_df)


def test_union_accepts_any_number_of_inputs(spark):
    dfs = [
        spark.sql(f"SELECT {columns}") for columns in ("1 a, 2 b", "3 b, 4 a", "5 c")
    ]
    assert to_sorted_rows(quotes.union_quotes(*dfs)) == [
        (None, None, 5),
        (1, 2, None),
        (4, 3, None),
    ]
    assert to_sorted_rows(quotes.union_quotes(dfs[0])) == [(1, 2)]


def test_chain_page_allows_max_tries_plus_one_attempts(spark):
    loads = [
        rows.load(n, rows.page(), expiry_idx=n, attempt=attempt)
        for n, attempt in enumerate([4, 5, 1])
    ]
    for max_tries, expected in {2: [], 3: [0], 4: [0, 1, 2]}.items():
        quotes_df = chains.build_chain_quotes(
            create_df(spark, PAGE_LOADS, loads), Site(max_tries=max_tries)
        )
        assert [row[0] for row in to_sorted_rows(quotes_df, "expiry_idx")] == expected


def test_lineage_resolves_long_chains_and_detects_cycles(spark):
    edges = [(f"S{n}", f"S{n + 1}") for n in range(70)]
    edges += [(f"C{n}", f"C{(n + 1) % 4}") for n in range(4)] + [
        ("INTO", "C2"),
        ("SELF", "SELF"),
    ]
    lookups = [
        {
            "lookup_id": n,
            "symbol": old,
            "lookup_ts": at("10:00"),
            "result_url": f"/quote?p={new}",
        }
        for n, (old, new) in enumerate(edges)
    ]
    expected = [(f"S{n}", "S70", 70 - n, False) for n in range(70)] + [
        ("SELF", "SELF", 0, False)
    ]
    expected += [
        (symbol, None, None, True) for symbol in ("C0", "C1", "C2", "C3", "INTO")
    ]
    assert_same_rows(
        renames.symbol_lineage(create_df(spark, SYMBOL_LOOKUPS, lookups)), expected
    )


def test_overcount_detection_ignores_bursts_and_outage_catch_up(spark):
    timestamps = [at("10:00") + timedelta(minutes=20 * step) for step in range(16)]

    def make_day_records(symbol, volume_fn, steps=range(16)):
        return [
            (timestamps[step], volume_fn(step, size), symbol, f"{symbol}{size}")
            for step in steps
            for size in range(2, 10)
        ]

    records = [
        *make_day_records(
            "TWICE", lambda step, size: size * (step + 1 if step in (9, 10) else 1)
        ),
        *make_day_records("STEADY", lambda step, size: size),
        *make_day_records("BURST", lambda step, size: size * (200 if step == 9 else 1)),
        *make_day_records(
            "OUTAGE",
            lambda step, size: size * (12 if step == 13 else 1),
            [0, 1, 13, 14],
        ),
    ]
    snapshots = create_df(
        spark, SNAPSHOTS, [snapshot(n, *row) for n, row in enumerate(records)]
    )
    actual = to_sorted_rows(
        audits.find_overcounted_pulls(snapshots),
        "symbol",
        "download_ts",
        "excess_volume",
    )
    assert actual == [
        ("TWICE", timestamps[9], 9 * 44),
        ("TWICE", timestamps[10], 10 * 44),
    ]
