"""Tests that jobs avoid unnecessary full-row shuffles."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from chaintape.operators import exports, history
from chaintape.queries import sql, streams
from chaintape.queries import history as history_queries
from chaintape.schemas import QUOTES, SNAPSHOTS
from chaintape.sources import catalog
from tests.compare import to_sorted_rows
from tests.rows import (
    TUESDAY,
    WEDNESDAY,
    at,
    list_data_files,
    create_df,
    quote,
    snapshot,
)


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch, capsys):
    """Return a function that captures the plan of each write in a query, with auto-broadcast disabled."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            writer._df.explain("formatted")
            plans.append(capsys.readouterr().out)
            return write(writer, *args, **kwargs)

        return wrapper

    def capture_plans(query) -> list[str]:
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        query(session, awkward_dir)
        return plans

    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            with_plan_capture(getattr(DataFrameWriter, file_format)),
        )
    return capture_plans


def count_full_row_shuffles(plans: list[str]) -> int:
    """Count the shuffles that carry full quote rows, excluding round-robin repartitions."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (?!RoundRobin)", "".join(plans)
    )
    return sum("source_name" in columns for columns in exchange_inputs)


def test_partition_compaction_shuffles_rows_once(plans_of):
    assert count_full_row_shuffles(plans_of(history_queries.merge_closed_days)) == 1


@pytest.mark.parametrize("copies", [1, 3])
def test_files_split_at_exact_row_limit_within_pulls_and_duplicates(
    spark, path, copies
):
    timestamps = [at("02:30:00.000001", day) for day in (TUESDAY, WEDNESDAY)]
    timestamps += [at("10:00", day) for day in (TUESDAY, WEDNESDAY)]
    snapshots = [snapshot(n, timestamps[n % 4], 1) for n in range(-50, 50)] * copies
    catalog.history(spark, path("history"), file_rows=7).write(
        create_df(spark, SNAPSHOTS, snapshots)
    )
    tables = (
        pq.read_table(file).to_pydict() for file in list_data_files(path("history"))
    )
    keys_per_file = [
        list(zip(table["download_ts"], table["row_id"], strict=True))
        for table in tables
    ]
    keys = sorted((row["download_ts"], row["row_id"]) for row in snapshots)
    keys_per_day = keys[: 50 * copies], keys[50 * copies :]
    assert sorted(keys_per_file) == [
        day[n : n + 7] for day in keys_per_day for n in range(0, len(day), 7)
    ]


def test_landed_pages_are_repartitioned_before_parsing(plans_of):
    copy_plan, *plans = plans_of(streams.stream_collection_from_pages)
    parse_plans = [plan for plan in plans if "regexp_replace(html" in plan]
    assert parse_plans and count_full_row_shuffles([copy_plan]) == 0
    for plan in parse_plans:
        (exchange,) = re.findall(r"\) Exchange\nInput .*", plan)
        assert "html" in exchange


def test_snapshot_compaction_shuffles_rows_once(plans_of):
    assert (
        count_full_row_shuffles(plans_of(history_queries.compact_unchanged_snapshots))
        == 1
    )


def test_symbol_list_join_does_not_shuffle_live_quotes(plans_of):
    plans = "".join(plans_of(streams.live_collection))
    join_shuffle_pattern = (
        r"hashpartitioning\(_digest#\d+L, download_date#\d+, symbol#\d+, \d"
    )
    assert "BroadcastHashJoin" in plans and not re.search(join_shuffle_pattern, plans)


def test_row_index_is_contiguous_across_ranges_and_skips_duplicates(spark):
    feed = [
        quote(n, f"10:0{n % 3}", n, symbol=["B", "Ä", "a", '"'][n % 4])
        for n in range(60)
    ]
    export_df = exports.to_download_format(
        create_df(spark, QUOTES, feed + feed[::2] + feed[:1] * 30), 7
    )
    feed.sort(key=lambda row: (row["download_ts"], row["symbol"], row["quote_id"]))
    actual = [(row.row_index, row.cum_volume) for row in export_df.collect()]
    assert actual == list(enumerate(row["cum_volume"] for row in feed))


def test_export_deduplicates_quote_ids_across_pulls(spark):
    feed = [
        quote(quote_id, time, 5)
        for quote_id in (None, 1)
        for time in ("10:00", "11:00")
    ]
    assert to_sorted_rows(
        exports.to_download_format(create_df(spark, QUOTES, feed)), "row_index"
    ) == [(0,), (1,)]


EDGE_CASE_QUOTES = {
    "ties": [quote(quote_id, "10:30", 99) for quote_id in (-1, 700, 1 << 62)],
    "many copies": [quote(700, "10:30", 99)] * 1500,
    "no id": [quote(None, "10:30", 99)] * 2,
    "no contract": [quote(700, "10:30", 99, name=None)] * 2,
    "an id in two pulls": [quote(700, "10:30", 99), quote(700, "10:40", 99)],
    "an id with two totals": [
        quote(700, "10:30", 99),
        quote(700, "10:30", 98, name="C0"),
    ],
}
