"""Tests that write jobs are idempotent, including after a failure that left a partial write."""

import csv
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from chaintape.operators import activity, sketches
from chaintape.plans import analysis, intake, upkeep
from chaintape.schemas import (
    EXPORT_LINES,
    PAGE_LOADS,
    QUOTES,
    SNAPSHOTS,
    SYMBOL_LISTS,
    SchemaMismatchError,
)
from chaintape.sources import catalog
from chaintape.sources.dataset import Dataset
from chaintape.sources.tables import collect_partition_values
from tests import rows
from tests.compare import assert_same_rows, to_sorted_rows
from tests.rows import TUESDAY, WEDNESDAY, at, create_df, quote
from tests.stops import SimulatedFailure, fail_after_partial_write


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def read_file_sort_keys(files) -> list[list[tuple]]:
    """Return each file's (download_ts, row_id) keys, with the files sorted by those keys."""
    tables = (pq.read_table(file, columns=["download_ts", "row_id"]) for file in files)
    return sorted(
        list(zip(*table.to_pydict().values(), strict=True)) for table in tables
    )


def test_compaction_of_closed_partitions_is_idempotent_after_failure(spark, path):
    history = catalog.history(spark, path("history"))
    days = [TUESDAY - timedelta(1), TUESDAY]
    for worker in range(3):
        pulls = [
            (n, at(f"10:{n // 50:02}", day))
            for day in [*days, WEDNESDAY]
            for n in range(250)
        ]
        snapshots = [rows.snapshot(n, ts, 1) for n, ts in pulls if n % 3 == worker]
        history.write(create_df(spark, SNAPSHOTS, snapshots))
    original_rows = to_sorted_rows(history.read())
    open_partition_files = {
        file
        for file in rows.list_data_files(history.path)
        if str(WEDNESDAY) in str(file)
    }
    with fail_after_partial_write("replace_partitions"), pytest.raises(
        SimulatedFailure
    ):
        upkeep.compact_closed_partitions(
            spark, history.path, file_rows=100, day=TUESDAY
        )
    report_df = upkeep.compact_closed_partitions(spark, history.path, file_rows=100)
    expected_files = [
        (0, 100, "10:00", "10:01"),
        (1, 100, "10:02", "10:03"),
        (2, 50, "10:04", "10:04"),
    ]
    assert to_sorted_rows(report_df) == [
        (day, file_idx, row_count, at(min_time, day), at(max_time, day), row_count)
        for day in days
        for file_idx, row_count, min_time, max_time in expected_files
    ]
    compacted_files = rows.list_data_files(history.path)
    upkeep.compact_closed_partitions(spark, history.path, file_rows=100)
    assert (
        rows.list_data_files(history.path) == compacted_files >= open_partition_files
        and to_sorted_rows(history.read()) == original_rows
    )


def test_daily_analysis_with_reruns_matches_full_run(spark, data, path):
    def publish(name, day):
        input_paths = data.path("option_snapshots"), data.path("symbol_lists")
        return analysis.publish_analysis(spark, *input_paths, path(name), day)

    days = sorted(collect_partition_values(data.snapshots))[:2]
    for day in (days[1], days[0], days[1]):
        incremental_tables = publish("singly", day)
    full_tables = publish("whole", None)
    for name, table in full_tables.items():
        assert_same_rows(incremental_tables[name].read(), table.read(days))
    assert_same_rows(
        full_tables["heatmap"].read(),
        activity.activity_heatmap(data.snapshots, data.lists),
    )
    assert_same_rows(
        full_tables["symbols"].read(), activity.daily_report(data.snapshots)
    )


def test_full_export_uses_download_layout_and_overwrites_previous_export(
    spark, data, path
):
    intake.export_all_quotes(data.quotes, path("export"))
    feed = [
        quote(7, "10:00:00.5", 5),
        *[quote(9, "10:00", 6, expiration_date=WEDNESDAY)] * 2,
    ]
    intake.export_all_quotes(create_df(spark, QUOTES, feed), path("export"))
    (file,) = Path(path("export")).glob("*.csv")
    records = csv.DictReader(file.read_text().splitlines())
    checked_columns = "", "Volume", "Expiration Date", "Download DateTime"
    assert [tuple(map(record.get, checked_columns)) for record in records] == [
        ("0", "6", "March 6, 2024", "2024-03-05 10:00:00"),
        ("1", "5", "", "2024-03-05 10:00:00.500000"),
    ]
    assert len(records.fieldnames) == 21
    assert records.fieldnames[1::19] == ["Contract Name", "Option Type"]


def test_validation_enforces_schema_and_deduplicates_quotes(data, path):
    paths = path("accepted"), path("rejected")
    for invalid_df in (
        data.quotes.drop("bid"),
        data.quotes.withColumn("bid", lit(1.0)),
    ):
        with pytest.raises(SchemaMismatchError):
            intake.validate_quotes(invalid_df, *paths)
    intake.validate_quotes(data.quotes, *paths)
    accepted, rejected = intake.validate_quotes(data.quotes, *paths)
    assert_same_rows(
        accepted.read().union(rejected.read().drop("reasons")), data.quotes.distinct()
    )


def test_quote_upsert_is_order_independent_and_recovers_from_failure(data, path):
    def upsert(name, predicate):
        return intake.upsert_quotes(
            data.quotes.filter(predicate), path(name), path(f"{name}-versions")
        )

    upsert("stepwise", "quote_id % 2 = 0")
    with fail_after_partial_write("replace_partitions"), pytest.raises(
        SimulatedFailure
    ):
        upsert("stepwise", "quote_id % 2 != 0")
    upsert("stepwise", "quote_id % 2 != 0")
    incremental_table = upsert("stepwise", "hour(download_ts) = 10")
    assert_same_rows(incremental_table.read(), upsert("whole", "true").read())


def test_reimporting_files_creates_no_duplicates(data, path):
    paths = path("imported"), path("rejected")
    intake.import_exports(data.export_lines.filter("file_name < '4'"), *paths)
    tables = intake.import_exports(data.export_lines, *paths)
    stored_lines = [
        line
        for table in tables
        for line in to_sorted_rows(table.read(), "file_name", "line_no")
    ]
    assert_same_rows(
        stored_lines, data.export_lines.filter("line_no > 1").drop("line_text")
    )
    assert tables[1].read().drop("status").exceptAll(data.export_lines).isEmpty()


def test_rebuild_overwrites_only_affected_partitions(spark, path):
    initial_quotes = [quote(1, "10:00", 5), quote(2, at("10:00", WEDNESDAY), 6)]
    upkeep.rebuild_history(create_df(spark, QUOTES, initial_quotes), path("history"))
    for _ in range(2):
        table = upkeep.rebuild_history(
            create_df(spark, QUOTES, [quote(3, "11:00", 9)]), path("history")
        )
        assert to_sorted_rows(table.read(), "quote_id", "volume") == [(2, 6), (3, 9)]


def test_dedupe_history_returns_removed_rows_and_is_idempotent(spark, data, path):
    removed_df = upkeep.dedupe_history(data.snapshots, path("cleaned"))
    deduped_df = catalog.history(spark, path("cleaned")).read()
    expected_df = data.snapshots.join(removed_df, "row_id", "left_anti")
    assert_same_rows(deduped_df.select(expected_df.columns), expected_df)
    assert upkeep.dedupe_history(deduped_df, path("again")).isEmpty()


def test_contract_upsert_is_idempotent(data, path):
    upkeep.upsert_contracts(data.snapshots, path("contracts"), is_new=False)
    first_result = to_sorted_rows(
        upkeep.upsert_contracts(data.quotes, path("contracts"), is_new=True).read()
    )
    second_result = to_sorted_rows(
        upkeep.upsert_contracts(data.quotes, path("contracts"), is_new=True).read()
    )
    assert second_result == first_result


def test_stored_sketches_estimate_distinct_contracts_over_date_range(spark, path):
    snapshots_df = spark.range(90_000).selectExpr(
        f"DATE '{TUESDAY}' + CAST(id div 30000 AS INT) AS download_date",
        "'AAA' AS symbol",
        "CAST(id % 30000 + id div 30000 * 10000 AS STRING) AS contract_name",
        "id % 2 AS volume",
    )
    upkeep.store_contract_sketches(snapshots_df, path("sketches"))
    sketches_df = upkeep.store_contract_sketches(snapshots_df, path("sketches")).read()
    estimate = sketches.estimate_contracts_between(
        sketches_df, TUESDAY, WEDNESDAY
    ).first()
    assert sketches_df.count() == 3
    assert tuple(estimate) == pytest.approx((40_000, 20_000), rel=0.03)
