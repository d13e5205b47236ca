"""Check physical plans for the pruning, pushdown, shuffle and skew handling needed at scale."""

import re

import pytest

from chaintape.operators import activity, chains, crawl, quotes
from chaintape.operators.joins import lookup
from chaintape.sources import catalog, scans
from chaintape.sources.dataset import Dataset
from chaintape.sources.tables import PullSpan
from tests.rows import TUESDAY


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_date_and_symbol_filters_are_pushed_down(spark, data, plan_of):
    plan = plan_of(
        scans.scan_snapshots(spark, data.copy_of_history(), TUESDAY, ["AAA", "HOT"])
    )
    assert re.search(rf"PartitionFilters: .*{TUESDAY}", plan)
    assert re.search(r"PushedFilters: .*In\(symbol", plan)


def test_read_span_prunes_partitions_and_pushes_down_time_range(spark, data, plan_of):
    span = PullSpan.of(quotes.filter_by_day_and_symbols(data.snapshots, TUESDAY))
    history_df = catalog.history(spark, data.copy_of_history()).read_span(span)
    assert all(str(TUESDAY) in file for file in history_df.inputFiles())
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(download_ts", plan_of(history_df)
    )


def test_bucket_totals_read_four_columns_and_shuffle_once(data, plan_of):
    plan = plan_of(activity.bucket_totals(data.snapshots))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 4
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "partial_sum" in plan


@pytest.mark.parametrize("job", [chains.build_chain_quotes, crawl.pull_outcomes])
def test_html_is_parsed_once_and_not_shuffled_given_enough_partitions(
    data, plan_of, job
):
    session = data.spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    plan = plan_of(job(Dataset(session, data.folder).pages))
    assert "Python" not in plan and plan.count("regexp_replace(html") == 1
    assert not any(
        "html" in columns for columns in re.findall(r"\) Exchange\nInput .*", plan)
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    skewed_df = session.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    totals_df = (
        lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    assert len(totals_df.collect()) == 60_001
    assert "skew=true" in plan_of(totals_df)
