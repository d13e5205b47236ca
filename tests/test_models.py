"""Tests of models and estimates against brute-force references and on held-out days."""

import math
from collections import defaultdict
from datetime import datetime, time

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from chaintape.functions import clock
from chaintape.models import crawl_time, forecasts, neighbours, patterns
from chaintape.models.linear import LinearModel
from chaintape.operators import audits
from chaintape.queries import activity, history, lists, market, models, pages
from chaintape.schemas import (
    CONTRACT_DAY_KEY,
    CRAWL_TIMINGS,
    PAGE_LOADS,
    DATED_PULL_KEY,
    READING_KEY,
)
from chaintape.sources.dataset import Dataset
from chaintape.sources.scratch import materialize
from tests import plain, rows
from tests.compare import assert_same_rows, connect, to_sorted_rows

FIRST_TEST_DAY_SQL = """
    (SELECT DISTINCT download_date FROM option_snapshots ORDER BY 1 DESC OFFSET 2 LIMIT 1)"""
EXAMPLES_SQL_BY_MODEL = {
    "next_pull_trades_model": """
        SELECT download_date AS day, symbol, download_ts, coalesce(max(volume), 0) > 0 AS outcome
        FROM option_snapshots GROUP BY download_date, symbol, download_ts
        QUALIFY download_ts > min(download_ts) OVER (PARTITION BY download_date, symbol)""",
    "afternoon_volume_forecast": """
        SELECT download_date AS day, download_date, symbol,
               sum(if(volume > 0 AND download_ts::TIME > '12:00', volume, 0)) AS outcome
        FROM option_snapshots GROUP BY ALL
        HAVING min(download_ts)::TIME <= '12:00' AND max(download_ts)::TIME > '15:30'""",
    "underlying_direction_model": """
        SELECT download_date AS day, download_date, symbol,
               lead(close) OVER (PARTITION BY symbol ORDER BY download_date) > close AS outcome
        FROM (SELECT download_date, symbol,
                     last(underlying_price ORDER BY download_ts, row_id) AS close
              FROM option_snapshots WHERE underlying_price > 0 GROUP BY ALL)
        QUALIFY outcome IS NOT NULL""",
}


def examples(folder, model_name, comparison):
    sql = f"SELECT * EXCLUDE (day) FROM ({EXAMPLES_SQL_BY_MODEL[model_name]}) WHERE day {comparison} {FIRST_TEST_DAY_SQL}"
    return connect(folder).execute(sql).fetchall()


@pytest.mark.parametrize("name", EXAMPLES_SQL_BY_MODEL)
def test_every_held_out_example_has_finite_prediction(spark, dataset, name):
    predictions = to_sorted_rows(getattr(models, name)(spark, dataset))
    assert_same_rows([row[:-1] for row in predictions], examples(dataset, name, ">="))
    assert all(0 <= row[-1] <= (1e18 if "volume" in name else 1) for row in predictions)


def held_out(spark, data_root, model_name):
    """Return the training labels, test labels and test predictions."""
    folder = str(data_root / "sf0.1")
    train_labels = np.array(
        [row[-1] for row in examples(folder, model_name, "<")], float
    )
    scored = np.array(
        [
            row[-2:]
            for row in to_sorted_rows(getattr(models, model_name)(spark, folder))
        ],
        float,
    )
    return train_labels, *scored.T


def test_next_pull_model_beats_base_rate(spark, data_root):
    train_labels, traded, probability = held_out(
        spark, data_root, "next_pull_trades_model"
    )
    assert np.mean((traded - probability) ** 2) <= 0.85 * np.mean(
        (traded - train_labels.mean()) ** 2
    )


def test_afternoon_forecast_beats_median_baseline(spark, data_root):
    train_labels, actual, forecast = map(
        np.log1p, held_out(spark, data_root, "afternoon_volume_forecast")
    )
    assert (
        np.abs(actual - forecast).mean()
        <= 0.92 * np.abs(actual - np.median(train_labels)).mean()
    )


def test_direction_model_meets_minimum_auc(spark, data_root):
    _, labels, probability = held_out(spark, data_root, "underlying_direction_model")
    margins = np.subtract.outer(probability[labels == 1], probability[labels == 0])
    assert (np.sign(margins).mean() + 1) / 2 >= 0.58


@pytest.mark.parametrize(
    ("forecast", "moment"),
    [
        (forecasts.NEXT_PULL_TRADES, time(11)),
        (forecasts.AFTERNOON_VOLUME, time(12)),
        (forecasts.UNDERLYING_DIRECTION, time.max),
    ],
)
def test_future_rows_do_not_leak_into_model_or_predictions(
    spark, data_root, path, forecast, moment
):
    snapshots = Dataset(spark, data_root / "sf0.01").snapshots
    (first_test_day,) = to_sorted_rows(snapshots.select("download_date").distinct())[-3]
    backtest_scores = {
        row[:2]: row[-1]
        for row in to_sorted_rows(forecast.backtest(snapshots, path("model")))
    }
    cutoff_ts = datetime.combine(first_test_day, moment)
    as_of_df = forecast.prepare(
        snapshots.where(col("download_ts") <= clock.local_literal(cutoff_ts))
    )
    saved_model = LinearModel.load(spark, path("model"))
    assert forecast.train(as_of_df, first_test_day).weights == pytest.approx(
        saved_model.weights, abs=1e-6
    )
    live_scores = {
        row[:2]: row[-1]
        for row in to_sorted_rows(forecast.score(as_of_df, saved_model))
    }
    common_keys = live_scores.keys() & backtest_scores.keys()
    assert common_keys and all(
        math.isclose(live_scores[key], backtest_scores[key]) for key in common_keys
    )


def test_current_pull_does_not_leak_into_features(spark, data_root):
    snapshots = Dataset(spark, data_root / "sf0.001").snapshots
    is_last_pull = col("download_ts") == snapshots.agg(F.max("download_ts")).scalar()

    def build_features(volume, notice):
        overrides = {"volume": volume, "source_time": notice}
        updated_columns = {
            name: when(is_last_pull, value).otherwise(col(name))
            for name, value in overrides.items()
        }
        return forecasts.NEXT_PULL_TRADES.prepare(
            snapshots.withColumns(updated_columns)
        ).drop("traded")

    assert_same_rows(
        build_features(0, "market closed"), build_features(9, "market open")
    )


def test_crawl_time_model_matches_least_squares_fit(spark, dataset):
    seconds_by_pull = defaultdict(float)
    for timing in rows.read(dataset, "crawl_timings"):
        if timing["stage"] == "Total Time":
            seconds_by_pull[timing["symbol"], timing["download_ts"]] += timing[
                "elapsed_s"
            ]
    pulls = {
        key: [load["ok"] for load in pull] for key, pull in plain.pulls(dataset).items()
    }
    keys = list(seconds_by_pull.keys() & pulls.keys())
    features = np.array(
        [[1, pulls[key].count(True), pulls[key].count(False)] for key in keys]
    )
    target = np.array([seconds_by_pull[key] for key in keys])
    coefficients = np.linalg.lstsq(features, target)[0]
    expected = (
        len(keys),
        *coefficients,
        1 - np.var(target - features @ coefficients) / np.var(target),
    )
    assert_same_rows(models.crawl_time_model(spark, dataset), [expected])


def test_crawl_time_fit_is_null_for_collinear_features(spark):
    loads, timings = [], []
    for size in (1, 2, 3, 7):
        pull = {"symbol": f"S{size}", "download_ts": rows.at("10:30")}
        timings.append(
            pull | {"timing_id": size, "stage": "Total Time", "elapsed_s": size**2 / 3}
        )
        loads += [rows.load(len(loads) + n, None, **pull) for n in range(size)]
        loads += [
            rows.load(len(loads) + n, None, final_url=None, **pull)
            for n in range(3 * size + 1)
        ]
    inputs = rows.create_df(spark, PAGE_LOADS, loads), rows.create_df(
        spark, CRAWL_TIMINGS, timings
    )
    assert to_sorted_rows(crawl_time.fit_crawl_time(*inputs)) == [
        (4, None, None, None, None)
    ]


def compute_bucket_volumes(folder):
    """Return traded volume per bucket and the number of buckets covered, both keyed by (day, symbol)."""
    volumes = defaultdict(lambda: np.zeros(26))
    covered_buckets = defaultdict(int)
    for row in rows.read(folder, "option_snapshots"):
        elapsed = row["download_ts"] - rows.at("09:45", row["download_date"])
        bucket = math.ceil(elapsed.total_seconds() / 900)
        key = row["download_date"], row["symbol"]
        if 1 <= bucket <= 26:
            volumes[key][bucket - 1] += max(row["volume"] or 0, 0)
            covered_buckets[key] = max(covered_buckets[key], bucket)
    return volumes, covered_buckets


def test_lost_volume_matches_reference_fit_on_individual_days(spark, dataset):
    volumes, covered_buckets = compute_bucket_volumes(dataset)

    def estimate_daily_totals(weights):
        return {
            key: day_volumes.sum() / (weights[: covered_buckets[key]].sum() or np.inf)
            for key, day_volumes in volumes.items()
        }

    weights = np.full(26, 1 / 26)
    for _ in range(100):
        exposure = sum(
            total * (np.arange(26) < covered_buckets[key])
            for key, total in estimate_daily_totals(weights).items()
        )
        raw_weights = sum(volumes.values()) / np.where(exposure, exposure, np.inf)
        previous_weights, weights = weights, raw_weights / raw_weights.sum()
        if np.abs(weights - previous_weights).max() <= 1e-9:
            break
    expected = [
        (*key, covered_buckets[key], volumes[key].sum(), total)
        for key, total in estimate_daily_totals(weights).items()
    ]
    assert_same_rows(models.estimate_lost_volume(spark, dataset), expected)


def compute_volume_profiles(folder) -> dict:
    totals = defaultdict(int)
    for (_, symbol), day_volumes in compute_bucket_volumes(folder)[0].items():
        totals[symbol] += day_volumes
    return {
        symbol: np.sqrt(total / total.sum())
        for symbol, total in totals.items()
        if total.any()
    }


def create_profile_df(spark, profiles: dict):
    records = [(symbol, profile.tolist()) for symbol, profile in profiles.items()]
    return spark.createDataFrame(records, "symbol string, profile array<double>")


def compute_recall(neighbours_df, profiles: dict) -> float:
    """Return recall@5, counting ties as hits. Also validate neighbour counts and similarities."""
    matrix = np.array(list(profiles.values()))
    k = min(5, len(profiles) - 1)
    by_symbol = plain.group_by(to_sorted_rows(neighbours_df), lambda row: row[0])
    hits = []
    for index, (symbol, profile) in enumerate(profiles.items()):
        kth_similarity = np.sort(np.delete(matrix @ profile, index))[-k]
        neighbour_symbols = {row[1] for row in by_symbol[symbol]} - {symbol}
        assert len(neighbour_symbols) == len(by_symbol[symbol]) == k
        for _, neighbour, similarity in by_symbol[symbol]:
            assert math.isclose(
                similarity, profile @ profiles[neighbour], abs_tol=1e-12
            )
            hits.append(similarity >= kth_similarity - 1e-9)
    return np.mean(hits)


def test_similar_symbols_match_exact_nearest_neighbours(spark, dataset):
    assert (
        compute_recall(
            models.similar_intraday_symbols(spark, dataset),
            compute_volume_profiles(dataset),
        )
        == 1
    )


def test_neighbour_recall_with_many_identical_profiles(spark, monkeypatch):
    shares = np.random.default_rng(1).dirichlet(np.full(26, 0.3), 1500)
    shares[:500] = shares[0]
    profiles = {f"S{n}": np.sqrt(share) for n, share in enumerate(shares)}
    monkeypatch.setattr(neighbours, "VISITORS_PER_TASK", 800)
    for num_probes, min_recall in {1000: 1, 16: 0.95}.items():
        neighbours_df = neighbours.nearest_neighbours(
            create_profile_df(spark, profiles), 5, num_probes, 64
        )
        assert compute_recall(neighbours_df, profiles) >= min_recall


def test_recall_and_comparisons_per_symbol_are_stable_at_scale(spark):
    comparisons = []
    for num_symbols in (25_000, 75_000):
        matrix = np.sqrt(np.random.default_rng(1).dirichlet(np.ones(26), num_symbols))
        profiles = create_profile_df(
            spark, {str(n): profile for n, profile in enumerate(matrix)}
        )
        members, probes = neighbours.assign_cells(
            profiles, profiles.where("int(symbol) < 300")
        )
        num_candidates = (
            probes.join(members.groupBy("cell").count(), "cell")
            .agg(F.sum("count"))
            .first()[0]
        )
        comparisons.append(num_candidates / 300)
        matches = to_sorted_rows(neighbours.search_cells(members, probes))
        kth_similarity = np.partition(matrix[:300] @ matrix.T, -6, axis=1)[:, -6]
        assert (
            sum(
                score >= kth_similarity[int(symbol)] - 1e-9
                for symbol, _, score in matches
            )
            >= 0.9 * 1500
        )
    assert comparisons[1] < 1.15 * comparisons[0]


def test_linear_model_fits_with_fewer_examples_than_features(spark):
    train_df = spark.createDataFrame(
        [(0.0, 1.0, 5.0, 0), (1.0, 3.0, 5.0, 1)], ["a", "b", "c", "y"]
    )
    for is_logistic in (False, True):
        model = LinearModel.fit(train_df, ["a", "b", "c"], "y", is_logistic)
        assert to_sorted_rows(train_df.select("y", F.round(model.predict(), 1))) == [
            (0, 0),
            (1, 1),
        ]


def test_clusters_are_compact_and_saved_centroids_reproduce_assignments(
    spark, dataset, path
):
    profiles = compute_volume_profiles(dataset)
    clustered_df, centroids = patterns.cluster_profiles(
        patterns.volume_profiles(Dataset(spark, dataset).snapshots)
    )
    symbols, labels, distances = map(
        np.array, zip(*to_sorted_rows(clustered_df), strict=True)
    )
    matrix = np.array([profiles[symbol] for symbol in symbols])
    means = np.array([matrix[labels == label].mean(axis=0) for label in range(4)])
    distances_to_means = np.linalg.norm(matrix[:, None] - means, axis=2)
    assert sorted(symbols) == sorted(profiles)
    assert np.allclose(
        distances, distances_to_means[np.arange(len(matrix)), labels], atol=1e-7
    )
    assert np.mean(distances_to_means.argmin(axis=1) == labels) >= 0.95
    assert np.sum(distances**2) <= 0.9 * np.sum((matrix - matrix.mean(axis=0)) ** 2)
    patterns.save_centroids(spark, centroids, path("centres"))
    loaded_centroids = patterns.load_centroids(spark, path("centres"))
    assert_same_rows(
        patterns.assign_clusters(create_profile_df(spark, profiles), loaded_centroids),
        clustered_df,
    )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_cluster_count_matches_distinct_profile_count(spark, kinds):
    profiles = {f"S{n}": np.eye(26)[n if n < kinds else 0] for n in range(200)}
    clustered_df, _ = patterns.cluster_profiles(create_profile_df(spark, profiles))
    assert set(to_sorted_rows(clustered_df, "cluster_no", "distance")) == {
        (n, 0) for n in range(kinds)
    }


def test_shard_loads_differ_by_at_most_one_symbol_cost(spark, dataset):
    assignments = to_sorted_rows(lists.balance_shards(spark, dataset))
    stored_lists = plain.read_stored_lists(dataset)
    timings = [
        t for t in rows.read(dataset, "crawl_timings") if t["stage"] == "Total Time"
    ]
    timings_by_symbol = plain.group_by(timings, lambda timing: timing["symbol"])
    symbols = set(stored_lists[max(stored_lists)]) - {None}
    costs = [
        (
            symbol,
            np.mean([t["elapsed_s"] for t in timings_by_symbol[symbol] or timings]),
        )
        for symbol in symbols
    ]
    assert_same_rows([row[:2] for row in assignments], costs)
    shards = plain.group_by(assignments, lambda row: row[2])
    loads = [[row[1] for row in shard] for shard in shards.values()]
    assert sorted(shards) == list(range(math.ceil(len(symbols) / 15)))
    assert all(
        len(load) <= 15 and sum(load) - max(load) <= min(map(sum, loads)) + 1e-9
        for load in loads
    )


def test_polling_plan_respects_worker_capacity_and_prioritises_active_symbols(
    spark, data_root
):
    folder = str(data_root / "sf0.01")
    plan = activity.plan_update_frequency(spark, folder).toPandas()
    stored_lists = plain.read_stored_lists(folder)
    assert len(plan) == 13 * len(set(stored_lists[max(stored_lists)]) - {None})
    assert plan.interval_s.between(60, 1800).all()
    assert (
        plan.groupby(["shard", "period_start"]).worker_share.sum().max() <= 0.8 + 1e-9
    )
    assert (plan.interval_s[plan.trade_gap_s.isna()] == 1800).all()
    assert plan.interval_s.rank().corr(plan.trade_gap_s.rank()) > 0.8


def test_injected_overcounts_are_detected(spark, data_root):
    snapshots = Dataset(spark, data_root / "sf0.01").snapshots.dropDuplicates(
        READING_KEY
    )
    # Inject overcounts: each symbol's first pull after 14:00 holds the day's cumulative volume.
    target_predicate = """download_ts = min(if(hour(download_ts) = 14, download_ts, NULL))
                OVER (PARTITION BY download_date, symbol)"""
    cum_volume = f"sum(volume) OVER (PARTITION BY {', '.join(CONTRACT_DAY_KEY)} ORDER BY download_ts)"
    with_excess_df = materialize(
        snapshots.selectExpr(
            "*", f"if({target_predicate}, {cum_volume} - volume, 0) AS excess"
        )
    )
    injected = dict(
        to_sorted_rows(
            with_excess_df.where("excess > 0")
            .groupBy(F.hash(*DATED_PULL_KEY))
            .sum("excess")
        )
    )

    def detect_overcounts(df):
        return dict(
            to_sorted_rows(
                audits.find_overcounted_pulls(df).select(
                    F.hash(*DATED_PULL_KEY), "excess_volume"
                )
            )
        )

    detected = detect_overcounts(
        with_excess_df.withColumn("volume", expr("volume + excess"))
    )
    false_positives = (
        detected.keys() - injected.keys() - detect_overcounts(with_excess_df).keys()
    )
    recovered_volume = sum(
        min(detected.get(pull, 0), excess) for pull, excess in injected.items()
    )
    assert len(false_positives) <= 0.02 * len(detected)
    assert recovered_volume >= 0.9 * sum(injected.values())


def assert_quantiles(values, probabilities, estimates):
    values = np.array(values)
    for probability, estimate in zip(probabilities, estimates, strict=True):
        assert estimate in values
        assert (values < estimate).sum() <= (probability + 0.005) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - 0.005) * len(values) - 1


def test_approx_quantiles_are_within_rank_error(spark, dataset):
    def fetch_grouped_values(sql):
        return {
            row[:2]: row[2]
            for row in connect(dataset).execute(f"{sql} GROUP BY ALL").fetchall()
        }

    timings = fetch_grouped_values(
        "SELECT stage, hour(download_ts), list(elapsed_s) FROM crawl_timings"
    )
    for row in to_sorted_rows(pages.approx_stage_percentiles(spark, dataset)):
        assert row[2] == len(timings[row[:2]])
        assert_quantiles(timings.pop(row[:2]), [0.5, 0.95, 0.99], row[3:])
    trades = fetch_grouped_values(
        "SELECT download_date, hour(download_ts), list(volume) "
        "FROM option_snapshots WHERE volume > 0"
    )
    for row in to_sorted_rows(market.approx_volume_distribution(spark, dataset)):
        assert row[2:4] == (len(trades[row[:2]]), max(trades[row[:2]]))
        assert_quantiles(trades.pop(row[:2]), [0.5, 0.9, 0.99], row[4:])
    assert not timings and not trades


def test_approx_contract_counts_are_within_tolerance(spark, dataset):
    rows_by_day = plain.group_by(
        rows.read(dataset, "option_snapshots"), lambda row: row["download_date"]
    )
    traded_to_date = set()
    for day, *estimates in to_sorted_rows(
        history.approx_traded_contracts(spark, dataset)
    ):
        quoted = plain.group_by(
            rows_by_day.pop(day), lambda row: (row["symbol"], row["contract_name"])
        )
        traded = {
            key
            for key, snapshots in quoted.items()
            if any((row["volume"] or 0) > 0 for row in snapshots)
        }
        traded_to_date |= traded
        assert estimates == pytest.approx(
            [len(quoted), len(traded), len(traded_to_date)], rel=0.05, abs=2
        )
    assert not rows_by_day
