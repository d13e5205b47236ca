"""Queries that fit a model to the history."""

from pyspark.sql import DataFrame, SparkSession

from chaintape.models import crawl_time, forecasts, lost_volume, neighbours, patterns
from chaintape.sources.dataset import Dataset
from chaintape.sources.scratch import new_scratch_path


def similar_intraday_symbols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each symbol's five nearest neighbours by intraday volume profile."""
    return neighbours.nearest_neighbours(
        patterns.volume_profiles(Dataset(spark, sf_dir).snapshots)
    )


def intraday_pattern_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group symbols into four clusters by intraday volume profile and save the centroids."""
    profiles = patterns.volume_profiles(Dataset(spark, sf_dir).snapshots)
    assignments, centroids = patterns.cluster_profiles(profiles)
    patterns.save_centroids(spark, centroids, new_scratch_path(spark, "centres"))
    return assignments


def estimate_lost_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each symbol's daily volume, including volume traded after its last pull."""
    return lost_volume.estimate_lost_volume(Dataset(spark, sf_dir).snapshots)


def next_pull_trades_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that a pull has new volume, backtested on the last three days."""
    return _backtest(forecasts.NEXT_PULL_TRADES, spark, sf_dir)


def afternoon_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast afternoon volume as of noon, backtested on the last three days."""
    return _backtest(forecasts.AFTERNOON_VOLUME, spark, sf_dir)


def underlying_direction_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that the underlying's next close is higher.

    The model is backtested on the last three days.
    """
    return _backtest(forecasts.UNDERLYING_DIRECTION, spark, sf_dir)


def crawl_time_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit pull duration in seconds as a function of page load counts."""
    dataset = Dataset(spark, sf_dir)
    return crawl_time.fit_crawl_time(dataset.loads, dataset.timings)


def _backtest(
    forecast: forecasts.Forecast, spark: SparkSession, folder: str
) -> DataFrame:
    return forecast.backtest(
        Dataset(spark, folder).snapshots, new_scratch_path(spark, "model")
    )
