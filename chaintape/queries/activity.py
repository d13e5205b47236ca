"""Queries for option trading activity and symbol polling frequency."""

from pyspark.sql import DataFrame, SparkSession

from chaintape.operators import activity, polling
from chaintape.plans import analysis
from chaintape.schemas import SYMBOL_DAY_KEY
from chaintape.sources.dataset import Dataset
from chaintape.sources.scratch import new_scratch_path


def activity_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a daily heatmap of symbols by 15-minute bucket, which reveals worker outages."""
    dataset = Dataset(spark, sf_dir)
    return activity.activity_heatmap(dataset.snapshots, dataset.lists)


def normalize_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the normalized heatmap scores in long format, with their raw volumes."""
    buckets = activity.bucket_totals(Dataset(spark, sf_dir).snapshots)
    return activity.label_buckets(activity.normalize_activity(buckets))


def feed_to_activity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 15-minute volumes and activity scores directly from the feed."""
    return activity.feed_activity_scores(Dataset(spark, sf_dir).quotes)


def daily_analysis_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report volume, pull count and gaps between trades per symbol and day."""
    return activity.daily_report(Dataset(spark, sf_dir).snapshots)


def publish_day_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the daily analysis tables and read back the table of runs between trades."""
    dataset = Dataset(spark, sf_dir)
    input_paths = dataset.path("option_snapshots"), dataset.path("symbol_lists")
    return analysis.publish_analysis(
        spark, *input_paths, new_scratch_path(spark, "analysis")
    )["runs"].read()


def eod_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total volume per symbol and day."""
    return daily_analysis_report(spark, sf_dir).select(*SYMBOL_DAY_KEY, "volume")


def pull_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count pulls per symbol and day."""
    return daily_analysis_report(spark, sf_dir).select(*SYMBOL_DAY_KEY, "pulls")


def positive_volume_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the min and max gap between pulls with positive volume, per symbol and day."""
    return daily_analysis_report(spark, sf_dir).select(
        *SYMBOL_DAY_KEY, "min_gap_s", "max_gap_s"
    )


def volume_by_pull(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate volume by pull."""
    return activity.volume_by_pull(Dataset(spark, sf_dir).snapshots)


def volume_by_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate volume by symbol and 15-minute bucket."""
    return activity.volume_by_bucket(Dataset(spark, sf_dir).snapshots)


def volume_bucket_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot raw volumes into a matrix of symbols by 15-minute bucket."""
    return activity.pivot_buckets(
        activity.assign_buckets(Dataset(spark, sf_dir).snapshots)
    )


def tag_volume_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split pulls into runs between trades and tag each pull with its run number."""
    return activity.tag_volume_runs(volume_by_pull(spark, sf_dir).drop("row_count"))


def intraday_volume_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each symbol's volume distribution across 15-minute buckets."""
    return activity.intraday_volume_profile(Dataset(spark, sf_dir).snapshots)


def spread_volume_over_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Redistribute volume across 15-minute buckets to smooth the spikes that follow outages."""
    return activity.spread_volume_over_gaps(Dataset(spark, sf_dir).snapshots)


def pull_cadence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the observed polling frequency of each symbol."""
    return polling.pull_cadence(Dataset(spark, sf_dir).snapshots)


def slower_polling_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the savings and data loss from polling every 15, 30 or 60 minutes."""
    return polling.simulate_slower_polling(Dataset(spark, sf_dir).snapshots)


def plan_update_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend a polling interval for each listed symbol and 30-minute window."""
    dataset = Dataset(spark, sf_dir)
    return polling.plan_update_frequency(
        dataset.snapshots, dataset.timings, dataset.lists
    )
