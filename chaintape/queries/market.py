"""Market analytics queries over the snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from chaintape.operators import market, sketches
from chaintape.sources.dataset import Dataset


def top_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 contracts by volume for each day."""
    return market.top_contracts(Dataset(spark, sf_dir).snapshots)


def unusual_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each symbol's daily volume with its recent baseline."""
    return market.unusual_volume(Dataset(spark, sf_dir).snapshots)


def volume_by_expiry_and_moneyness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily volume by time to expiration and moneyness."""
    return market.volume_by_expiry_and_moneyness(Dataset(spark, sf_dir).snapshots)


def put_call_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the put-call ratio per symbol and day."""
    return market.put_call_ratio(Dataset(spark, sf_dir).snapshots)


def flow_return_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate the call-put imbalance with the underlying's forward return."""
    return market.flow_return_correlation(Dataset(spark, sf_dir).snapshots)


def underlying_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 15-minute price bars for each underlying."""
    return market.underlying_bars(Dataset(spark, sf_dir).snapshots)


def contract_daily_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build daily price bars for each traded contract."""
    return market.contract_daily_bars(Dataset(spark, sf_dir).snapshots)


def chain_as_of_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each option chain as of the end of each 15-minute bucket."""
    return market.chain_as_of_buckets(Dataset(spark, sf_dir).snapshots)


def open_interest_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the day-over-day change in open interest for each contract."""
    return market.open_interest_change(Dataset(spark, sf_dir).snapshots)


def atm_term_structure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the closing at-the-money implied volatility per expiration."""
    return market.atm_term_structure(Dataset(spark, sf_dir).snapshots)


def approx_volume_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distribution of contract volume between consecutive pulls, by day and hour."""
    return sketches.volume_distribution(Dataset(spark, sf_dir).snapshots)


def approx_heavy_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: contracts with at least 10% of their symbol's volume."""
    return sketches.find_heavy_hitter_contracts(Dataset(spark, sf_dir).snapshots)
