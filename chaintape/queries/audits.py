"""Data quality queries for the collected data."""

from pyspark.sql import DataFrame, SparkSession

from chaintape.operators import audits, exports, increments
from chaintape.sources.dataset import Dataset
from chaintape.sources.scratch import create_scratch_folder


def volume_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find feed readings where cumulative volume decreased."""
    return increments.volume_corrections(Dataset(spark, sf_dir).quotes)


def feed_delay_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the observed delay of the site's quotes."""
    return audits.measure_feed_delay(Dataset(spark, sf_dir).snapshots)


def frozen_feed_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stale feed periods, during which the source timestamp did not advance."""
    return audits.find_stale_feed_periods(Dataset(spark, sf_dir).snapshots)


def incomplete_pulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored pulls with missing expirations."""
    return audits.find_incomplete_pulls(Dataset(spark, sf_dir).snapshots)


def contract_name_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored option types, strikes and expirations that do not match the contract name."""
    return audits.audit_contract_names(Dataset(spark, sf_dir).snapshots)


def overcounted_pull_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored pulls that contain cumulative daily volume instead of increments."""
    return audits.find_overcounted_pulls(Dataset(spark, sf_dir).snapshots)


def reconcile_with_eod_download(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the sum of stored increments with the totals in the end-of-day downloads."""
    dataset = Dataset(spark, sf_dir)
    with create_scratch_folder(spark, "headers") as scratch_dir:
        readings = exports.extract_valid_readings(dataset.export_lines, scratch_dir)
        return exports.reconcile_with_exports(dataset.snapshots, readings)
