"""SparkSession factory with defaults tuned for these jobs. Any other session also works."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split partitions skewed by a hot symbol, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    conf = SparkConf().setAll(list((DEFAULTS | (settings or {})).items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("chaintape").config(conf=conf).getOrCreate()
