"""Table scans that apply the declared schema and filter by day and symbol."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chaintape import schemas
from chaintape.functions import clock
from chaintape.operators.quotes import SymbolFilter, filter_by_day_and_symbols


def scan_snapshots(
    spark: SparkSession,
    path: str,
    day: date | None = None,
    symbols: SymbolFilter = None,
) -> DataFrame:
    """Read stored snapshots, optionally filtered by day and symbols."""
    return filter_by_day_and_symbols(
        spark.read.schema(schemas.SNAPSHOTS).parquet(path), day, symbols
    )


def scan_page_loads(
    spark: SparkSession,
    path: str,
    day: date | None = None,
    symbols: SymbolFilter = None,
) -> DataFrame:
    """Read landed page loads, optionally filtered by day and symbols."""
    loads = ensure_min_parallelism(spark.read.schema(schemas.PAGE_LOADS).parquet(path))
    if day is not None:
        loads = loads.filter(clock.is_on_date("download_ts", day))
    return filter_by_day_and_symbols(loads, symbols=symbols)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it has so few partitions that most cores would be idle.

    Quotes and HTML compress so well that even one small file can be expensive to process.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
