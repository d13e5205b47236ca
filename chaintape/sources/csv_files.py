"""CSV I/O: lossless round-trip exports and a line-numbered reader for external files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chaintape.operators.numbering import number_rows
from chaintape.sources import files

# Multiline fields make a file unsplittable, so cap each file at a size one task can process.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, overwriting any previous export at ``path``.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    files.validate_overwrite_target(df.sparkSession, path, "part-*.csv")
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``export_csv``, failing if any does not match ``schema``."""
    # Spark reads "" as null unless nullValue is overridden; an empty field stays null either way.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=null_sentinel,
    )
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files recursively into ``file_name``, 1-based ``line_no`` and ``line_text``."""
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    lines_with_metadata = lines.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    numbered_lines = number_rows(
        lines_with_metadata, ["file_name"], ["place"], block=col("split_start")
    )
    return numbered_lines.selectExpr(
        "file_name", "position + 1 AS line_no", "line_text"
    )
