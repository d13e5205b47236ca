"""Partitioned Parquet tables with a declared schema and retry-safe write operations.

A table is a plain directory that any Parquet reader can open. Concurrent appends are safe.
Overwrites require a single writer for the affected partitions.
"""

import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from chaintape.functions import clock
from chaintape.operators.numbering import assign_chunks
from chaintape.schemas import SchemaMismatchError
from chaintape.sources import files

_IF_EXISTS_MODES = ("append", "replace", "fail")
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16


class TableExistsError(FileExistsError):
    """Raised when a write with ``if_exists="fail"`` targets an existing table."""


@dataclass(frozen=True)
class PullSpan:
    """Ranges of pull timestamps, sorted by start time."""

    ranges: list[tuple[datetime, datetime]]

    @classmethod
    def of(cls, df: DataFrame, margin: timedelta = timedelta(0)) -> "PullSpan":
        """Collect one min/max ``download_ts`` range per day, padded by ``margin`` at both ends."""
        by_day = df.groupBy(col("download_ts").cast("date"))
        bounds = by_day.agg(F.min("download_ts"), F.max("download_ts")).collect()
        return cls(sorted((start - margin, end + margin) for _, start, end in bounds))

    def __or__(self, other: "PullSpan") -> "PullSpan":
        return PullSpan(sorted(self.ranges + other.ranges))

    @property
    def first(self) -> datetime:
        """The earliest timestamp."""
        return self.ranges[0][0]

    @property
    def last(self) -> datetime:
        """The latest timestamp."""
        return max(end for _, end in self.ranges)

    @property
    def days(self) -> list[date]:
        """The sorted dates that the ranges overlap."""
        ordinals = (
            range(start.toordinal(), end.toordinal() + 1) for start, end in self.ranges
        )
        return sorted(map(date.fromordinal, set().union(*ordinals)))

    @property
    def times(self) -> Column:
        """A predicate covering all ranges. The last is separate so late data cannot widen it."""
        predicate = lit(False)
        for subspan in map(
            PullSpan, filter(None, (self.ranges[:-1], self.ranges[-1:]))
        ):
            start, end = map(clock.local_literal, (subspan.first, subspan.last))
            predicate |= col("download_ts").between(start, end)
        return predicate

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``download_date`` row per day in the span."""
        date_literals = ", ".join(f"DATE '{day}'" for day in self.days)
        return spark.sql(
            f"SELECT explode(CAST(array({date_literals}) AS ARRAY<DATE>)) AS download_date"
        )


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``, partitioned by the ``partition_by`` column.

    The files of each write cover disjoint ``sort_by`` ranges, which enables data skipping.
    If ``file_rows`` is set, every file in a partition except the last has exactly that many rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str = "download_date"
    sort_by: tuple[str, ...] = ()
    file_rows: int | None = None

    @property
    def order(self) -> list[str]:
        """The write sort order: the partition column followed by ``sort_by``."""
        return [self.partition_by, *self.sort_by]

    def exists(self) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path)

    def unsorted(self) -> "Table":
        """Return a handle to this table whose writes keep the input order and skip the shuffle."""
        return replace(self, sort_by=())

    def partitions(self) -> list[str]:
        """List the existing partition values as sorted strings."""
        partition_dirs = files.glob_paths(
            self.spark, f"{self.path}/{self.partition_by}=*"
        )
        return [path.rpartition("=")[2] for path in partition_dirs]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current rows. A missing table reads as empty; other read errors propagate.

        If ``partitions`` is given, only their files are listed. Unpartitioned Parquet files that
        contain the partition column are supported as read-only tables.
        """
        reader = self.spark.read.schema(self.schema)
        if partitions is None:
            paths = [self.path] if self.exists() else []
        elif self._is_unpartitioned():
            return self.read().filter(col(self.partition_by).isin(list(partitions)))
        else:
            reader = reader.option("basePath", self.path)
            paths = self._folders_of(partitions)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self._conform(reader.parquet(*paths))

    def read_span(self, span: PullSpan) -> DataFrame:
        """Read the rows pulled within ``span``, using Parquet statistics to skip other files."""
        return self.read(span.days).filter(span.times)

    def write(self, df: DataFrame, if_exists: str = "append") -> None:
        """Write ``df``. If the table exists, ``append`` to it, ``replace`` it or ``fail``.

        Schema columns missing from ``df`` are written as null.
        """
        if if_exists not in _IF_EXISTS_MODES:
            raise ValueError(f"if_exists must be one of {_IF_EXISTS_MODES}")
        if if_exists == "fail" and self.exists():
            raise TableExistsError(self.path)
        if if_exists == "replace":
            files.validate_overwrite_target(
                self.spark, self.path, f"{self.partition_by}=*"
            )
            self._writer(df, "static").mode("overwrite").parquet(self.path)
        else:
            self.append(df)

    def append(self, df: DataFrame, prefix: str = "") -> list[str]:
        """Append all of ``df`` or nothing, and return the affected partition values.

        Files are written to a hidden staging directory unique to this append, then moved into the
        table with ``prefix`` prepended to their names. If the commit is interrupted, the next
        ``recover`` call by any writer completes it.
        """
        writer = self._writer(df, "static")
        staging_dir = self._prepare(writer, "files", "appending", prefix)
        partition_dirs = files.glob_paths(self.spark, f"{staging_dir.path}/files/*=*")
        self._finish_append(staging_dir.path)
        staging_dir.remove()
        return [path.rpartition("=")[2] for path in partition_dirs]

    def append_new(
        self, df: DataFrame, key_cols: Sequence[str], span: PullSpan | None = None
    ) -> None:
        """Append only rows whose key is not in the table yet, so retries are idempotent.

        Pass the ``span`` of ``df`` to limit the lookup of existing keys to those time ranges.
        """
        self.recover(span and span.days)
        existing = self.read() if span is None else self.read_span(span)
        self.write(df.join(existing.select(*key_cols), list(key_cols), "left_anti"))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Use ``rewrite`` if ``df`` cannot be recomputed without this table.
        """
        self._writer(df, "dynamic").mode("overwrite").parquet(self.path)

    def rewrite(
        self, partitions: Collection, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform`` to their rows, without risking data loss.

        Spark deletes the old partition just before moving the new one in. The new rows are
        therefore staged in a hidden directory first, so ``recover`` can finish an interrupted swap.
        """
        if not partitions:
            return
        self.recover()
        transformed = transform(self.read(partitions))
        if not self._folders_of(partitions):
            self.replace_partitions(transformed)
            return
        writer = self._partitioned(self._conform(transformed))
        staging_dir = self._prepare(writer, "rows", "ready")
        self._publish(staging_dir.path)
        staging_dir.remove()

    def recover(self, partitions: Collection | None = None) -> None:
        """Complete appends and rewrites that were interrupted mid-commit.

        If ``partitions`` is given, skip rewrites of other partitions, which may still be running.
        """
        for staging_path in files.glob_paths(self.spark, f"{self.path}/_pending-*"):
            if files.exists(self.spark, f"{staging_path}/appending"):
                self._finish_append(staging_path)
            elif files.exists(self.spark, f"{staging_path}/ready"):
                if partitions is None or self._saved_in(staging_path)._folders_of(
                    partitions
                ):
                    self._publish(staging_path)

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``updates`` as ``merge_fn(existing, updates)``."""
        affected_partitions = collect_partition_values(updates, self.partition_by)
        self.rewrite(affected_partitions, lambda existing: merge_fn(existing, updates))

    def _is_unpartitioned(self) -> bool:
        return files.is_file(self.spark, self.path) or bool(
            files.glob_paths(self.spark, f"{self.path}/*.parquet")
        )

    def _folders_of(self, partitions: Collection) -> list[str]:
        partition_dirs = (
            f"{self.path}/{self.partition_by}={value}" for value in partitions
        )
        return [path for path in partition_dirs if files.exists(self.spark, path)]

    def _prepare(
        self, writer: DataFrameWriter, data_subdir: str, marker: str, prefix: str = ""
    ) -> files.OwnFolder:
        """Write to ``data_subdir`` of a hidden staging directory and add ``marker`` on success."""
        staging_dir = files.OwnFolder(self.spark, self.path, f"_pending-{prefix}")
        try:
            writer.parquet(f"{staging_dir.path}/{data_subdir}")
        except BaseException:
            staging_dir.remove()
            raise
        files.make_folder(self.spark, f"{staging_dir.path}/{marker}")
        return staging_dir

    def _move_in(self, staging_path: str) -> None:
        prefix = staging_path.rpartition("/_pending-")[2].rpartition("-")[0]
        for source in files.glob_paths(
            self.spark, f"{staging_path}/files/*=*/*.parquet"
        ):
            partition, filename = source.split("/")[-2:]
            files.make_folder(self.spark, f"{self.path}/{partition}")
            files.move_once(
                self.spark, source, f"{self.path}/{partition}/{prefix}{filename}"
            )

    def _finish_append(self, staging_path: str) -> None:
        try:
            self._move_in(staging_path)
            files.move(
                self.spark, f"{staging_path}/appending", f"{staging_path}/published"
            )
        except (OSError, Py4JJavaError):
            # The original writer or a concurrent recovery may have completed the commit first.
            if files.exists(self.spark, f"{staging_path}/appending"):
                raise

    def _saved_in(self, staging_path: str) -> "Table":
        return replace(self, path=f"{staging_path}/rows")

    def _publish(self, staging_path: str) -> None:
        self.replace_partitions(self._saved_in(staging_path).read())
        files.move(self.spark, f"{staging_path}/ready", f"{staging_path}/published")

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        if self._is_unpartitioned():
            raise SchemaMismatchError(
                f"{self.path} is not partitioned by {self.partition_by}"
            )
        return (
            self._partitioned(self._clustered(self._conform(df)))
            .option("maxRecordsPerFile", self.file_rows or 0)
            .option("partitionOverwriteMode", overwrite_mode)
            # With the default attempt ID, a write would also commit files left by a killed job.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        )

    def _partitioned(self, df: DataFrame) -> DataFrameWriter:
        """Build a partitioned writer, enabling concurrent file writers unless already configured.

        By default Spark would sort, and so spill, all of a task's rows to split them by partition.
        """
        if df.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None:
            df.sparkSession.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
        return df.write.partitionBy(self.partition_by).option("compression", "zstd")

    def _clustered(self, df: DataFrame) -> DataFrame:
        if not self.sort_by:
            return df
        sort_cols = self.order
        if not self.file_rows:
            return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        chunked, num_chunks = assign_chunks(
            df, sort_cols[:1], self.sort_by, self.file_rows, exact=True
        )
        repartitioned = chunked.repartitionById(num_chunks, "stretch")
        return repartitioned.select(df.columns).sortWithinPartitions(*sort_cols)

    def _conform(self, df: DataFrame) -> DataFrame:
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        actual_types = {
            field.name: field.dataType.simpleString() for field in df.schema
        }
        if unexpected_fields := actual_types.items() - expected_types.items():
            raise SchemaMismatchError(
                f"{self.path} does not declare {sorted(unexpected_fields)}"
            )
        return df.selectExpr(
            *(
                name if name in actual_types else f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in expected_types.items()
            )
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*columns).limit(0)


def collect_partition_values(df: DataFrame, column: str = "download_date") -> list:
    """Collect distinct partition values. These are hours, days or months, so the list is small."""
    return [row[0] for row in df.select(column).distinct().collect()]
