"""File source, checkpoint and trigger configuration shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# By default, Spark ignores files last modified over a week before the newest file it has seen.
_MAX_FILE_AGE = "365000d"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files under ``path``, oldest first, at most ``max_files`` per micro-batch.

    Partition discovery is disabled. ``download_date`` is derived from ``download_ts``, because the
    data files of a date-partitioned table do not contain the partition column.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream_df = reader.parquet(path)
    if "download_date" in schema.names:
        return stream_df.withColumn("download_date", stream_df.download_ts.cast("date"))
    return stream_df


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger for a streaming query. The default trigger is ``availableNow``.

    With an ``interval`` such as ``"30 seconds"``, the query runs until stopped. On restart it resumes
    from ``checkpoint`` and may reprocess its last micro-batch, which all jobs tolerate.
    """

    checkpoint: str
    interval: str | None = None

    def each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start the query and call ``handler`` on each micro-batch."""
        return self._start(stream_df, lambda df, _batch_id: handler(df))

    def each_named_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Like ``each_batch``, but also pass a unique batch name that is stable across restarts."""

        @cache
        def get_query_id() -> str:
            metadata_df = stream_df.sparkSession.read.json(
                f"{self.checkpoint}/metadata", "id string"
            )
            return metadata_df.first().id

        return self._start(
            stream_df, lambda df, batch_id: handler(df, f"{get_query_id()}-{batch_id}")
        )

    def _start(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger_options).foreachBatch(handler).start()
