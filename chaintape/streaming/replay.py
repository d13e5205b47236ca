"""Replay archived tables through a streaming job for testing or to rebuild its output."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from chaintape.sources import files, scratch
from chaintape.sources.scans import ensure_min_parallelism
from chaintape.sources.tables import collect_partition_values
from chaintape.streaming.runtime import StreamRun, read_parquet_stream

NUM_REPLAY_BATCHES = 3


def replay_batch_number(
    df: DataFrame, time_column: str, num_batches: int = NUM_REPLAY_BATCHES
) -> Column:
    """Return a zero-based batch number that splits ``df`` into consecutive ranges of whole days."""
    day = col(time_column).cast("date")
    days = sorted(collect_partition_values(df.select(day.alias("day")), "day"))
    boundaries = {
        days[len(days) * i // num_batches] for i in range(1, num_batches) if days
    }
    return sum(((day >= boundary).cast("int") for boundary in boundaries), lit(0))


def replay(
    start_query: Callable[..., StreamingQuery],
    time_column: str,
    *tables: DataFrame,
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Call ``start_query(*streams, run=...)`` and replay ``tables`` in ``time_column`` order.

    The rows are written once, in parallel. Each batch is then moved into the source directory as a
    whole, and the job processes it before the next one arrives.
    """
    spark = tables[0].sparkSession
    batch_number_col = replay_batch_number(tables[0], time_column, num_batches)
    with scratch.create_scratch_folder(spark, "replay") as folder:
        source_dirs = [f"{folder.path}/{i}" for i in range(len(tables))]
        streams = []
        for source_dir, df in zip(source_dirs, tables, strict=True):
            batched_df = ensure_min_parallelism(df).withColumn(
                "delivery", batch_number_col
            )
            batched_df.write.partitionBy("delivery").parquet(f"{source_dir}/due")
            files.make_folder(spark, f"{source_dir}/landed")
            streams.append(
                read_parquet_stream(spark, f"{source_dir}/landed", df.schema)
            )

        query = start_query(
            *streams, run=StreamRun(f"{folder.path}/progress", "0 seconds")
        )
        try:
            for batch_number in range(num_batches):
                for source_dir in source_dirs:
                    if files.exists(
                        spark,
                        staged_path := f"{source_dir}/due/delivery={batch_number}",
                    ):
                        files.move(
                            spark, staged_path, f"{source_dir}/landed/{batch_number}"
                        )
                # The first call can return early if a file listing started before the move.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
