"""Ship this package to executors and run Python functions on size-bounded Arrow slices."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintape.sources import files
from chaintape.sources.scratch import create_scratch_folder

SLICE_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's code in its Python workers.

    Arrow batches are capped at a few slices unless the session already sets a limit. At Spark's
    default size, the JVM and Python copies use hundreds of megabytes of off-heap memory per core.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was loaded from an archive."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    scratch_path = create_scratch_folder(spark, "code").path
    zip_path = f"{scratch_path}/{scratch_path.rpartition('/')[2]}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)


def to_valid_utf8(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[Any, pa.Array], Iterable],
    model: Any,
    output_ddl: str,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by calling ``compute_fn(model, slice of input_col)``.

    ``compute_fn`` returns one array per output column. Only ``input_col`` is sent to the Python
    workers, and existing columns with the same names are replaced. ``model`` is broadcast, so the
    caller must bound its size.
    """
    prepare_workers(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    output_schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                results = zip(
                    compute_fn(broadcast_model.value, batch_slice), fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        pa.default_memory_pool().release_unused()

    result_struct = compute_columns(input_col)
    return df.withColumns({name: result_struct[name] for name in output_schema.names})


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``map_fn`` with ``mapInArrow`` after making this package available to the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(map_fn, schema)


def map_records(
    df: DataFrame,
    map_fn: Callable[[Iterator[dict]], Iterable[dict]],
    output_ddl: str,
    batch_rows: int = 256,
) -> DataFrame:
    """Stream each partition through ``map_fn`` as dictionaries, for jobs that perform file I/O."""
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(batches):
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), batch_rows)
            for record in batch.slice(start, batch_rows).to_pylist()
        )
        for results in batched(map_fn(records), batch_rows):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return map_batches(df, process_partition, output_schema)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield contiguous slices that exceed ``SLICE_BYTES`` by at most one value."""
    slice_ids = sizes_to_offsets(_sizes(values))[:-1] // SLICE_BYTES
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:stop]


def _sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_sizes, values.flatten()))
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    if pa.types.is_list(values.type):
        return values.value_lengths().fill_null(0).to_numpy().astype(np.int64) * 4
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Invert ``flatten_to_bytes`` into a large string or binary array without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
