"""Pack documents into fixed-length training sequences using bounded-space online best-fit."""

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from chaintape.llm.batches import (
    array_from_bytes,
    prepare_workers,
    to_valid_utf8,
    with_computed_columns,
)
from chaintape.llm.tokenizer import Encoder

ID_BYTES = 4
DOCS_PER_SHARD = 16_384

_SHARD_SHIFT = 32


def compute_num_shards(num_docs: int) -> int:
    """Return the number of shards to pack in parallel. Each wastes about half a final sequence."""
    return max(1, math.ceil(num_docs / DOCS_PER_SHARD))


def encode_and_chunk(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each text, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns the id, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).
    All pieces except a document's first are full. A null or empty text yields one piece containing
    only ``end_id``. Every row is treated as a document, even if its id is null or duplicated.
    """
    encode = partial(_encode_with_eos, end_id=end_id)
    texts = docs.select(id_col, text_col)
    encoded = with_computed_columns(
        texts, to_valid_utf8(text_col), encode, encoder, "ids binary"
    )
    num_tokens = (octet_length("ids") / ID_BYTES).cast("int")
    last_piece = ((num_tokens - 1) / capacity).cast("int")
    piece = col("piece")
    stop = num_tokens - (last_piece - piece) * capacity
    start = greatest(stop - capacity, lit(0))
    return encoded.withColumn("piece", explode(sequence(lit(0), last_piece))).select(
        id_col,
        piece,
        start.cast("long").alias("start"),
        (stop - start).cast("long").alias("length"),
        substr("ids", start * ID_BYTES + 1, (stop - start) * ID_BYTES).alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    shards: int,
    capacity: int = 1024,
    open_bins: int = 256,
    lookahead: int = 256,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Rows are hash-partitioned into ``shards`` partitions and streamed through a packer in row-hash
    order, so the result is independent of input order and task retries. Each packer keeps at most
    ``open_bins`` sequences open. It buffers ``lookahead`` rows and places the longest first, which
    wastes about a third as much space as packing row by row. Only the lengths are sent to Python;
    the rest of each row, such as its token ids, stays in the JVM.

    Duplicate rows are packed separately. Rows whose length is null or outside 1 to ``capacity`` get
    nulls. Existing columns with the output names are overwritten.
    """
    if min(shards, capacity, open_bins, lookahead) < 1:
        raise ValueError("shards, capacity, open_bins and lookahead must be positive")
    df = pieces.drop("sequence_id", "offset")
    hashable_cols = [
        f"`{name}`" for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    row_hash = xxhash64(*hashable_cols).alias("draw")
    shard = pmod(row_hash, lit(shards)).cast("int").alias("shard")
    sharded = df.select(struct("*").alias("row"), shard, row_hash).repartitionById(
        shards, "shard"
    )
    prepare_workers(pieces.sparkSession)

    @arrow_udf("sequence_id long, offset long")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _pack_partition(
            map(pa.RecordBatch.from_struct_array, batches),
            capacity,
            open_bins,
            lookahead,
        )

    # A row's placement depends on the other rows. Marking the UDF nondeterministic blocks filter
    # pushdown, and wrapping it in a generator blocks limit pushdown.
    placement = pack.asNondeterministic()(
        struct("shard", col("row.length").alias("length"))
    )
    packed = sharded.sortWithinPartitions("draw").select(
        "row", inline(array(placement))
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its token ``ids``, ``documents`` and their ``offsets``."""
    part = struct("offset", col(id_col).alias("document"), "ids")
    assigned = packed.filter(col("sequence_id").isNotNull())
    sequences = assigned.groupBy("sequence_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.document").alias("documents"),
        col("parts.offset").alias("offsets"),
    )


class BestFitPacker:
    """Online best-fit bin packer that closes the fullest bin to stay within ``open_bins``.

    Bit ``n`` of a bitset is set while some open bin has ``n`` free slots, so the best fit for an
    item is given by the lowest set bit at or above its length.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._open_bins = open_bins
        self._bins_by_space: list[list[int]] = [[] for _ in range(capacity)]
        self._spaces = self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its zero-based bin id and its offset within that bin."""
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._open == self._open_bins and length < self._capacity:
                self._take(_lowest_set_bit(self._spaces))
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if remaining := free_space - length:
            self._bins_by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _encode_with_eos(encoder: Encoder, texts: pa.Array, end_id: int) -> list[pa.Array]:
    encoded = encoder.encode(texts)
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy().astype("<u4"), offsets[1:], end_id)
    byte_offsets = (offsets + np.arange(len(offsets))) * ID_BYTES
    return [array_from_bytes(ids.view(np.uint8), byte_offsets, pa.large_binary())]


def _pack_partition(
    batches: Iterator[pa.RecordBatch], capacity: int, open_bins: int, lookahead: int
):
    """Pack one partition, which must contain a single shard."""
    packer = BestFitPacker(capacity, open_bins)
    for batch in _rebatch(batches, lookahead):
        base_id = batch["shard"][0].as_py() << _SHARD_SHIFT
        lengths = batch["length"].to_pylist()
        sequence_ids, offsets = [None] * len(batch), [None] * len(batch)
        valid_indices = [
            i for i, length in enumerate(lengths) if 1 <= (length or 0) <= capacity
        ]
        for i in sorted(valid_indices, key=lengths.__getitem__, reverse=True):
            bin_id, offsets[i] = packer.place(lengths[i])
            sequence_ids[i] = base_id + bin_id
        columns = [pa.array(values, pa.int64()) for values in (sequence_ids, offsets)]
        yield pa.StructArray.from_arrays(columns, names=["sequence_id", "offset"])


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``size``, regardless of Spark's batch boundaries."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer
