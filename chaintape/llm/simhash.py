"""Near-duplicate detection by SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

Fingerprints are split into blocks, and any two within Hamming distance ``d`` differ in at most
``d`` blocks. Each combination of all but ``d`` blocks is a join key, so every near-duplicate pair
shares at least one bucket, where its distance is verified.
"""

from functools import cache, partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    struct,
    xxhash64,
)

from chaintape.llm.batches import (
    map_batches,
    iter_slices,
    to_valid_utf8,
    with_computed_columns,
)
from chaintape.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from chaintape.sources.files import OwnFolder
from chaintape.sources.scratch import create_scratch_folder, stage

SEED = 42

_SHINGLE_BATCH_SIZE = 65_535
_EDGE_BATCH_SIZE = 1 << 20


def add_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add the 64-bit ``fingerprint`` of each full text, overwriting any column of that name.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in over half
    of the shingles' XXH64 hashes, counting duplicates. A text shorter than a shingle is treated as
    one shingle, and a text that is null or has no words gets fingerprint 0.
    """
    return with_computed_columns(
        docs,
        to_valid_utf8(text_col),
        _fingerprint_batch,
        shingle_words,
        "fingerprint long",
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its component.

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``, including
    texts with no words. Duplicate rows are preserved. Rows with a null id are connected too, but
    are ignored when choosing the component id. Only distinct fingerprints are searched, so exact
    duplicates add no comparisons.
    """
    spark = docs.sparkSession
    fingerprinted = add_fingerprints(docs, shingle_words, text_col)
    with create_scratch_folder(spark, "simhash") as folder:
        fingerprints = stage(
            fingerprinted.select(col(id_col).alias("id"), "fingerprint"), folder
        )
        distinct_fingerprints = stage(
            fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id")),
            folder,
        )
        edges = link_fingerprints(distinct_fingerprints, folder, max_distance)
        roots = connected_components(edges, folder).withColumnRenamed(
            "node", "fingerprint"
        )

        def add_root(df: DataFrame) -> DataFrame:
            joined = df.join(roots, "fingerprint", "left")
            return joined.withColumn("root", coalesce("root", "fingerprint"))

        component_ids = (
            add_root(distinct_fingerprints)
            .groupBy("root")
            .agg(F.min("first_id").alias("component_id"))
        )
        labelled = add_root(fingerprints).join(stage(component_ids, folder), "root")
        return stage(
            labelled.select(col("id").alias(id_col), "fingerprint", "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to one row per ``group_near_duplicates`` group, preserving all columns.

    The row with the smallest id is kept. One row remains even when ids are duplicated or null.
    """
    row_key = struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("name"),
        xxhash64(to_valid_utf8(text_col)).alias("content"),
    )
    keyed = docs.select(row_key.alias("id"), struct("*").alias("row"))
    texts = keyed.select("id", col("row")[text_col].alias("text"))
    groups = group_near_duplicates(texts, shingle_words, max_distance, id_col="id")
    canonical_ids = groups.filter("id = component_id").select("id").distinct()
    return (
        keyed.dropDuplicates(["id"])
        .join(canonical_ids, "id", "left_semi")
        .select("row.*")
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    folder: OwnFolder,
    max_distance: int = 3,
    key_blocks: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return fingerprint edges with the same connected components as all near-duplicate pairs.

    The defaults give 20 keys of about 32 bits. Members of a bucket can differ only outside its key,
    so buckets larger than ``bucket_size`` are split recursively on those bits until all fit. No
    pair is missed, and each bucket emits a spanning forest instead of all its pairs.
    """
    if not 0 <= max_distance < bucket_size.bit_length() or key_blocks < 1:
        raise ValueError(
            "need key_blocks >= 1 and 1 <= 2 ** max_distance <= bucket_size"
        )
    masks = [
        lit(mask).cast("long") for mask in _expand_mask(0, max_distance, key_blocks)
    ]
    members = distinct_fingerprints.select(
        "fingerprint", explode(array(masks)).alias("mask")
    )
    buckets = []
    while True:
        keyed = members.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        sizes = keyed.groupBy("mask", "key").count()
        oversized = stage(sizes.filter(col("count") > bucket_size), folder)
        within_limit = keyed.join(oversized, ["mask", "key"], "left_anti").groupBy(
            "mask", "key"
        )
        buckets.append(within_limit.agg(collect_list("fingerprint").alias("members")))
        if oversized.count() == 0:
            break
        to_split = keyed.join(oversized, ["mask", "key"], "left_semi")
        to_split = with_computed_columns(
            to_split, col("mask"), _refine_masks, max_distance, "masks array<long>"
        )
        to_split = to_split.select("fingerprint", explode("masks").alias("mask"))
        members = stage(to_split.distinct(), folder)
    candidates = (
        reduce(DataFrame.union, buckets).filter(size("members") > 1).select("members")
    )
    return map_batches(
        candidates, partial(_verify_buckets, max_distance=max_distance), EDGE_SCHEMA
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> list[list[int]]:
    return [
        [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
    ]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


@cache
def _expand_mask(mask: int, max_distance: int, key_blocks: int) -> list[int]:
    """Extend ``mask`` by each choice of ``key_blocks`` blocks of its unset bits, as signed ints."""
    bits = np.left_shift(1, np.arange(64), dtype=np.int64)
    blocks = np.array_split(bits[bits & mask == 0], max_distance + key_blocks)
    choices = combinations([int(block.sum()) for block in blocks], key_blocks)
    return [mask + sum(choice) for choice in choices]


def _refine_masks(max_distance: int, masks: pa.Array) -> list[list]:
    return [[_expand_mask(mask, max_distance, 1) for mask in masks.to_pylist()]]


def _verify_buckets(batches, max_distance: int):
    for batch in batches:
        for buckets in iter_slices(batch["members"]):
            yield pa.record_batch(
                list(_build_spanning_forest(buckets, max_distance)),
                names=["node", "root"],
            )


def _build_spanning_forest(
    buckets: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs in each bucket by increasing offset and return matches as star edges."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    indices = np.arange(len(members))
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    edges, num_pending = [], 0
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_ends[indices]]
        distances = np.bitwise_count(
            (members[indices] ^ members[indices + offset]).view(np.uint64)
        )
        matches = indices[distances <= max_distance]
        edges.append((members[matches], members[matches + offset]))
        num_pending += len(matches)
        if num_pending > _EDGE_BATCH_SIZE:
            edges = [to_star_edges(*np.hstack(edges))]
            num_pending = 0
    return to_star_edges(*np.hstack(edges))
