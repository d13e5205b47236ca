"""Shared sharding, query batching and top-k merging for tree-based maximum inner product search.

Vectors are hash-partitioned by id into shards of bounded size, and each shard becomes one row
containing its tree. Queries are partitioned into blocks the same way. Each task searches one shard
for one block and emits only the top candidates per query, which Spark then merges.

A vector is excluded if it or its id is null, if it contains a null or non-finite value, or if its
squared norm overflows a double. Rows are deduplicated by id, keeping the lexicographically smallest
vector. Only vectors of the same dimension are compared.
"""

import io
import math
from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from chaintape.llm.batches import map_batches, sizes_to_offsets, prepare_workers, ranges

_MAX_TASKS = 100_000
# Error bound for matrix products, relative to the vector norms. Scores within it are recomputed.
ROUNDING_TOLERANCE = 1e-12


@dataclass
class Points:
    """Distinct vectors. Vector ``i`` has the sorted ids ``ids[id_starts[i]:id_starts[i + 1]]``."""

    vectors: np.ndarray
    ids: np.ndarray
    id_starts: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, vectors: np.ndarray) -> "Points":
        """Deduplicate vectors, keeping all their ids, so that duplicates add no search cost."""
        unique_vectors, point_idx = np.unique(vectors, axis=0, return_inverse=True)
        return Points(
            unique_vectors,
            ids[np.lexsort((ids, point_idx))],
            sizes_to_offsets(np.bincount(point_idx)),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialise the output of ``to_bytes``."""
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        """Serialise all arrays in NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    def in_order(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``vectors``, ``ids`` and ``id_starts`` with the points permuted by ``order``."""
        id_counts = np.diff(self.id_starts)[order]
        ids = self.ids[ranges(self.id_starts[order], id_counts)]
        return self.vectors[order], ids, sizes_to_offsets(id_counts)

    def ids_of(
        self, points: np.ndarray, max_ids: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the smallest ``max_ids`` ids per point and, for each, its index in ``points``."""
        id_counts = np.diff(self.id_starts)[points].clip(max=max_ids)
        return self.ids[ranges(self.id_starts[points], id_counts)], np.arange(
            len(points)
        ).repeat(id_counts)


class TopKCandidates:
    """Tracks the top ``k + 1`` points for each query, since one of them may be a self-match."""

    def __init__(self, queries: Points, data: Points, k: int):
        self._queries = queries
        self._data = data
        self._k = k
        dtype = np.result_type(queries.vectors, data.vectors)
        min_score = -np.inf if dtype.kind == "f" else -np.iinfo(dtype).max
        self._scores = np.full((len(queries.vectors), k + 1), min_score, dtype)
        self._points = np.full(self._scores.shape, -1)
        self._first_ids = data.ids[data.id_starts[:-1]]
        self._slack = (
            ROUNDING_TOLERANCE
            * l2_norms(queries.vectors)
            * l2_norms(data.vectors).max()
        )
        # Per-query score threshold below which a point cannot beat or tie a current candidate.
        self.floors = np.full(len(queries.vectors), -np.inf)

    def offer(
        self, queries: np.ndarray, points: np.ndarray, approx_scores: np.ndarray
    ) -> None:
        """Update the candidates from a block of (query, point) pairs.

        Each pair may be submitted at most once across all calls. A score of -inf skips the pair.
        """
        capacity = self._k + 1
        thresholds = self.floors[queries]
        if len(points) > capacity and (is_unbounded := np.isinf(thresholds)).any():
            block_thresholds = np.partition(
                approx_scores[is_unbounded], -capacity, axis=1
            )[:, -capacity]
            thresholds[is_unbounded] = (
                block_thresholds - self._slack[queries[is_unbounded]]
            )
        row_idx, col_idx = np.nonzero(
            approx_scores >= np.nan_to_num(thresholds)[:, None]
        )
        query_idx = queries[row_idx]
        point_idx = points[col_idx]
        updated_queries, new_counts = np.unique(query_idx, return_counts=True)
        scores = np.concatenate(
            [self._scores[updated_queries].ravel(), self._exact(query_idx, point_idx)]
        )
        point_idx = np.concatenate([self._points[updated_queries].ravel(), point_idx])
        query_idx = np.concatenate([updated_queries.repeat(capacity), query_idx])
        order = np.lexsort((self._first_ids[point_idx], -scores, query_idx))
        top_idx = order[
            sizes_to_offsets(new_counts + capacity)[:-1, None] + np.arange(capacity)
        ]
        self._scores[updated_queries], self._points[updated_queries] = (
            scores[top_idx],
            point_idx[top_idx],
        )
        full_queries = updated_queries[self._points[updated_queries, -1] >= 0]
        self.floors[full_queries] = (
            self._scores[full_queries, -1] - self._slack[full_queries]
        )

    def results(self) -> pa.RecordBatch:
        """Return the top ``k`` ids and their scores for each query id, excluding self-matches."""
        query_idx, slot_idx = np.nonzero(self._points >= 0)
        ids, pair_idx = self._data.ids_of(
            self._points[query_idx, slot_idx], self._k + 1
        )
        query_idx, scores = (
            query_idx[pair_idx],
            self._scores[query_idx, slot_idx][pair_idx],
        )
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[_positions_within_runs(query_idx) <= self._k]
        query_ids, pair_idx = self._queries.ids_of(query_idx[top_idx])
        ids = ids[top_idx][pair_idx]
        scores = scores[top_idx][pair_idx]
        order = np.argsort(query_ids, kind="stable")
        non_self_idx = order[query_ids[order] != ids[order]]
        candidates = pa.record_batch(
            [query_ids, ids, scores], names=["query_id", "vec_id", "score"]
        )
        return candidates.take(
            non_self_idx[_positions_within_runs(query_ids[non_self_idx]) < self._k]
        )

    def _exact(self, query_idx: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        """Compute inner products in component order, for identical results on every machine."""
        scores = np.zeros(len(query_idx), self._scores.dtype)
        for query_component, data_component in zip(
            self._queries.vectors.T, self._data.vectors.T, strict=True
        ):
            scores += query_component[query_idx] * data_component[point_idx]
        return scores


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm as a double, or null if the vector is null or contains a null."""
    return aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)


def pack_shards(
    df: DataFrame,
    build: Callable[[Points], Points],
    shard_size: int,
    id_col: str,
    vector_col: str,
) -> DataFrame:
    """Partition vectors into shards of about ``shard_size`` and return one row per shard.

    The ``packed`` column holds the serialised result of ``build``. Integer vectors remain integers,
    and are included only if their scores are guaranteed to fit in a long.
    """
    prepare_workers(df.sparkSession)
    is_integer = dict(df.select(vector_col).dtypes)[vector_col].endswith("int>")
    element_type, squared_norm_limit = (
        ("long", 2.0**63) if is_integer else ("double", math.inf)
    )
    valid_df = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast(f"array<{element_type}>").alias("vector"),
    ).filter(col("id").isNotNull() & (squared_norm(col("vector")) < squared_norm_limit))
    n_shards = max(1, math.ceil(df.count() / shard_size))
    vectors_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    vectors_df = vectors_df.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)))
    vectors_df = vectors_df.withColumn("dimension", size("vector"))

    def pack_shard(table: pa.Table) -> pa.Table:
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        shard_bytes = build(Points.of(table["id"].to_numpy(), vectors)).to_bytes()
        return table.select(["dimension", "shard"])[:1].append_column(
            "packed", [[shard_bytes]]
        )

    shard_groups = vectors_df.repartition(
        min(4 * n_shards, _MAX_TASKS), "shard"
    ).groupBy("shard", "dimension")
    packed_df = shard_groups.applyInArrow(
        pack_shard, "dimension int, shard long, packed binary"
    )
    return packed_df.withColumns({"shards": lit(n_shards), "kind": lit(element_type)})


def search_shards(
    index: DataFrame,
    query_blocks: DataFrame,
    search: Callable[[bytes, bytes, int], TopKCandidates],
    k: int,
) -> DataFrame:
    """Run ``search(block, shard, k)`` on each block-shard pair and rank the top ``k`` per query.

    Both inputs come from ``pack_shards`` and should be materialised, as they are read twice.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (n_shards, data_type), (n_blocks, query_type) = (
        df.select("shards", "kind").first() or (1, "long")
        for df in (index, query_blocks)
    )
    shard, block = col("shard"), col("block")
    join_key = (shard * n_blocks + block).alias("cell")
    n_partitions = min(2 * n_shards * n_blocks, _MAX_TASKS)
    trees_df = index.withColumn("block", _explode_range(n_blocks)).select(
        "dimension", join_key, "packed"
    )
    queries_df = query_blocks.withColumnRenamed("shard", "block").withColumn(
        "shard", _explode_range(n_shards)
    )
    queries_df = queries_df.select(
        "dimension", join_key, col("packed").alias("queries")
    )
    pairs_df = trees_df.repartition(n_partitions, "cell", "dimension").join(
        queries_df.repartition(n_partitions, "cell", "dimension").hint("merge"),
        ["cell", "dimension"],
    )
    score_type = "long" if data_type == query_type == "long" else "double"
    search_partition = partial(_search_shard_pairs, search=search, k=k)
    candidates_df = map_batches(
        pairs_df, search_partition, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of (query, neighbour) pairs from an exact search that were retrieved."""
    hits_df = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined_df = ground_truth.join(hits_df, ["query_id", "vec_id"], "left")
    return joined_df.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))


def _search_shard_pairs(batches, search: Callable, k: int):
    for batch in batches:
        for queries, tree in zip(batch["queries"], batch["packed"], strict=True):
            yield search(queries.as_py(), tree.as_py(), k).results()
