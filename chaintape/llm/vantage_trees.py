"""Exact or approximate maximum inner product search, using one vantage-point tree per shard.

An extra coordinate maps each shard's vectors onto the unit sphere, where a larger inner product
with a query means a smaller distance (Bachrach et al., 2014), so the triangle inequality applies.
Zero vectors are excluded; see ``vector_search`` for the other rows that are filtered out.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chaintape.llm.vector_search import (
    TopKCandidates,
    Points,
    l2_norms,
    pack_shards,
    search_shards,
    squared_norm,
)
from chaintape.sources.scratch import create_scratch_folder, stage

# Distances are derived from inner products via a square root, which halves a double's precision.
_DISTANCE_TOLERANCE = 1e-6


def build_index(
    vectors: DataFrame,
    shard_size: int = 16_384,
    leaf_size: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build a table of trees over all valid rows, which can be stored and searched repeatedly."""
    build_tree = partial(VantageTree.build, leaf_size=leaf_size)
    return stage(
        pack_shards(
            _filter_nonzero_vectors(vectors, vector_col),
            build_tree,
            shard_size,
            id_col,
            vector_col,
        )
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = 1.0,
    block_size: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` neighbours found for each query, excluding the query's own id.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and the exact ``score``. Ties are
    broken by the smaller id.

    A subtree is pruned unless it could contain a vector ``factor`` times closer than the query's
    current ``k``-th neighbour. A factor of 1 gives an exact search; larger values trade recall for
    speed. They can miss most neighbours when norms vary, because one vector with a large norm makes
    all others in its shard roughly equidistant from a query.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    nonzero_queries_df = _filter_nonzero_vectors(queries, vector_col)
    blocks_df = pack_shards(
        nonzero_queries_df, lambda points: points, block_size, id_col, vector_col
    )
    with create_scratch_folder(queries.sparkSession, "queries") as scratch_folder:
        neighbours_df = search_shards(
            index,
            stage(blocks_df, scratch_folder),
            partial(_search_shard, factor=factor),
            k,
        )
        return stage(neighbours_df.withColumn("score", col("score").cast("double")))


@dataclass
class VantageTree(Points):
    """A complete binary tree in which node ``n`` has children ``2n`` and ``2n + 1``.

    The left child holds the half of the points closest to ``vantages[n]``. ``shells[n]`` holds the
    minimum and maximum distance of a node's points from its parent's vantage point, and
    ``spans[n]`` holds their index range in ``vectors``.
    """

    vantages: np.ndarray
    shells: np.ndarray
    spans: np.ndarray

    @classmethod
    def build(cls, points: Points, leaf_size: int) -> "VantageTree":
        """Split each node at the median distance from the point furthest from its centroid."""
        scaled = points.vectors / l2_norms(points.vectors).max()
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - l2_norms(scaled) ** 2, 0))]
        )
        order = np.arange(len(augmented))
        n_leaves = 1 << ((len(order) - 1) // max(leaf_size, 2)).bit_length()
        vantage_points = np.zeros((n_leaves, augmented.shape[1]))
        distance_bounds = np.zeros((2 * n_leaves, 2))
        spans = np.tile([0, len(order)], (2 * n_leaves, 1))
        for node in range(1, n_leaves):
            start, stop = spans[node]
            node_vectors = augmented[order[start:stop]]
            mid = (stop - start) // 2
            vantage_points[node] = node_vectors[
                np.argmin(node_vectors @ node_vectors.mean(axis=0))
            ]
            distances = _to_distances(node_vectors @ vantage_points[node])
            distance_order = np.argsort(distances, kind="stable")
            order[start:stop] = order[start:stop][distance_order]
            children = slice(2 * node, 2 * node + 2)
            spans[children] = [[start, start + mid], [start + mid, stop]]
            distance_bounds[children] = distances[
                distance_order[[[0, mid - 1], [mid, -1]]]
            ]
        return cls(*points.in_order(order), vantage_points, distance_bounds, spans)

    def search(self, queries: Points, k: int, factor: float) -> TopKCandidates:
        """Scan the leaf each query falls into, then any leaves not pruned by the relaxed bound."""
        top_k = TopKCandidates(queries, self, k)
        n_leaves = len(self.vantages)
        query_norms = l2_norms(queries.vectors)
        unit_queries = queries.vectors / query_norms[:, None]
        max_scores = query_norms * l2_norms(self.vectors).max()

        def scan_leaf(leaf: int, query_idx: np.ndarray) -> None:
            start, stop = self.spans[leaf]
            scores = queries.vectors[query_idx] @ self.vectors[start:stop].T
            top_k.offer(query_idx, np.arange(start, stop), scores)

        def visit_node(
            node: int, query_idx: np.ndarray, lower_bounds: np.ndarray
        ) -> None:
            search_radii = _to_distances(
                top_k.floors[query_idx] / max_scores[query_idx]
            )
            within_radius = (
                lower_bounds - _DISTANCE_TOLERANCE
            ) * factor <= search_radii
            query_idx = query_idx[within_radius]
            lower_bounds = lower_bounds[within_radius]
            if len(query_idx) and node >= n_leaves:
                scan_leaf(node, query_idx[initial_leaves[query_idx] != node])
            elif len(query_idx):
                distances = _to_distances(
                    unit_queries[query_idx] @ self.vantages[node, :-1]
                )
                for child in (2 * node, 2 * node + 1):
                    child_bounds = abs(distances - distances.clip(*self.shells[child]))
                    visit_node(child, query_idx, np.maximum(lower_bounds, child_bounds))

        initial_leaves = self._home_leaves(unit_queries)
        for leaf in np.unique(initial_leaves):
            scan_leaf(leaf, np.flatnonzero(initial_leaves == leaf))
        visit_node(1, np.arange(len(initial_leaves)), np.zeros(len(initial_leaves)))
        return top_k

    def _home_leaves(self, unit_queries: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(unit_queries), np.int64)
        while nodes[0] < len(self.vantages):
            distances = _to_distances(
                np.einsum("ij,ij->i", unit_queries, self.vantages[nodes, :-1])
            )
            split_thresholds = (
                self.shells[2 * nodes, 1] + self.shells[2 * nodes + 1, 0]
            ) / 2
            nodes = 2 * nodes + (distances > split_thresholds)
        return nodes


def _to_distances(inner_products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * inner_products, 0))


def _filter_nonzero_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    cast_df = df.withColumn(vector_col, col(vector_col).cast("array<double>"))
    return cast_df.filter(squared_norm(col(vector_col)) > 0)


def _search_shard(queries: bytes, tree: bytes, k: int, factor: float) -> TopKCandidates:
    return VantageTree.from_bytes(tree).search(Points.from_bytes(queries), k, factor)
