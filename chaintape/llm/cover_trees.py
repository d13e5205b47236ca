"""Exact top-k inner product search by dual-tree traversal of query and data cover trees.

For two nodes with centres ``q`` and ``r`` and covering radii ``a`` and ``b``, any descendant pair
scores at most ``dot(q, r) + a|r| + b|q| + ab`` (Curtin and Ram, 2014). The node pair is pruned once
this upper bound is less than the lowest ``k``-th best score among the query node's descendants.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, transform, when

from chaintape.llm.batches import sizes_to_offsets, ranges
from chaintape.llm.vector_search import (
    TopKCandidates,
    Points,
    l2_norms,
    pack_shards,
    search_shards,
    squared_norm,
)
from chaintape.sources.scratch import create_scratch_folder, stage

_RADIUS_BASE = 1.3
_BUCKET_SIZE = 16
_TILE_QUERIES, _TILE_DATA = 128, 2048


def quantize(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` per element; null if any is null, non-finite or overflows a long."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return when(squared_norm(scaled) < 2.0**126, transform(scaled, lambda x: floor(x)))


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int = 8192,
    block_size: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query never matches its own id, and ties go to the smaller id. Scores are exact longs for
    integer vectors and doubles otherwise. Zero vectors are included; see ``vector_search`` for
    which rows are excluded.
    """
    index = pack_shards(vectors, CoverTree.build, shard_size, id_col, vector_col)
    query_blocks = pack_shards(queries, CoverTree.build, block_size, id_col, vector_col)
    with create_scratch_folder(vectors.sparkSession, "trees") as folder:
        return stage(
            search_shards(
                stage(index, folder), stage(query_blocks, folder), _search_shard, k
            )
        )


@dataclass
class CoverTree(Points):
    """An array-backed cover tree.

    Node ``n`` covers the points in ``spans[n]``, all within ``radii[n]`` of the first, its centre.
    Its children are ``range(children[n], children[n + 1])``, and the first shares its centre. Child
    centres are more than ``radii[n] / _RADIUS_BASE`` apart and cover the points within that
    distance. A node with few points has one leaf per point.
    """

    spans: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: Points) -> "CoverTree":
        """Build the tree breadth first, splitting nodes with greedy nets of decreasing radius."""
        vectors = points.vectors.astype(np.float64)
        order = np.arange(len(points.vectors))
        spans = [(0, len(order))]
        radii = []
        child_counts = []
        for start, stop in spans:
            radius, sizes = 0.0, []
            if stop - start > 1:
                centred = vectors[order[start:stop]] - vectors[order[start]]
                radius = l2_norms(centred).max()
                sizes = [1] * len(centred)
                if len(centred) > _BUCKET_SIZE and radius > 0:
                    assignments = _greedy_net(centred / radius, 1 / _RADIUS_BASE)
                    order[start:stop] = order[start:stop][
                        np.argsort(assignments, kind="stable")
                    ]
                    sizes = np.unique(assignments, return_counts=True)[1].tolist()
            spans.extend(pairwise(accumulate(sizes, initial=start)))
            radii.append(radius)
            child_counts.append(len(sizes))
        children = 1 + sizes_to_offsets(child_counts)
        return cls(*points.in_order(order), np.array(spans), np.array(radii), children)

    @cached_property
    def centres(self) -> np.ndarray:
        """Each node's centre."""
        return self.vectors[self.spans[:, 0]].astype(np.float64)

    def descend(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children and their parents' indices in ``nodes``. A leaf is its own child."""
        counts = self.children[nodes + 1] - self.children[nodes]
        starts = np.where(counts > 0, self.children[nodes], nodes)
        counts = np.maximum(counts, 1)
        return ranges(starts, counts), np.arange(len(nodes)).repeat(counts)


def dual_tree_search(queries: CoverTree, data: CoverTree, k: int) -> TopKCandidates:
    """Traverse both trees depth first, scoring a tile of adjacent node pairs per matrix product."""
    top_k = TopKCandidates(queries, data, k)
    root = np.zeros(1, np.int64)
    stack = [iter([(root, root, np.ones((1, 1), bool), np.ones((1, 1), bool))])]
    while stack:
        if (tile := next(stack[-1], None)) is None:
            stack.pop()
            continue
        query_nodes, data_nodes, active, unscored = tile
        query_centres = queries.centres[query_nodes]
        data_centres = data.centres[data_nodes]
        scores = query_centres @ data_centres.T
        new_scores = np.where(active & unscored, scores, -np.inf)
        top_k.offer(
            queries.spans[query_nodes, 0], data.spans[data_nodes, 0], new_scores
        )
        query_radii = queries.radii[query_nodes, None]
        data_radii = data.radii[data_nodes]
        upper_bounds = scores + query_radii * (l2_norms(data_centres) + data_radii)
        upper_bounds += l2_norms(query_centres)[:, None] * data_radii
        thresholds = np.minimum.reduceat(
            np.append(top_k.floors, 0), queries.spans[query_nodes].ravel()
        )[::2]
        active &= upper_bounds >= thresholds[:, None]
        active &= (np.diff(queries.spans[query_nodes]) > 1) | (
            np.diff(data.spans[data_nodes]) > 1
        ).T
        stack.append(_child_tiles(queries, data, query_nodes, data_nodes, active))
    return top_k


def _child_tiles(
    queries: CoverTree,
    data: CoverTree,
    query_nodes: np.ndarray,
    data_nodes: np.ndarray,
    active: np.ndarray,
) -> Iterator[tuple]:
    """Expand unpruned node pairs into tiles of child pairs, flagging unscored pairs of centres."""
    rows = np.flatnonzero(active.any(axis=1))
    query_children, query_parents = queries.descend(query_nodes[rows])
    is_new_query_centre = np.diff(query_parents, prepend=-1) == 0
    for row_slice in _chunk_slices(len(query_children), _TILE_QUERIES):
        parent_mask = active[rows[query_parents[row_slice]]]
        columns = np.flatnonzero(parent_mask.any(axis=0))
        data_children, data_parents = data.descend(data_nodes[columns])
        is_new_data_centre = np.diff(data_parents, prepend=-1) == 0
        for col_slice in _chunk_slices(len(data_children), _TILE_DATA):
            child_mask = parent_mask[:, columns[data_parents[col_slice]]]
            unscored = (
                is_new_query_centre[row_slice, None] | is_new_data_centre[col_slice]
            )
            yield query_children[row_slice], data_children[
                col_slice
            ], child_mask, unscored


def _chunk_slices(total: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, total, size)]


def _greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the nearest earlier centre within ``radius``, or make it a new centre."""
    squared_norms = l2_norms(points) ** 2
    assignments = np.zeros(len(points), np.int64)
    min_sq_dists = np.full(len(points), np.inf)
    for i in range(len(points)):
        if min_sq_dists[i] > radius**2:
            sq_dists = (
                squared_norms[i:] - 2 * (points[i:] @ points[i]) + squared_norms[i]
            )
            assignments[i:][sq_dists < min_sq_dists[i:]] = i
            np.minimum(min_sq_dists[i:], sq_dists, out=min_sq_dists[i:])
    return assignments


def _search_shard(queries: bytes, data: bytes, k: int) -> TopKCandidates:
    return dual_tree_search(
        CoverTree.from_bytes(queries), CoverTree.from_bytes(data), k
    )
