"""Distributed connected components for graphs that may not fit on a single machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from chaintape.llm.batches import map_batches
from chaintape.sources.files import OwnFolder
from chaintape.sources.scratch import stage

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, folder: OwnFolder, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component as ``root``, omitting root nodes.

    ``edges`` has the same two columns, in any order, and may contain duplicates. Each iteration
    reduces bounded-size partitions to star graphs, then merges them across partitions with one
    large-star and one small-star step (Kiveris et al., 2014), so the iteration count grows only
    logarithmically. Every iteration, including the final result, is staged in ``folder``.
    """
    while True:
        edges = stage(edges, folder)
        num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        edges = stage(
            map_batches(edges.repartition(num_tasks), _reduce_partition, EDGE_SCHEMA),
            folder,
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(stage(_large_star(edges, folder), folder), folder)


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, parents = (
        endpoints[: len(left)],
        endpoints[len(left) :],
        np.arange(len(nodes)),
    )
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    is_child = parents != np.arange(len(nodes))
    return nodes[is_child], nodes[parents[is_child]]


def _reduce_partition(batches):
    endpoints = [np.vstack([batch["node"], batch["root"]]) for batch in batches]
    if endpoints:
        yield pa.record_batch(
            list(to_star_edges(*np.hstack(endpoints))), names=["node", "root"]
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one root and that no root has a root of its own."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS up), struct(root AS node, 0 AS up)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("ups"), count("*").alias("edges")
    )
    return degrees.filter("ups > 0 AND edges > 1").count() == 0


def _large_star(edges: DataFrame, folder: OwnFolder) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    min_roots = _stage_min_roots(edges, folder).withColumnRenamed("node", "root")
    joined = edges.join(min_roots, "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, folder: OwnFolder) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_roots = _stage_min_roots(edges, folder)
    root_edges = (
        edges.join(min_roots, "node")
        .filter("root != smallest")
        .select("root", "smallest")
    )
    return min_roots.union(root_edges).toDF("node", "root").distinct()


def _stage_min_roots(edges: DataFrame, folder: OwnFolder) -> DataFrame:
    # Spark's skew join optimisation applies only if neither side comes directly from an aggregation.
    return stage(edges.groupBy("node").agg(F.min("root").alias("smallest")), folder)
