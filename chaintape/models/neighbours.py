"""Approximate nearest neighbour search over unit-length profiles, with bounded cost per symbol.

The index is a hierarchical k-means tree: oversized cells are recursively split by running k-means
on a sample. Each query symbol traverses the tree with a beam search, keeping the cells with the
nearest centroids, and is compared only with their members. Each task processes one cell and a
bounded batch of its queries.
"""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    floor,
    least,
    lit,
    pmod,
    transform,
    xxhash64,
)

from chaintape.operators.joins import lookup
from chaintape.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SIZE = 512
NUM_PROBES = 128
VISITORS_PER_TASK = 50_000

_FAN_OUT = 1024
_SAMPLE_PER_CENTRE = 64
_KMEANS_ROUNDS = 8
# Rows per matrix multiplication, which bounds task memory usage.
_CHUNK_SIZE = 4096
_MATCH_SCHEMA = "symbol string, target string, similarity double"


def nearest_neighbours(
    profiles: DataFrame,
    count: int = 5,
    probes: int = NUM_PROBES,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each ``symbol`` by ``profile``.

    Each symbol is compared with at most ``probes * cell_size`` candidates. Similarities are exact
    dot products.
    """
    profiles = materialize(profiles.select("symbol", "profile"))
    return search_cells(
        *assign_cells(profiles, profiles, count, probes, cell_size), count
    )


def search_cells(
    members: DataFrame, query_cells: DataFrame, count: int = 5
) -> DataFrame:
    """Return each query symbol's top ``count`` neighbours from the cells it probes."""
    matches = _match_by_cell(
        query_cells, members.withColumnRenamed("symbol", "target"), count + 1
    )
    neighbours = matches.filter("symbol != target").withColumnRenamed(
        "target", "neighbour"
    )
    return _top_n_per_group(
        neighbours, count, "symbol", desc("similarity"), "neighbour"
    )


def assign_cells(
    candidates: DataFrame,
    queries: DataFrame,
    count: int = 5,
    probes: int = NUM_PROBES,
    cell_size: int = CELL_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate's ``cell`` assignment and the cells to probe for each query."""
    if not 0 < count < min(cell_size, probes):
        raise ValueError("count must be positive and less than probes and cell_size")
    root_exprs = ["symbol", "profile", "'' AS cell", "1D AS similarity"]
    # Cap duplicate profiles at ``count + 1`` symbols, the most that any query can need.
    profile_key = transform("profile", lambda x: floor(x * 1e6))
    members = materialize(
        _top_n_per_group(candidates, count + 1, profile_key, "symbol").selectExpr(
            root_exprs
        )
    )
    query_cells = queries.selectExpr(root_exprs)
    while not (
        centroids := materialize(_split_oversized_cells(members, cell_size))
    ).isEmpty():
        members = materialize(
            _assign_to_child_cells(members, centroids, 1).join(candidates, "symbol")
        )
        nearest = _top_n_per_group(
            _assign_to_child_cells(query_cells, centroids, probes),
            probes,
            "symbol",
            desc("similarity"),
        )
        query_cells = materialize(nearest).join(queries, "symbol")
    return members, query_cells


def _top_n_per_group(
    df: DataFrame, count: int, group_key: Column | str, *order: Column | str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(*order))
    return (
        df.withColumn("place", row_number).filter(col("place") <= count).drop("place")
    )


def _split_oversized_cells(members: DataFrame, cell_size: int) -> DataFrame:
    """Return the child cell IDs and centroids for each cell larger than ``cell_size``."""
    num_children = least(ceil(3 * col("count") / cell_size), lit(_FAN_OUT))
    oversized = members.groupBy("cell").count().filter(col("count") > cell_size)
    sample_hash = pmod(xxhash64("symbol", "cell"), col("count"))
    sample = lookup(
        members, oversized.withColumn("parts", num_children), ["cell"]
    ).filter(sample_hash < col("parts") * _SAMPLE_PER_CENTRE)
    schema = "cell string, target string, profile array<double>"
    return sample.groupBy("cell").applyInArrow(_k_means, schema)


def _k_means(sample: pa.Table) -> pa.Table:
    """Return unit centroids of the non-empty clusters, or no rows if the sample cannot be split."""
    cell = sample["cell"][0].as_py()
    vectors = np.unique(_to_profile_matrix(sample), axis=0)
    centroids = np.random.default_rng(0).permutation(vectors)[
        : sample["parts"][0].as_py()
    ]
    for _ in range(_KMEANS_ROUNDS):
        labels = _top_k_similar(vectors, centroids, 1)[0].ravel()
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, vectors)
        active_centroids, sums = centroids[np.unique(labels)], sums[np.unique(labels)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    child_ids = [f"{cell}/{index}" for index in range(len(active_centroids))]
    children = pa.table(
        {
            "cell": [cell] * len(active_centroids),
            "target": child_ids,
            "profile": active_centroids.tolist(),
        }
    )
    return children if len(active_centroids) > 1 else children[:0]


def _assign_to_child_cells(
    df: DataFrame, centroids: DataFrame, count: int
) -> DataFrame:
    """Replace each row in a split cell with rows for its ``count`` nearest child cells."""
    reassigned = _match_by_cell(df, centroids, count).withColumnRenamed(
        "target", "cell"
    )
    unchanged = lookup(df, centroids.select("cell").distinct(), ["cell"], "left_anti")
    return reassigned.unionByName(unchanged.select(reassigned.columns))


def _match_by_cell(queries: DataFrame, targets: DataFrame, count: int) -> DataFrame:
    """Return each query's top ``count`` targets within its cell.

    Queries are salted to limit skew, and each cell's targets are replicated once per salt value.
    """
    salt_counts = queries.groupBy("cell").agg(
        ceil(F.count("*") / VISITORS_PER_TASK).alias("shares")
    )
    salt_counts = salt_counts.join(targets.select("cell").distinct(), "cell")
    salted_queries = lookup(queries, salt_counts, ["cell"]).selectExpr(
        "cell", "pmod(xxhash64(symbol), shares) AS share", "symbol", "profile"
    )
    # Both sides may come from the same table; re-alias columns to avoid self-join ambiguity.
    replicated_targets = targets.join(salt_counts, "cell").selectExpr(
        "cell AS cell",
        "explode(sequence(0L, shares - 1)) AS share",
        "target",
        "profile AS profile",
    )
    cogrouped = salted_queries.groupBy("cell", "share").cogroup(
        replicated_targets.groupBy("cell", "share")
    )
    return cogrouped.applyInArrow(partial(_match_in_cell, count=count), _MATCH_SCHEMA)


def _match_in_cell(queries: pa.Table, targets: pa.Table, count: int) -> pa.Table:
    targets = targets.sort_by("target")
    indices = np.empty((0, 0), int)
    similarity = np.empty(0)
    if len(queries):
        indices, similarity = _top_k_similar(
            _to_profile_matrix(queries), _to_profile_matrix(targets), count
        )
    return pa.table(
        {
            "symbol": queries["symbol"].take(
                np.arange(len(indices)).repeat(indices.shape[1])
            ),
            "target": targets["target"].take(indices.ravel()),
            "similarity": similarity.ravel(),
        }
    )


def _top_k_similar(
    vectors: np.ndarray, targets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and dot products of each vector's ``count`` most similar targets."""
    k = min(count, len(targets))
    indices = []
    scores = []
    for start in range(0, len(vectors), _CHUNK_SIZE):
        similarity = vectors[start : start + _CHUNK_SIZE] @ targets.T
        indices.append(np.argpartition(similarity, -k, axis=1)[:, -k:].copy())
        scores.append(np.take_along_axis(similarity, indices[-1], axis=1))
    return np.vstack(indices), np.vstack(scores)


def _to_profile_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["profile"]).to_numpy().reshape(len(table), -1)
