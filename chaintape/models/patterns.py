"""Intraday volume profiles as unit vectors, and k-means clustering of symbols by profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from chaintape.operators.activity import assign_buckets
from chaintape.settings import GRID, BucketGrid
from chaintape.sources.scratch import materialize

Centroids = list[list[float]]


def volume_profiles(snapshots: DataFrame, grid: BucketGrid = GRID) -> DataFrame:
    """Compute each traded symbol's ``profile``: the square root of its volume share per bucket.

    Profiles have unit L2 norm, so they reflect when a symbol trades regardless of total volume.
    """
    profile_sql = f"transform(sequence(0, {grid.size - 1}), b -> sqrt(coalesce(cells[b], 0) / total))"
    return (
        assign_buckets(snapshots.filter("volume > 0"), grid)
        .groupBy("symbol", "bucket")
        .agg(F.sum("volume").alias("volume"))
        .groupBy("symbol")
        .agg(
            expr("map_from_entries(collect_list(struct(bucket, volume))) AS cells"),
            F.sum("volume").alias("total"),
        )
        .selectExpr("symbol", f"{profile_sql} AS profile")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> tuple[DataFrame, Centroids]:
    """Run k-means and return each symbol's ``cluster_no`` and ``distance``, plus the centroids.

    No cluster is empty as long as there are at least ``num_clusters`` distinct profiles. Each
    centroid is the exact mean of its members.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return assign_clusters(profiles, []), []
    profile_counts = profiles.groupBy("profile").count()
    # The row solver handles fewer distinct profiles than clusters; the block solver fails.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="count",
        maxIter=200,
        tol=1e-4,
        solver="row",
    )
    model = kmeans.fit(
        profile_counts.withColumn("features", array_to_vector("profile"))
    )
    seed_centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assignments = _with_nearest_cluster(profiles, seed_centroids)
        centroids = _compute_centroids(assignments)
        if len(centroids) == num_clusters:
            break
        # Reseed an empty cluster with the profile farthest from its centroid, if there is one.
        candidates = _with_nearest_cluster(profiles, centroids).filter(
            "distance > 1e-9"
        )
        outliers = [row.profile for row in candidates.orderBy(desc("distance")).take(1)]
        if not outliers and len(centroids) == len(seed_centroids):
            break
        seed_centroids = centroids + outliers
    distances = _with_distances(assignments, centroids)
    return (
        distances.selectExpr(
            "symbol", "cluster_no", "distances[cluster_no] AS distance"
        ),
        centroids,
    )


def assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign new symbols to their nearest centroid, returning ``cluster_no`` and ``distance``."""
    return _with_nearest_cluster(profiles, centroids).select(
        "symbol", "cluster_no", "distance"
    )


def save_centroids(spark: SparkSession, centroids: Centroids, path: str) -> None:
    """Write the centroids as Parquet to a new directory, one row per cluster."""
    explode_sql = f"posexplode({_centroids_to_sql(centroids)}) AS (cluster_no, centre)"
    spark.range(1, numPartitions=1).selectExpr(explode_sql).write.parquet(path)


def load_centroids(spark: SparkSession, path: str) -> Centroids:
    """Load the centroids written by ``save_centroids``."""
    return [row.centre for row in sorted(spark.read.parquet(path).collect())]


def _centroids_to_sql(centroids: Centroids) -> str:
    return f"from_json('{centroids}', 'array<array<double>>')"


def _with_distances(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    return profiles.withColumn(
        "distances",
        expr(f"transform({_centroids_to_sql(centroids)}, centre -> {distance})"),
    )


def _with_nearest_cluster(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    return _with_distances(profiles, centroids).selectExpr(
        "symbol",
        "profile",
        "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS cluster_no",
        "array_min(distances) AS distance",
    )


def _compute_centroids(assignments: DataFrame) -> Centroids:
    """Return each non-empty cluster's mean profile, collecting one value per cluster and bucket."""
    components = assignments.selectExpr(
        "cluster_no", "posexplode(profile) AS (bucket, part)"
    )
    means = {}
    for cluster, _, mean in sorted(
        components.groupBy("cluster_no", "bucket").avg("part").collect()
    ):
        means.setdefault(cluster, []).append(mean)
    return list(means.values())
