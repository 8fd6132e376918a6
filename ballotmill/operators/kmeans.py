"""K-means clustering of sparse vectors.

MLlib computes an initial clustering on fixed-length dense features, using k-means|| initialisation over all rows.
Lloyd's algorithm then refines it on the sparse vectors, storing centroids in a DataFrame to support any number of
keys. If the dense features are lossless, refinement takes a single pass.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ballotmill.functions.vectors import id_array
from ballotmill.operators.joins import join_lookup
from ballotmill.operators.reuse import materialize
from ballotmill.session import run_concurrently

_MAX_ITERATIONS = 1000

# Squared distances within this tolerance are treated as equal to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-15


def k_means(
    points: DataFrame, k: int, seed: int, n_starts: int = 4, tolerance: float = 0.005
) -> tuple[DataFrame, DataFrame]:
    """Group materialised ``points`` (``id``, ``vector``, ``features``) into ``k`` clusters.

    Returns the assignments (``id``, ``cluster``, ``distance`` to the centroid) and the centroids
    (``cluster``, ``size``, ``key``, ``value``). Clusters are numbered in order of their smallest id,
    and there are fewer than ``k`` if there are not enough distinct vectors. Iteration stops when the
    fraction of points closer to another centroid is at most ``tolerance``.
    """
    assignments = _fit_best_clustering(points, k, seed, n_starts)
    for _ in range(_MAX_ITERATIONS):
        assignments = _renumber_clusters(assignments)
        centroids = materialize(_compute_centroids(assignments))
        centroid_stats = (
            centroids.groupBy("cluster")
            .agg(F.count("*"), F.sum(F.col("value") ** 2))
            .orderBy("cluster")
            .collect()
        )
        distances = materialize(
            assignments.join(
                _compute_squared_distances(assignments, centroids, centroid_stats), "id"
            )
        )

        assigned_sq_dist = F.get("squares", "cluster")
        min_sq_dist = F.array_min("squares")
        needs_reassignment = assigned_sq_dist > min_sq_dist + _ROUNDING_TOLERANCE
        farthest_id = F.max(
            F.when(
                assigned_sq_dist > _ROUNDING_TOLERANCE, F.struct(assigned_sq_dist, "id")
            )
        )["id"]
        reassigned_fraction, outlier_id = distances.agg(
            F.zeroifnull(F.avg(needs_reassignment.cast("int"))), farthest_id
        ).first()
        new_cluster = F.when(
            needs_reassignment, F.array_position("squares", min_sq_dist) - 1
        ).otherwise(F.col("cluster"))
        if len(centroid_stats) < k and outlier_id is not None:
            new_cluster = F.when(
                F.col("id") == outlier_id, len(centroid_stats)
            ).otherwise(new_cluster)
        elif reassigned_fraction <= tolerance:
            return distances.select(
                "id", "cluster", F.sqrt(assigned_sq_dist).alias("distance")
            ), _densify_centroids(centroids, len(centroid_stats))
        assignments = distances.select("id", "vector", new_cluster.alias("cluster"))
    raise ArithmeticError(
        f"the clusters did not settle in {_MAX_ITERATIONS} iterations"
    )


def _fit_best_clustering(
    points: DataFrame, k: int, seed: int, n_starts: int
) -> DataFrame:
    if k == 1 or points.isEmpty():
        return points.select("id", "vector", F.lit(0).alias("cluster"))
    features_df = points.withColumn("features", array_to_vector("features"))
    seeds = range(seed * n_starts, (seed + 1) * n_starts)
    estimators = [
        KMeans(k=k, seed=run_seed, maxIter=100, predictionCol="cluster")
        for run_seed in seeds
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .select("id", "vector", "cluster")
    )


def _renumber_clusters(assignments: DataFrame) -> DataFrame:
    sorted_clusters = sorted(
        assignments.groupBy("cluster").agg(F.min("id")).collect(),
        key=lambda row: row[1],
    )
    cluster_index = (
        F.array_position(
            id_array(row.cluster for row in sorted_clusters),
            F.col("cluster").cast("bigint"),
        )
        - 1
    )
    return assignments.withColumn("cluster", cluster_index.cast("int"))


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    sizes = F.broadcast(assignments.groupBy("cluster").agg(F.count("*").alias("size")))
    sums = (
        assignments.select("cluster", F.inline("vector"))
        .groupBy("cluster", "key")
        .agg(F.sum("value").alias("sum"))
    )
    return sums.join(sizes, "cluster").select(
        "cluster", "size", "key", (F.col("sum") / F.col("size")).alias("value")
    )


def _densify_centroids(centroids: DataFrame, n_clusters: int) -> DataFrame:
    """Return one row per cluster and key, filling missing centroid values with zero."""
    clusters = F.explode(F.lit(list(range(n_clusters))).cast("array<int>"))
    grid = centroids.select("key").distinct().withColumn("cluster", clusters)
    grid_with_sizes = grid.join(
        F.broadcast(centroids.select("cluster", "size").distinct()), "cluster"
    )
    return grid_with_sizes.join(centroids, ["cluster", "size", "key"], "left").fillna(
        {"value": 0.0}
    )


def _compute_squared_distances(
    assignments: DataFrame, centroids: DataFrame, centroid_stats: list[Row]
) -> DataFrame:
    """Compute the squared distance from each point to every centroid.

    Sums the squared differences over the point's keys and the squared centroid values over the remaining keys.
    """
    centroids_by_key = centroids.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", "value"))).alias("means")
    )
    squared_distances = []
    for cluster, n_keys, squared_norm in centroid_stats:
        centroid_value = F.try_element_at("means", F.lit(cluster))
        unmatched_sq_sum = F.when(
            F.count(centroid_value) < n_keys,
            squared_norm - F.zeroifnull(F.sum(centroid_value * centroid_value)),
        )
        squared_distances.append(
            F.sum((F.col("value") - F.zeroifnull(centroid_value)) ** 2)
            + F.greatest(unmatched_sq_sum, F.lit(0.0))
        )
    entries = join_lookup(
        assignments.select("id", F.inline("vector")), centroids_by_key, ["key"], ["id"]
    )
    return entries.groupBy("id").agg(
        F.array(squared_distances).cast("array<double>").alias("squares")
    )
