"""K-means initialised from existing cluster assignments, which MLlib's DataFrame API does not support."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, expr, lit, struct


def refine_clusters(
    points: DataFrame, dimensions: int, k: int, tolerance: float = 1e-3
) -> DataFrame:
    """Refine the ``cluster`` assignments by running k-means on the ``features`` array column.

    The cost (within-cluster sum of squares) never increases, so the result is never worse than the initial
    assignment, which must have at most ``k`` clusters. The result has exactly ``k`` unless there are fewer
    distinct points. Each iteration scans ``points`` once and collects one row per cluster. Iteration stops
    when the relative cost improvement is at most ``tolerance``.
    """
    assignments = points.withColumn("_distance", lit(math.inf))
    previous_cost = math.inf
    while True:
        cluster_stats = _collect_cluster_stats(assignments, dimensions)
        centroids = [cluster.mean for cluster in cluster_stats]
        cost = sum(cluster.cost for cluster in cluster_stats)
        farthest_points = [
            cluster.farthest for cluster in cluster_stats if cluster.is_mixed
        ]
        if farthest_points and len(cluster_stats) < k:
            centroids.append(max(farthest_points).features)
        elif not farthest_points or previous_cost - cost <= tolerance * cost:
            return assignments.drop("_distance")
        previous_cost = cost
        assignments = _assign_clusters(points, centroids)


def _collect_cluster_stats(assignments: DataFrame, dimensions: int) -> list[Row]:
    means_sql = ", ".join(f"avg(features[{index}])" for index in range(dimensions))
    cluster_stats = assignments.groupBy("cluster").agg(
        expr(f"array({means_sql})").alias("mean"),
        F.sum("_distance").alias("cost"),
        F.max(struct("_distance", "features")).alias("farthest"),
        (F.min("features") != F.max("features")).alias("is_mixed"),
    )
    return sorted(cluster_stats.collect())


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    squared_distance_sql = "aggregate(zip_with(features, centre, (x, c) -> x - c), 0D, (total, gap) -> total + gap * gap)"
    distances = expr(
        f"transform(array({centroids_sql}), centre -> {squared_distance_sql})"
    )
    min_distance = array_min("_distances")
    return (
        points.withColumn("_distances", distances)
        .withColumns(
            {
                "_distance": min_distance,
                "cluster": array_position("_distances", min_distance),
            }
        )
        .drop("_distances")
    )
