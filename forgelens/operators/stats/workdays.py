"""Cluster users into workday patterns (morning, office hours, night, etc.) using k-means on hourly activity."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    lit,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from forgelens.functions.values import peak_position
from forgelens.operators.captures import extract_latest_capture_fields
from forgelens.sources.scratch import materialize

HOURS = 24
TOLERANCE = 1e-5

# Iteration limit for MLlib; ``refine_centroids`` runs any further iterations needed to converge.
_INITIAL_ITERATIONS = 200


def compute_hourly_distributions(profiles: DataFrame) -> DataFrame:
    """Return (user_name, peak_hour, shape) for complete profiles; ``shape`` is the hourly activity distribution."""
    hourly_counts = col("day")
    latest = extract_latest_capture_fields(
        profiles, "user_name", col("usage.day").alias("day")
    )
    with_totals = latest.withColumn(
        "total", aggregate(hourly_counts, lit(0.0), lambda acc, x: acc + x)
    )
    complete_profiles = with_totals.filter(
        (size(hourly_counts) == HOURS)
        & (array_min(hourly_counts) >= 0)
        & (col("total") > 0)
    )
    distribution = transform(hourly_counts, lambda count: count / col("total"))
    return complete_profiles.select(
        "user_name",
        peak_position(hourly_counts).alias("peak_hour"),
        distribution.alias("shape"),
    )


def assign_clusters(
    distributions: DataFrame, clusters: int, seed: int = 0
) -> DataFrame:
    """Add a ``cluster`` column, with cluster IDs ordered by the peak hour of their centroids."""
    distributions = materialize(distributions)
    centroids = _fit_centroids(distributions, clusters, seed)
    centroids.sort(key=lambda centroid: (centroid.index(max(centroid)), centroid))
    return _with_nearest_centroid(distributions, centroids).drop("distance")


def _with_nearest_centroid(
    distributions: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    negated_distances = array(
        *(-_euclidean_distance(col("shape"), lit(centroid)) for centroid in centroids)
    ).cast("array<double>")
    assignment_exprs = {
        "cluster": peak_position("closeness"),
        "distance": -array_max("closeness"),
    }
    return (
        distributions.withColumn("closeness", negated_distances)
        .withColumns(assignment_exprs)
        .drop("closeness")
    )


def _fit_centroids(
    distributions: DataFrame, clusters: int, seed: int
) -> list[list[float]]:
    """Fit k-means, deduplicating distributions into weighted points so that frequent ones do not mask rare ones."""
    points = materialize(
        distributions.groupBy("shape")
        .agg(F.count("*").alias("users"))
        .sortWithinPartitions("shape")
    )
    head_rows = points.take(clusters + 1)
    if len(head_rows) <= clusters:
        return [row.shape for row in head_rows]
    kmeans = KMeans(
        k=clusters,
        weightCol="users",
        maxIter=_INITIAL_ITERATIONS,
        tol=TOLERANCE,
        seed=seed,
    )
    model = kmeans.fit(points.withColumn("features", array_to_vector("shape")))
    return refine_centroids(
        points, [centroid.tolist() for centroid in model.clusterCenters()], clusters
    )


def refine_centroids(
    points: DataFrame, centroids: list[list[float]], clusters: int
) -> list[list[float]]:
    """Iterate weighted k-means over (shape, users) until all ``clusters`` are non-empty and the centroids converge.

    An empty cluster is reinitialized at the point farthest from its assigned centroid. Each iteration reduces the
    within-cluster sum of squares, so the loop terminates. An already converged fit is only verified.
    """
    weighted_mean = array(
        *(
            F.sum(col("shape")[hour] * col("users")) / F.sum("users")
            for hour in range(HOURS)
        )
    )
    farthest_point = F.max(struct("distance", "shape"))
    while True:
        cluster_stats = (
            _with_nearest_centroid(points, centroids)
            .groupBy("cluster")
            .agg(weighted_mean.alias("mean"), farthest_point.alias("farthest"))
        )
        cluster_stats = sorted(cluster_stats.collect())
        if len(cluster_stats) == clusters and all(
            math.dist(row.mean, centroids[row.cluster]) <= TOLERANCE
            for row in cluster_stats
        ):
            return centroids
        centroids = [row.mean for row in cluster_stats]
        if len(centroids) < clusters:
            centroids.append(max(row.farthest for row in cluster_stats).shape)


def compute_cluster_means(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size and mean distribution as (cluster, size, mean_shape)."""
    mean = array(*(avg(col("shape")[hour]) for hour in range(HOURS)))
    return assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), mean.alias("mean_shape")
    )


def with_distances(assignments: DataFrame, cluster_means: DataFrame) -> DataFrame:
    """Replace ``shape`` with its distance from the cluster mean; ``cluster_means`` has one row per cluster."""
    distance = _euclidean_distance(col("shape"), col("mean_shape")).alias("distance")
    return assignments.join(broadcast(cluster_means), "cluster").select(
        "user_name", "peak_hour", "cluster", distance
    )


def _euclidean_distance(a: Column, b: Column) -> Column:
    squared_diffs = zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
