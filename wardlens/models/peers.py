"""Nearest-neighbour search and clustering of hospitals by quality profile."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, avg, broadcast, col, count, expr

from wardlens.operators.neighbours import nearest_neighbours
from wardlens.operators.snapshots import collect_snapshot_dates
from wardlens.plans.benchmarks import PROFILE_COLUMNS, compute_standard_scores
from wardlens.plans.measures import deduplicate_measures
from wardlens.sources.scratch import materialize

Point = Sequence[float]


def get_latest_profiles(measures: DataFrame) -> DataFrame:
    """Return each hospital's z-scores from the latest snapshot that has any, filling nulls with 0.

    `measures` is in long format and not yet deduplicated. Scores are standardised per snapshot, so
    only that snapshot is read.
    """
    for date in reversed(collect_snapshot_dates(measures) or [None]):
        scores = compute_standard_scores(
            deduplicate_measures(measures.filter(col("snapshot_date") == date))
        )
        profiles = materialize(
            scores.select("hospital_id", *PROFILE_COLUMNS), "profiles"
        )
        if not profiles.isEmpty():
            break
    return profiles.fillna(0.0)


def find_similar_hospitals(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each hospital's `k` nearest neighbours by Euclidean distance between profiles."""
    return nearest_neighbours(profiles, "hospital_id", PROFILE_COLUMNS, k)


def cluster_hospitals(profiles: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Cluster hospitals with k-means and compute each one's distance to its cluster's mean.

    No cluster is empty. There are fewer than `k` only if there are fewer distinct profiles.
    """
    centroids = [
        list(row) for row in profiles.select(PROFILE_COLUMNS).distinct().take(k + 1)
    ]
    if len(centroids) > k:
        centroids = _fit_centroids(profiles, k, seed)
    assignments = _assign_clusters(
        profiles, centroids or [np.zeros(len(PROFILE_COLUMNS))]
    )
    cluster_stats = assignments.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        *(avg(name).alias(f"mean_{name}") for name in PROFILE_COLUMNS),
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in PROFILE_COLUMNS
    )
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(broadcast(cluster_stats), "cluster_id").selectExpr(
        "hospital_id",
        "cluster_id",
        "cluster_size",
        f"sqrt({squared_distance}) AS distance",
    )


def _fit_centroids(profiles: DataFrame, k: int, seed: int) -> list[Point]:
    """Fit k-means centroids, reseeding each empty cluster with the farthest point."""
    points = profiles.select(array_to_vector(array(*PROFILE_COLUMNS)).alias("features"))
    centroids = (
        KMeans(k=k, seed=seed, maxIter=100, tol=0.01).fit(points).clusterCenters()
    )
    for _ in range(k):
        assignments = _assign_clusters(profiles, centroids)
        non_empty_clusters = sorted(
            assignments.select("cluster_id").distinct().collect()
        )
        if len(non_empty_clusters) == k:
            break
        farthest = assignments.orderBy(array_min("gaps").desc(), "hospital_id").first()
        centroids = [centroids[row.cluster_id] for row in non_empty_clusters]
        centroids.append([farthest[name] for name in PROFILE_COLUMNS])
    return centroids


def _assign_clusters(profiles: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the squared distances to the centroids (`gaps`) and the nearest one's `cluster_id`."""
    squared_distances = ", ".join(
        " + ".join(
            f"pow({name} - {float(x)!r}D, 2)"
            for name, x in zip(PROFILE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return profiles.withColumn("gaps", expr(f"array({squared_distances})")).withColumn(
        "cluster_id", expr("int(array_position(gaps, array_min(gaps))) - 1")
    )
