"""Cluster facilities with similar metrics into peer groups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import array_sum
from wardline.functions.values import flag, or_default
from wardline.workspace import checkpoint

# Metrics whose recent ratios make up a facility's profile, in feature order.
PROFILE_METRICS = ("M", "C", "A", "$", "R", "H", "30D M", "30D R")


def facility_profiles(metrics: DataFrame) -> DataFrame:
    """Compute each facility's mean recent ratio per profile metric, imputing a neutral 1 for missing metrics."""
    valid_metrics = metrics.filter(F.col("metric_code").isin(*PROFILE_METRICS)).dropna(
        subset=["medicare_id", "recent_src"]
    )
    means = [
        F.avg(F.when(F.col("metric_code") == code, F.col("recent_src")))
        for code in PROFILE_METRICS
    ]
    return valid_metrics.groupBy("medicare_id").agg(
        sum(flag(mean.isNotNull()) for mean in means).alias("metrics_present"),
        F.array(*[or_default(mean, 1.0) for mean in means]).alias("profile"),
    )


def assign_clusters(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Fit k-means and add a ``cluster_id`` to each profile."""
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    # Only the row solver handles fewer distinct profiles than clusters.
    kmeans = KMeans(
        featuresCol="profile",
        predictionCol="cluster_id",
        k=num_clusters,
        seed=seed,
        maxIter=100,
        solver="row",
    )
    return kmeans.fit(profiles).transform(profiles)


def cluster_profiles(assignments: DataFrame) -> DataFrame:
    """Return the facility count and centroid (mean profile) of each cluster."""
    means = [F.avg(F.col("profile")[i]) for i in range(len(PROFILE_METRICS))]
    return assignments.groupBy("cluster_id").agg(
        F.count("*").alias("facilities"), F.array(*means).alias("mean_profile")
    )


def cluster_distances(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each facility's Euclidean distance from its cluster centroid."""
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(array_sum(squared_diffs)).alias("distance")
    return assignments.join(centroids, "cluster_id").select(
        "medicare_id", "metrics_present", "cluster_id", distance
    )
