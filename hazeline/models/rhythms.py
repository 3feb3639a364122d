"""K-means clustering of stations by their daily PM2.5 profile."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, expr, median

from hazeline.columns import STATION
from hazeline.models.moments import PARAMETER_DIGITS
from hazeline.runtime import checkpoint, run_concurrently

HOURS_PER_DAY = 24
SEEDS = (1, 2, 3)
PROFILES_PER_TASK = 100_000


def build_daily_profiles(station_hours: DataFrame) -> DataFrame:
    """Compute each station's median PM2.5 for all 24 hours of the day, normalised by the mean of those medians."""
    by_station_hour = station_hours.repartition(*STATION).groupBy(
        *STATION, F.hour("hour_ts").alias("hour")
    )
    medians = by_station_hour.agg(median("PM25").alias("level"))
    return (
        medians.groupBy(*STATION)
        .agg(expr("sort_array(collect_list(struct(hour, level))).level AS levels"))
        .withColumn(
            "mean",
            expr(
                f"aggregate(levels, 0D, (total, level) -> total + level) / {HOURS_PER_DAY}"
            ),
        )
        .filter(f"size(levels) = {HOURS_PER_DAY} AND mean > 0")
        .selectExpr(*STATION, "transform(levels, level -> level / mean) AS profile")
    )


def cluster_daily_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its ``distance`` from that cluster's mean profile."""
    profiles = checkpoint(profiles)
    centroids = _fit_centroids(profiles, num_clusters)
    distances = array(
        *(_euclidean_distance(_array_literal_sql(centroid)) for centroid in centroids)
    )
    assigned = profiles.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )

    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )
    means = dict(assigned.groupBy("cluster").agg(mean_profile).collect())
    means_sql = ", ".join(
        _array_literal_sql(np.round(means.get(cluster, centroid), 10))
        for cluster, centroid in enumerate(centroids)
    )
    return assigned.withColumn(
        "distance", _euclidean_distance(f"array({means_sql})[cluster]")
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Run k-means with several seeds and return the sorted centroids of the lowest-cost model."""
    profile_counts = profiles.groupBy("profile").count()
    num_distinct = profile_counts.count()
    if num_distinct <= num_clusters:
        return sorted(row.profile for row in profile_counts.collect()) or [
            [0.0] * HOURS_PER_DAY
        ]

    # K-means initialisation samples rows by position in a partition, so partitioning and order must be deterministic.
    partitioned = profile_counts.repartition(
        1 + num_distinct // PROFILES_PER_TASK, "profile"
    ).sortWithinPartitions("profile")
    examples = checkpoint(
        partitioned.select(array_to_vector(col("profile")).alias("features"), "count")
    )
    estimators = [
        KMeans(weightCol="count", k=num_clusters, seed=seed, tol=1e-3) for seed in SEEDS
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *(lambda kmeans=kmeans: kmeans.fit(examples) for kmeans in estimators),
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost, PARAMETER_DIGITS)
    )
    return sorted(
        centroid.round(PARAMETER_DIGITS).tolist()
        for centroid in best_model.clusterCenters()
    )


def _array_literal_sql(vector) -> str:
    return f"array({', '.join(f'{value}D' for value in vector)})"


def _euclidean_distance(centroid_sql: str) -> Column:
    squared_diffs = f"zip_with(profile, {centroid_sql}, (a, b) -> (a - b) * (a - b))"
    return expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
