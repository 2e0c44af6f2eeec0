"""Cluster signals by the shape of their daily profile."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    xxhash64,
)

from wattvault.model.loads import DAY, HOUR
from wattvault.operators.series import hourly_totals
from wattvault.runtime import materialize

_HOURS = range(DAY // HOUR)
_PROFILES_PER_TASK = 50_000
_MAX_ITERATIONS = 10_000


def compute_daily_profiles(history: DataFrame) -> DataFrame:
    """Compute each signal's ``profile``: its 24 standardised means by UTC hour of day.

    Signals with a missing hour or constant hourly means are excluded.
    """
    signal_window = Window.partitionBy("num_sign")
    level = col("level")
    z_score = try_divide(
        level - avg(level).over(signal_window), stddev_pop(level).over(signal_window)
    )
    reading_count = F.sum("readings")
    return (
        hourly_totals(history)
        .groupBy("num_sign", pmod("hour", lit(DAY)).alias("hour"))
        .agg(
            (F.sum("total") / reading_count).alias("level"),
            reading_count.alias("readings"),
        )
        .withColumn("z", z_score)
        .groupBy("num_sign")
        .agg(
            F.sum("readings").alias("readings"),
            sort_array(collect_list(struct("hour", "z")))["z"].alias("profile"),
            (F.min(level) < F.max(level)).alias("varies"),
        )
        .where(col("varies") & (size("profile") == len(_HOURS)))
        .drop("varies")
    )


def assign_clusters(
    profiles_df: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each profile a ``cluster_no`` by running k-means to convergence."""
    profiles_df = materialize(profiles_df, "profiles")
    profile_count, distinct_count = profiles_df.select(
        count("*"), count_distinct(xxhash64("profile"))
    ).first()
    num_clusters = min(num_clusters, distinct_count)
    if num_clusters < 2:
        return profiles_df.withColumn("cluster_no", lit(0))
    # Initial centroids are sampled by row position, so partitioning and order must be deterministic.
    features_df = (
        profiles_df.repartition(
            1 + math.ceil(profile_count / _PROFILES_PER_TASK), "num_sign"
        )
        .sortWithinPartitions("num_sign")
        .withColumn("features", array_to_vector("profile"))
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="cluster_no"
    )
    model = k_means.fit(features_df)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the clusters have not settled after {_MAX_ITERATIONS} iterations"
        )
    return model.transform(features_df).drop("features")


def cluster_centres(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's signal count (``signals``) and mean profile (``centre``)."""
    centroid = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    return clustered_df.groupBy("cluster_no").agg(
        count("*").alias("signals"), centroid.alias("centre")
    )


def compute_centroid_distances(
    clustered_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Return each signal's cluster and its profile's Euclidean ``distance`` to the centroid."""
    squared_distance = sum(
        (col("profile")[hour] - col("centre")[hour]) ** 2 for hour in _HOURS
    )
    return clustered_df.join(broadcast(centroids_df), "cluster_no").select(
        "num_sign", "readings", "cluster_no", sqrt(squared_distance).alias("distance")
    )
