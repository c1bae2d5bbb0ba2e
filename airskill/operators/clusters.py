"""K-means clustering of series by their daily forecast error profile."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_size,
    avg,
    col,
    collect_list,
    count,
    element_at,
    lit,
    max_by,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from airskill.domain import LOCAL_ZONE
from airskill.functions.times import local_hour
from airskill.operators.series import filter_complete_pairs
from airskill.schemas import SERIES_KEY
from airskill.session import materialize

_HOURS_PER_DAY = 24

Point = Sequence[float]


def daily_profiles(pairs_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute each series' ``profile``: its mean error per local hour of day, normalized by its mean absolute error.

    Series that are missing an hour of the day or have zero mean absolute error are dropped.
    """
    hourly_df = (
        filter_complete_pairs(pairs_df)
        .groupBy(*SERIES_KEY, local_hour("ts_hour", zone).alias("hour"))
        .agg(
            avg("diff").alias("error"),
            F.sum("abs_error").alias("abs_error"),
            count("*").alias("n"),
        )
    )
    series_df = hourly_df.groupBy(*SERIES_KEY).agg(
        sort_array(collect_list(struct("hour", "error")))["error"].alias("errors"),
        (F.sum("abs_error") / F.sum("n")).alias("mae"),
    )
    valid_df = series_df.filter(
        (array_size("errors") == _HOURS_PER_DAY) & (col("mae") > 0)
    )
    return valid_df.select(
        *SERIES_KEY,
        transform("errors", lambda error: error / col("mae")).alias("profile")
    )


def daily_profile_clusters(
    pairs_df: DataFrame, k: int = 4, tolerance: float = 0.002, seed: int = 1
) -> DataFrame:
    """Group the :func:`daily_profiles` into ``k`` non-empty k-means clusters, capped at the distinct profile count.

    Clusters are numbered in order of their minimum series key. ``distance`` is the Euclidean distance to the mean
    of the assigned cluster, and no other cluster's mean is closer by more than ``tolerance``.
    """
    profiles_df = materialize(daily_profiles(pairs_df))
    distinct_profiles = [
        row.profile for row in profiles_df.select("profile").distinct().take(k + 1)
    ]
    if not distinct_profiles:
        return profiles_df.withColumns({"cluster_id": lit(1), "distance": lit(0.0)})
    centroids = distinct_profiles[:k]
    if len(distinct_profiles) > k > 1:
        features_df = profiles_df.select(array_to_vector("profile").alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=300, tol=tolerance / 10).fit(features_df)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    assigned_df, clusters = _refine_centroids(
        profiles_df, centroids, min(k, len(distinct_profiles)), tolerance
    )
    cluster_id = array_position(
        lit([cluster.centre for cluster in clusters]), col("centre")
    ).cast("int")
    distance = element_at(
        _centroid_distances([cluster.mean for cluster in clusters]), cluster_id
    )
    return assigned_df.select(
        *SERIES_KEY,
        "profile",
        cluster_id.alias("cluster_id"),
        distance.alias("distance")
    )


def _centroid_distances(centroids: Sequence[Point]) -> Column:
    def euclidean_distance(centroid: Column) -> Column:
        diffs = zip_with("profile", centroid, lambda x, y: x - y)
        return sqrt(aggregate(diffs, lit(0.0), lambda acc, x: acc + x * x))

    return transform(
        lit([list(centroid) for centroid in centroids]), euclidean_distance
    )


def _refine_centroids(
    profiles_df: DataFrame, centroids: list[Point], k: int, tolerance: float
) -> tuple[DataFrame, list[Row]]:
    """Iterate k-means until no cluster is empty and each centroid is within ``tolerance / 2`` of its cluster mean.

    MLlib usually meets both conditions but guarantees neither. Returns the profiles with their centroid index in
    ``centre``, and one summary row per cluster, sorted by minimum series key.
    """
    while True:
        assigned_df = profiles_df.withColumn(
            "distances", _centroid_distances(centroids)
        ).withColumn("centre", array_position("distances", array_min("distances")) - 1)
        summary_df = assigned_df.groupBy("centre").agg(
            F.min(struct(*SERIES_KEY)).alias("lowest"),
            array(*(avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY))).alias(
                "mean"
            ),
        )
        clusters = sorted(summary_df.collect(), key=lambda cluster: cluster.lowest)
        if len(clusters) < k:
            farthest_profile = assigned_df.agg(
                max_by("profile", array_min("distances"))
            ).first()[0]
            centroids = [
                *(centroids[cluster.centre] for cluster in clusters),
                farthest_profile,
            ]
        elif all(
            math.dist(centroids[cluster.centre], cluster.mean) <= tolerance / 2
            for cluster in clusters
        ):
            return assigned_df, clusters
        else:
            centroids = [cluster.mean for cluster in clusters]
