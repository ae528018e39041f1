"""Clustering of stations into types, such as roadside or rural, by diurnal NO2 profile."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from airloom.functions.clock import HOURS_PER_DAY
from airloom.functions.numeric import ZERO_TOLERANCE, is_finite
from airloom.operators.ridge import dot
from airloom.plans.readings import filter_complete_keys
from airloom.sources.scratch import materialize

NUM_CLUSTERS = 4
# A single k-means run can converge to a poor local optimum.
NUM_RESTARTS = 4


def compute_diurnal_profiles(readings: DataFrame, measure: str = "no2") -> DataFrame:
    """Compute each station's ``profile``: its hourly means divided by their average.

    Only stations with data for all 24 hours and a positive average are included.
    """
    hourly_means = sort_array(collect_list(struct("hour", "mean")))["mean"]
    average = col("average")
    return (
        filter_complete_keys(readings)
        .filter(is_finite(measure))
        .groupBy("stationid", F.hour("obsdate").alias("hour"))
        .agg(avg(measure).alias("mean"))
        .groupBy("stationid")
        .agg(hourly_means.alias("means"), avg("mean").alias("average"))
        .filter((size("means") == HOURS_PER_DAY) & (average > ZERO_TOLERANCE))
        .select(
            "stationid",
            transform("means", lambda mean: mean / average).alias("profile"),
        )
    )


def cluster_station_profiles(readings: DataFrame, k: int = NUM_CLUSTERS) -> DataFrame:
    """Cluster station profiles, adding ``cluster_no`` and the ``distance`` to the centroid.

    Clusters are numbered in order of their lowest station id. Fewer than ``k`` clusters are
    returned only if there are fewer than ``k`` distinct profiles.
    """
    profiles = materialize(compute_diurnal_profiles(readings))
    k = profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
    points = profiles.withColumn("features", array_to_vector("profile"))
    clustered, num_clusters = _renumber_and_add_distances(
        _fit_best_kmeans(points, k).transform(points)
    )

    # k-means can leave a cluster empty. Reseed it with the profile farthest from its centroid.
    while num_clusters < k:
        farthest = clustered.orderBy(desc("distance"), "stationid").first()
        if farthest.distance <= ZERO_TOLERANCE:
            break
        new_cluster_no = when(col("profile") == lit(farthest.profile), num_clusters)
        clustered, num_clusters = _renumber_and_add_distances(
            clustered.withColumn("cluster_no", coalesce(new_cluster_no, "cluster_no"))
        )
    return clustered


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # With outliers, an initialisation step may find only one centre, and MLlib needs all k.
        kmeans = KMeans(k=k, initSteps=k + 1, maxIter=100, seed=seed)
        return kmeans.setPredictionCol("cluster_no").fit(points)

    with ThreadPoolExecutor(NUM_RESTARTS) as pool:
        return min(
            pool.map(fit, range(NUM_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )


def _renumber_and_add_distances(assignments: DataFrame) -> tuple[DataFrame, int]:
    """Renumber clusters and add centroid distances. Return the result and the cluster count."""
    profile = col("profile")
    centroid = array(*(avg(profile[hour]) for hour in range(HOURS_PER_DAY)))
    summaries = (
        assignments.groupBy("cluster_no").agg(F.min("stationid"), centroid).collect()
    )
    cluster_ids, _, centroids = zip(*sorted(summaries, key=lambda summary: summary[1]))
    index = array_position(lit(list(cluster_ids)), col("cluster_no")).cast("int") - 1
    offsets = zip_with(
        profile, lit(list(centroids))[index], lambda value, mean: value - mean
    )
    distance = sqrt(dot(offsets, offsets))
    clustered = assignments.select(
        "stationid", "profile", index.alias("cluster_no"), distance.alias("distance")
    )
    return clustered, len(cluster_ids)
