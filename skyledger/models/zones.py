"""Climate zones: k-means over each station's twelve monthly mean highs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.frames import create_local_dataframe
from skyledger.functions.dates import MONTHS
from skyledger.operators.daily import daily_highs
from skyledger.workspace import checkpoint_eagerly

Profile = list[float]
_PROFILE_TOLERANCE_C = 1e-9


@dataclass(frozen=True)
class ClimateZones:
    """Zone assignments (`stations`) and each zone's twelve monthly mean highs (`profiles`)."""

    stations: DataFrame
    profiles: DataFrame


def climate_zones(weather: DataFrame, n_zones: int = 5, seed: int = 1) -> ClimateZones:
    """Cluster stations with highs in all twelve months into zones numbered coldest to warmest.

    `distance_c` is the Euclidean distance from a station's profile to its zone's centroid.
    No zone is empty as long as there are at least `n_zones` distinct profiles.
    """
    monthly_means = (
        F.avg(F.when(F.col("month") == month, F.col("high"))) / 10 for month in MONTHS
    )
    profiles = checkpoint_eagerly(
        daily_highs(weather)
        .withColumn("month", F.month("date"))
        .groupBy("station_id")
        .agg(F.array_compact(F.array(*monthly_means)).alias("profile"))
        .where(F.size("profile") == len(MONTHS))
    )
    assignments, centroids = _cluster_profiles(profiles, n_zones, seed)

    sorted_clusters = sorted(centroids, key=lambda cluster: sum(centroids[cluster]))
    zones = create_local_dataframe(
        weather.sparkSession,
        [
            (cluster, zone, centroids[cluster])
            for zone, cluster in enumerate(sorted_clusters)
        ],
        "cluster int, zone int, monthly_highs_c array<double>",
    )
    profile = F.col("profile")
    stations = assignments.join(F.broadcast(zones), "cluster").select(
        "station_id",
        (sum(profile[month - 1] for month in MONTHS) / len(MONTHS)).alias(
            "mean_high_c"
        ),
        "zone",
        _distance_to_centroid(F.col("monthly_highs_c")).alias("distance_c"),
    )
    return ClimateZones(stations, zones.drop("cluster"))


def _cluster_profiles(
    profiles: DataFrame, k: int, seed: int
) -> tuple[DataFrame, dict[int, Profile]]:
    """Return the profiles with their assigned `cluster`, and the centroid of each cluster."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0)), {}
    # The block solver fails when there are fewer than k distinct profiles.
    k_means = KMeans(
        featuresCol="profile", k=k, seed=seed, maxIter=60, tol=0.01, solver="row"
    )
    initial_centroids = [
        centroid.tolist() for centroid in k_means.fit(profiles).clusterCenters()
    ]
    assignments, centroids = _assign_clusters(profiles, initial_centroids)

    # MLlib may leave a cluster empty. Reseed it with the profile farthest from any centroid.
    while len(centroids) < k:
        distance = _nearest_centroid(list(centroids.values())).getField("distance")
        farthest = profiles.agg(
            F.max(F.struct(distance.alias("distance"), "profile"))
        ).first()[0]
        if farthest.distance <= _PROFILE_TOLERANCE_C:
            break
        assignments, centroids = _assign_clusters(
            profiles, [*centroids.values(), farthest.profile]
        )
    return assignments, centroids


def _assign_clusters(
    profiles: DataFrame, centroids: list[Profile]
) -> tuple[DataFrame, dict[int, Profile]]:
    assignments = profiles.withColumn(
        "cluster", _nearest_centroid(centroids).getField("cluster")
    )
    mean_profile = F.array(*(F.avg(F.col("profile")[month - 1]) for month in MONTHS))
    return assignments, dict(assignments.groupBy("cluster").agg(mean_profile).collect())


def _nearest_centroid(centroids: list[Profile]) -> Column:
    def build_candidate(centroid: Column, cluster: Column) -> Column:
        return F.struct(
            _distance_to_centroid(centroid).alias("distance"), cluster.alias("cluster")
        )

    return F.array_min(F.transform(F.lit(centroids), build_candidate))


def _distance_to_centroid(centroid: Column) -> Column:
    return F.sqrt(
        sum(
            (F.col("profile")[month - 1] - centroid[month - 1]) ** 2 for month in MONTHS
        )
    )
