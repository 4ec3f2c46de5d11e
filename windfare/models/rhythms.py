"""K-means clustering of zones by their hourly wind profile."""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare.functions.dates import SECONDS_PER_HOUR, periods_since_epoch
from windfare.functions.numbers import exact_mean
from windfare.functions.wind import speed_sum
from windfare.session import checkpoint_dataframe, map_concurrently

HOURS_PER_DAY = 24

_ZONES_PER_TASK = 200_000
_NUM_INITS = 4
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class ClusteringResult:
    """``zones`` holds each zone's cluster assignment; ``typical_days`` holds each cluster's mean profile."""

    zones: DataFrame
    typical_days: DataFrame


def build_hourly_profiles(weather: DataFrame) -> DataFrame:
    """Return mean wind by hour, normalised to average 1, for each zone with readings in all 24 UTC hours."""
    hour = F.pmod(
        periods_since_epoch("reading_time", SECONDS_PER_HOUR), F.lit(HOURS_PER_DAY)
    ).alias("hour")
    hourly_wind = weather.groupBy("zone_id", hour).agg(
        exact_mean("avg_wind_speed").alias("wind"), F.count("*").alias("readings")
    )
    raw_profiles = hourly_wind.groupBy("zone_id").agg(
        F.sum("readings").alias("readings"),
        F.sort_array(F.collect_list(F.struct("hour", "wind"))).wind.alias("means"),
    )
    zone_mean = F.col("level")
    return (
        raw_profiles.withColumn("level", speed_sum(F.col("means")) / HOURS_PER_DAY)
        .filter((F.size("means") == HOURS_PER_DAY) & (zone_mean > 0))
        .select(
            "zone_id",
            "readings",
            F.transform("means", lambda hourly_mean: hourly_mean / zone_mean).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> ClusteringResult:
    """Run k-means with several seeds and keep the lowest-cost fit, independent of input partitioning.

    Spark's k-means samples initial centroids per partition, so profiles are first repartitioned and sorted by zone.
    """
    profiles = checkpoint_dataframe(
        profiles.withColumn("features", array_to_vector("profile"))
    )
    num_profiles = profiles.count()
    assignments = profiles.withColumn("cluster", F.lit(0))
    if num_profiles:
        sorted_profiles = checkpoint_dataframe(
            profiles.repartition(
                num_profiles // _ZONES_PER_TASK + 1, "zone_id"
            ).sortWithinPartitions("zone_id")
        )
        kmeans = KMeans(
            k=num_clusters, maxIter=_MAX_ITERATIONS, tol=1e-6, predictionCol="cluster"
        )
        param_maps = [{kmeans.seed: seed} for seed in range(_NUM_INITS)]
        models = map_concurrently(
            profiles.sparkSession, partial(kmeans.fit, sorted_profiles), param_maps
        )
        # Round the cost so floating-point summation order cannot break ties between equivalent clusterings.
        best_model = min(
            models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
        )
        if best_model.summary.numIter >= _MAX_ITERATIONS:
            warnings.warn(
                f"the groups were still moving after {_MAX_ITERATIONS} passes",
                stacklevel=2,
            )
        assignments = checkpoint_dataframe(best_model.transform(sorted_profiles))

    centroids = checkpoint_dataframe(
        assignments.groupBy("cluster").agg(
            F.count("*").alias("zones"), _mean_profile().alias("mean")
        )
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda value, mean: (value - mean) * (value - mean)
    )
    # Safe to broadcast: there is one centroid per cluster.
    with_centroids = assignments.join(F.broadcast(centroids), "cluster")
    return ClusteringResult(
        zones=with_centroids.select(
            "zone_id",
            "readings",
            "cluster",
            F.sqrt(speed_sum(squared_diffs)).alias("distance"),
        ),
        typical_days=centroids.select(
            "cluster", "zones", F.posexplode("mean").alias("utc_hour", "relative_wind")
        ),
    )


def _mean_profile() -> Column:
    return F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )
