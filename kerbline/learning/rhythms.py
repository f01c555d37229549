"""Cluster cells by daily demand profile to separate residential, office and nightlife areas."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import local_hour
from kerbline.learning.k_means import Clustering, KMeans
from kerbline.operators.rides import locate_grid_events
from kerbline.sources.tables import read_events
from kerbline.storage.scratch import checkpoint_to_parquet

# A profile has two slots per local hour: the drop-off share, then the pickup share.
TIME_SLOTS = 48


def cluster_demand_profiles(
    events: DataFrame,
    num_clusters: int = 6,
    min_events: int = 20,
    tolerance: float = 0.01,
    city: City = NEW_YORK,
) -> DataFrame:
    """Assign a `cluster_id` to each cell with at least `min_events` events.

    Clusters are numbered from 1 in order of their minimum `cell_id`. K-means is initialised by
    grouping cells by peak period, and converges when the fraction of cells closer to another
    centroid than to their own is at most `tolerance`.
    """
    profiles = checkpoint_to_parquet(_build_profiles(events, min_events, city))
    initial_centroids = _mean_profiles_by_peak_period(profiles, num_clusters)
    if not len(initial_centroids):
        return profiles.select("cell_id", "ride_count", lit(1).alias("cluster_id"))

    k_means = KMeans(profiles, num_clusters, np.ones(TIME_SLOTS))

    def has_converged(current: Clustering, updated: Clustering) -> bool:
        return updated.moved <= tolerance * current.weights.sum()

    centroids = k_means.fit(initial_centroids, has_converged).centres
    assignments = profiles.withColumn("centre", k_means.nearest(centroids)["centre"])
    min_cell_ids = assignments.groupBy("centre").agg(F.min("cell_id").alias("least"))
    cluster_order = [
        row.centre for row in sorted(min_cell_ids.collect(), key=lambda row: row.least)
    ]
    cluster_id = array_position(lit(cluster_order), col("centre")).cast("int")
    return assignments.select("cell_id", "ride_count", cluster_id.alias("cluster_id"))


def _build_profiles(events: DataFrame, min_events: int, city: City) -> DataFrame:
    slot = 2 * local_hour("event_time", city.time_zone) + col("is_start").cast("int")
    shares = transform(
        sequence(lit(0), lit(TIME_SLOTS - 1)),
        lambda i: coalesce(try_element_at("counts", i), lit(0)) / col("ride_count"),
    )
    return (
        locate_grid_events(events, city)
        .groupBy("cell_id", slot.alias("slot"))
        .count()
        .groupBy("cell_id")
        .agg(
            F.sum("count").alias("ride_count"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("counts"),
        )
        .where(col("ride_count") >= min_events)
        .select(
            "cell_id", "ride_count", shares.alias("position"), lit(1).alias("weight")
        )
    )


def _mean_profiles_by_peak_period(profiles: DataFrame, num_periods: int) -> np.ndarray:
    """Split the day into `num_periods` equal periods and average the profiles that peak in each."""
    period_counts = [
        expr(" + ".join(f"round(position[{slot}] * ride_count)" for slot in slots))
        for slots in np.array_split(np.arange(TIME_SLOTS), min(num_periods, TIME_SLOTS))
    ]
    mean = expr(
        f"array({', '.join(f'avg(position[{slot}])' for slot in range(TIME_SLOTS))})"
    )
    mean_profiles = (
        profiles.withColumn("parts", array(*period_counts))
        .groupBy(array_position("parts", array_max("parts")))
        .agg(mean.alias("mean"))
    )
    return np.array([row.mean for row in mean_profiles.collect()])


def cell_rhythm_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Group busy cells into six clusters by their daily pickup and drop-off profile."""
    return cluster_demand_profiles(read_events(spark, tables))
