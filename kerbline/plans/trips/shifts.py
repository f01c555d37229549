"""Sessionize each taxi's rides into working shifts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    unix_millis,
    when,
)

from kerbline.functions.clock import DAY_MS, floor_to_multiple, to_millis
from kerbline.operators.rides import filter_valid_events
from kerbline.operators.running import BLOCK_COLUMN, with_running_aggregate
from kerbline.sources.tables import read_events
from kerbline.storage.scratch import checkpoint_to_parquet

SHIFT_BREAK = timedelta(hours=4)


def find_shifts(events: DataFrame, min_gap: timedelta = SHIFT_BREAK) -> DataFrame:
    """Return one row per shift, with its occupied time (any ride in progress) and empty time.

    A ride starts a new shift if it begins at least `min_gap` after all of its taxi's earlier rides
    have ended. Rides that are missing an event or end before they start are dropped. Rides with the
    same start time are merged first and running aggregates are computed in daily blocks, so no task
    holds all of a busy taxi's rides.
    """
    start = col("start_ms")
    end = col("end_ms")
    event_ms = unix_millis("event_time")
    intervals = checkpoint_to_parquet(
        filter_valid_events(events)
        .where(col("taxi_id").isNotNull())
        .groupBy("taxi_id", "ride_id")
        .agg(
            F.min(when(col("is_start"), event_ms)).alias("start_ms"),
            F.min(when(~col("is_start"), event_ms)).alias("end_ms"),
        )
        .where(start <= end)
        .groupBy("taxi_id", start)
        .agg(F.max(end).alias("end_ms"), count("*").alias("ride_count"))
        .withColumn(BLOCK_COLUMN, floor_to_multiple(start, DAY_MS))
    )
    # Add a row with a null `reach` per interval: its running max is the latest end of earlier rides.
    exploded = intervals.withColumn("reach", explode(array(lit(None), end)))
    idle_ms = start - col("busy_until")
    is_shift_start = coalesce(idle_ms >= to_millis(min_gap), lit(True))
    flagged_intervals = checkpoint_to_parquet(
        with_running_aggregate(
            exploded, ["taxi_id"], [start, "reach"], F.max, "reach", "busy_until"
        )
        .where(col("reach").isNull())
        .withColumn("opening", when(is_shift_start, start))
        .withColumn(
            "empty_ms", when(~is_shift_start & (idle_ms > 0), idle_ms).otherwise(0)
        )
        .drop("reach", "busy_until")
    )
    return (
        with_running_aggregate(
            flagged_intervals, ["taxi_id"], [start], F.max, "opening", "shift_ms"
        )
        .groupBy("taxi_id", col("shift_ms").alias("start_ms"))
        .agg(
            F.max(end).alias("end_ms"),
            *[F.sum(c).alias(c) for c in ("ride_count", "empty_ms")]
        )
        .withColumn("occupied_ms", end - start - col("empty_ms"))
        .select(
            "taxi_id", "start_ms", "end_ms", "ride_count", "occupied_ms", "empty_ms"
        )
    )


def taxi_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each taxi's working shifts, with the time spent occupied and empty."""
    return find_shifts(read_events(spark, tables))
