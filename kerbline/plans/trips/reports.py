"""Trip records, trips in progress and trip durations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lead,
    lit,
    percentile_approx,
    sequence,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import DAY_MS, MINUTE_MS, floor_to_multiple, next_multiple
from kerbline.operators.rides import locate_events, filter_valid_events
from kerbline.operators.running import BLOCK_COLUMN, with_running_aggregate
from kerbline.operators.trips import pair_events, timed_trips
from kerbline.operators.windows import explode_range
from kerbline.sources.tables import read_events
from kerbline.storage.scratch import checkpoint_to_parquet

# The quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def trip_records(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Return one row per ride, with a `status` of `no_start`, `no_end`, `reversed` or `complete`."""
    start = unix_millis("start_time")
    end = unix_millis("end_time")
    status = (
        when(start.isNull(), "no_start")
        .when(end.isNull(), "no_end")
        .when(end < start, "reversed")
        .otherwise("complete")
    )
    return pair_events(locate_events(events, city)).select(
        "ride_id",
        start.alias("start_ms"),
        end.alias("end_ms"),
        "start_cell",
        "end_cell",
        (end - start).alias("duration_ms"),
        status.alias("status"),
    )


def count_running_rides(events: DataFrame) -> DataFrame:
    """Count the rides in progress at each minute boundary `minute_ms`, omitting zero counts.

    To avoid exploding rides into one row per minute, each ride emits +1 at its first minute and -1
    after its last. `ride_count` is the running sum of these deltas, computed in daily blocks.
    """
    minute = col("minute_ms")
    is_start = col("is_start")
    ceil_minute_us = next_multiple(unix_micros("event_time") - 1, 1000 * MINUTE_MS)
    ceil_minute_ms = unix_millis(timestamp_micros(ceil_minute_us))
    delta_map = create_map(col("first"), lit(1), col("after_last"), lit(-1))
    deltas = checkpoint_to_parquet(
        filter_valid_events(events)
        .groupBy("ride_id")
        .agg(
            F.min(when(is_start, ceil_minute_ms)).alias("first"),
            F.min(when(~is_start, ceil_minute_ms)).alias("after_last"),
        )
        .where(col("first") < col("after_last"))
        .select(explode(delta_map).alias("minute_ms", "change"))
        .groupBy(minute)
        .agg(F.sum("change").alias("change"))
    )

    # Add a zero delta at every midnight so that each day can be forward-filled independently.
    day = floor_to_multiple(minute, DAY_MS)
    day_range = deltas.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    midnights = explode_range(day_range, col("first"), col("last"), DAY_MS, "minute_ms")
    daily_deltas = (
        deltas.union(midnights.select(minute, lit(0)))
        .groupBy(day.alias(BLOCK_COLUMN), minute)
        .agg(F.sum("change").alias("change"))
    )
    running_totals = with_running_aggregate(
        daily_deltas, [], [minute], F.sum, "change", "ride_count"
    )
    next_change_ms = lead(minute).over(Window.partitionBy(BLOCK_COLUMN).orderBy(minute))
    return (
        running_totals.withColumn(
            "last", coalesce(next_change_ms, col(BLOCK_COLUMN) + DAY_MS) - MINUTE_MS
        )
        .where(col("ride_count") > 0)
        .withColumn("minute_ms", explode(sequence(minute, col("last"), lit(MINUTE_MS))))
        .select("minute_ms", "ride_count")
    )


def duration_quantiles(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Estimate the p50, p90 and p99 trip duration per start cell using mergeable sketches."""
    quantiles = percentile_approx("duration_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        timed_trips(events, city)
        .groupBy("start_cell")
        .agg(
            count("*").alias("trip_count"),
            *[
                quantiles[i].alias(name)
                for i, name in enumerate(("p50_s", "p90_s", "p99_s"))
            ],
        )
    )


def ride_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Return one trip record per ride, flagged if it is incomplete or ends before it starts."""
    return trip_records(read_events(spark, tables))


def rides_in_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rides in progress at each minute."""
    return count_running_rides(read_events(spark, tables))


def approx_trip_time_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of trip duration per start cell."""
    return duration_quantiles(read_events(spark, tables))
