"""Data quality metrics for the live feed, and lateness profiling to choose a watermark delay."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnan,
    lit,
    unix_micros,
    when,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import to_micros, next_multiple, utc_date
from kerbline.operators.lateness import MAX_DELAY
from kerbline.operators.rides import is_within_city
from kerbline.operators.running import BLOCK_COLUMN, with_block, with_running_aggregate
from kerbline.operators.windows import HOURLY, SLIDING_QUARTER_HOUR
from kerbline.sources.ride_lines import COORDINATES
from kerbline.sources.tables import read_events

CANDIDATE_DELAYS_S = (0, 10, 30, 60, 300, 900, 3600, 86400)


def daily_quality(
    events: DataFrame, delay: timedelta = MAX_DELAY, city: City = NEW_YORK
) -> DataFrame:
    """Count incomplete, mislocated, delayed and duplicate rows per UTC arrival date.

    A date's duplicates are its rows minus the events first seen on that date. This needs only each
    event's earliest arrival, so duplicates are pre-aggregated before the shuffle and never ranked.
    """
    missing_checks = [col(name).isNull() | isnan(name) for name in COORDINATES]
    zero_checks = [col(name) == 0 for name in COORDINATES]
    metrics = {
        "row_count": lit(True),
        "incomplete_rows": col("is_start").isNull() | col("event_time").isNull(),
        "no_fix_rows": greatest(*missing_checks),
        "zero_point_rows": (zero_checks[0] & zero_checks[1])
        | (zero_checks[2] & zero_checks[3]),
        "outside_rows": ~is_within_city(city).eqNullSafe(True),
        "delayed_rows": unix_micros("arrival_time") - unix_micros("event_time")
        > to_micros(delay),
    }
    arrival_date = utc_date("arrival_time").alias("arrival_date")
    counts = events.groupBy(arrival_date).agg(
        *[count_if(condition).alias(name) for name, condition in metrics.items()],
        count("is_start").alias("identified_rows"),
    )
    first_arrivals = (
        events.where(col("is_start").isNotNull())
        .groupBy("ride_id", "is_start")
        .agg(F.min("arrival_time").alias("arrival_time"))
        .groupBy(arrival_date)
        .agg(count("*").alias("first_rows"))
    )
    duplicate_count = col("identified_rows") - coalesce("first_rows", lit(0))
    return counts.join(first_arrivals, "arrival_date", "left").select(
        "arrival_date", *metrics, duplicate_count.alias("repeat_rows")
    )


def disorder_profile(
    events: DataFrame, delays_s: Sequence[int] = CANDIDATE_DELAYS_S
) -> DataFrame:
    """For each delay, how many rows would be behind the watermark, and how many too late.

    A row's watermark is the greatest event time that arrived before it, less the delay. Rows that
    arrive together are taken in order of event time, in which none can put another behind; that
    makes the watermark a plain running maximum, and lets a burst of arrivals span several tasks.
    """
    order_by = ["arrival_us", "event_us"]
    timestamps = events.where(col("event_time").isNotNull()).select(
        unix_micros("arrival_time").alias("arrival_us"),
        unix_micros("event_time").alias("event_us"),
    )
    counts = (
        with_block(timestamps, order_by)
        .groupBy(BLOCK_COLUMN, *order_by)
        .agg(count("*").alias("rows"))
    )
    running_max = with_running_aggregate(
        counts, [], order_by, F.max, "event_us", "front_us"
    )

    # Lateness is how far the running max event time is past each cutoff.
    # Bucket rows by the largest delay that is too short to cover it.
    event_us = col("event_us")
    cutoffs = {
        "behind_rows": event_us + 1,
        "sliding_late_rows": next_multiple(
            event_us, to_micros(SLIDING_QUARTER_HOUR.slide)
        ),
        "hourly_late_rows": next_multiple(event_us, to_micros(HOURLY.slide)),
    }
    lateness = running_max.select(
        "rows",
        *[(col("front_us") - cutoff).alias(name) for name, cutoff in cutoffs.items()],
    )

    def get_delay_bucket(name: str) -> Column:
        exceeded_delays = [
            when(col(name) >= delay * 1_000_000, delay) for delay in delays_s
        ]
        return greatest(lit(-1), *exceeded_delays).alias(name)

    buckets = lateness.groupBy(*map(get_delay_bucket, cutoffs)).agg(
        F.sum("rows").alias("rows")
    )

    # A zero-count bucket keeps every delay in the report even if the feed is empty.
    empty_bucket = events.sparkSession.range(1).toDF("rows")
    late_counts = [
        F.sum(when(col(name) >= col("delay_s"), col("rows")).otherwise(0)).alias(name)
        for name in cutoffs
    ]
    return (
        buckets.unionByName(empty_bucket, allowMissingColumns=True)
        .withColumn("delay_s", explode(lit(list(delays_s))))
        .groupBy("delay_s")
        .agg(F.sum("rows").alias("row_count"), *late_counts)
    )


def ride_feed_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Report daily counts of incomplete, mislocated, delayed and duplicate ride feed rows."""
    return daily_quality(read_events(spark, tables))


def event_disorder_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many events each watermark delay would drop, from zero to one day."""
    return disorder_profile(read_events(spark, tables))
