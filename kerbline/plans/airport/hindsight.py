"""Audit of the live busiest-terminal results against complete data, including late events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_millis,
    when,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import hour_end_ms
from kerbline.operators.lateness import MAX_DELAY, arrived_before
from kerbline.operators.rides import locate_terminal_events
from kerbline.sources.tables import read_events


def audit_live_winners(
    events: DataFrame, delay: timedelta = MAX_DELAY, city: City = NEW_YORK
) -> DataFrame:
    """Compare each hour's busiest terminal using events received within `delay` versus all events.

    `live_terminal` is null if no events arrived on time. `missed_events` is how many more events
    the final busiest terminal had than the live one, measuring the cost of ignoring late data.
    """
    ride_count = col("ride_count")
    on_time_count = col("on_time_count")
    is_on_time = arrived_before(timestamp_millis("window_end_ms"), delay)
    live_busiest = F.max(
        when(on_time_count > 0, struct(on_time_count, "terminal", ride_count))
    )
    final_busiest = F.max(struct(ride_count, "terminal"))
    return (
        locate_terminal_events(events, city)
        .withColumn("window_end_ms", hour_end_ms("event_time"))
        .groupBy("window_end_ms", "terminal")
        .agg(
            count("*").alias("ride_count"), count_if(is_on_time).alias("on_time_count")
        )
        .groupBy("window_end_ms")
        .agg(
            live_busiest["terminal"].alias("live_terminal"),
            final_busiest["terminal"].alias("final_terminal"),
            F.sum(ride_count - on_time_count).alias("late_events"),
            (F.max(ride_count) - coalesce(live_busiest["ride_count"], lit(0))).alias(
                "missed_events"
            ),
        )
    )


def busiest_terminal_hindsight(spark: SparkSession, tables: str) -> DataFrame:
    """Report each hour's busiest terminal as of one minute after the hour, and the final result."""
    return audit_live_winners(read_events(spark, tables))
