"""Hourly time series per terminal, and derived reports for planning the bus timetable.

All reports start from one row per terminal and hour, so the size of a window partition by terminal
or hour is bounded by the date range rather than the number of events.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    struct,
    timestamp_millis,
    when,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import HOUR_MS, hour_end_ms, is_weekend, local_date
from kerbline.operators.rides import locate_terminal_events
from kerbline.operators.windows import explode_range
from kerbline.plans.airport.hourly import count_hourly_terminal_rides, hour_of_day
from kerbline.sources.tables import read_events


def hourly_series(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Return hourly `ride_count` per terminal, zero-filled from the first to last active hour."""
    counts = count_hourly_terminal_rides(events, city).select(
        "terminal", "window_end_ms", "ride_count"
    )
    # Reference `ride_count` so both uses of `counts` share a plan and Spark scans the events once.
    active_hour = when(col("ride_count") > 0, col("window_end_ms"))
    bounds = counts.agg(
        F.min(active_hour).alias("first"), F.max(active_hour).alias("last")
    )
    hours = explode_range(bounds, col("first"), col("last"), HOUR_MS, "window_end_ms")
    zero_counts = hours.select(
        explode(lit(list(city.terminals))), "window_end_ms", lit(0)
    )
    return (
        counts.union(zero_counts)
        .groupBy("terminal", "window_end_ms")
        .agg(F.sum("ride_count").alias("ride_count"))
    )


def is_busiest_terminal() -> Column:
    """Check whether the terminal is the busiest in its hour; false for hours with no events."""
    rank_key = struct("ride_count", "terminal")
    max_rank_key = F.max(rank_key).over(Window.partitionBy("window_end_ms"))
    return (col("ride_count") > 0) & (rank_key == max_rank_key)


def hourly_trend(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Return the hourly series with 1-hour and 24-hour changes and a 24-hour moving average."""
    ride_count = col("ride_count")
    terminal_window = Window.partitionBy("terminal").orderBy("window_end_ms")
    return hourly_series(events, city).withColumns(
        {
            "change_1h": ride_count - lag(ride_count, 1).over(terminal_window),
            "change_24h": ride_count - lag(ride_count, 24).over(terminal_window),
            "mean_24h": avg(ride_count).over(terminal_window.rowsBetween(-23, 0)),
        }
    )


def daily_profile(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Summarise each terminal's counts and how often it is busiest, by hour and weekday/weekend."""
    weekend = is_weekend(timestamp_millis("window_end_ms"), city.time_zone)
    return (
        hourly_series(events, city)
        .withColumn("won", is_busiest_terminal())
        .groupBy("terminal", weekend.alias("is_weekend"), hour_of_day(city))
        .agg(
            count("*").alias("window_count"),
            avg("ride_count").alias("mean_count"),
            F.max("ride_count").alias("max_count"),
            count_if("won").alias("win_count"),
        )
    )


def bus_coverage(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Count pickups per local day at the current hour's and the previous hour's busiest terminal.

    The former is the bus's coverage with a perfect forecast; the latter is achievable in practice.
    """
    window_end = col("window_end_ms")
    prev_busiest_end = lag(when(col("won"), window_end)).over(
        Window.partitionBy("terminal").orderBy(window_end)
    )
    day = local_date(timestamp_millis(window_end - HOUR_MS), city.time_zone)

    def sum_pickups_if(flag_col: str) -> Column:
        return F.sum(when(col(flag_col), col("pickups")).otherwise(0))

    return (
        locate_terminal_events(events, city)
        .groupBy("terminal", hour_end_ms("event_time").alias("window_end_ms"))
        .agg(count("*").alias("ride_count"), count_if("is_start").alias("pickups"))
        .withColumn("won", is_busiest_terminal())
        .withColumn("won_before", prev_busiest_end == window_end - HOUR_MS)
        .groupBy(day.alias("local_date"))
        .agg(
            F.sum("pickups").alias("pickups"),
            sum_pickups_if("won").alias("at_winner"),
            sum_pickups_if("won_before").alias("at_previous_winner"),
        )
    )


def terminal_hourly_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Report each terminal's zero-filled hourly series, with changes and a moving average."""
    return hourly_trend(read_events(spark, tables))


def terminal_daily_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Report each terminal's hourly traffic profile for weekdays and weekends."""
    return daily_profile(read_events(spark, tables))


def bus_daily_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report the daily airport pickups covered by sending the bus to the busiest terminal."""
    return bus_coverage(read_events(spark, tables))
