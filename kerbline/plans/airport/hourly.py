"""Hourly traffic per terminal, and the busiest terminal per hour.

Events are attributed to the terminal where they occur, regardless of the ride's other endpoint.
Both pickups and drop-offs count. Windows are labelled by local end hour: 19:00 to 19:59 is 20.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    timestamp_millis,
    when,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import hour_end_ms, local_hour
from kerbline.operators.ranking import top_by_ride_count
from kerbline.operators.rides import locate_terminal_events, with_terminal
from kerbline.operators.windows import HOURLY, count_in_windows, sum_panes
from kerbline.plans.feed.file_jobs import (
    FileRunConfig,
    count_ride_files,
    run_on_archive,
)
from kerbline.sinks.results import write_or_print
from kerbline.sources.tables import read_events


def hour_of_day(city: City = NEW_YORK) -> Column:
    """Return the local hour of `window_end_ms`, used as the window's label."""
    return local_hour(timestamp_millis("window_end_ms"), city.time_zone).alias(
        "hour_of_day"
    )


def format_terminal_counts(counts: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Select the report columns, keeping `window_end_ms` because hour labels are not unique."""
    return counts.select("terminal", "ride_count", hour_of_day(city), "window_end_ms")


def count_hourly_terminal_rides(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Return the `ride_count` per terminal and hour, omitting those with no events."""
    return format_terminal_counts(
        count_in_windows(locate_terminal_events(events, city), ["terminal"], HOURLY),
        city,
    )


def select_busiest_terminals(counts: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Select the terminal with the highest count per hour, breaking ties by name descending."""
    return format_terminal_counts(
        top_by_ride_count(counts, ["window_end_ms"], "terminal"), city
    )


def run_terminal_counts(
    spark: SparkSession, run: FileRunConfig, city: City = NEW_YORK
) -> None:
    """Compute hourly terminal counts from ride files and write them to a table or the console."""
    write_or_print(_count_terminal_rides_from_files(spark, run, city), run.output)


def run_busiest_terminal(
    spark: SparkSession, run: FileRunConfig, city: City = NEW_YORK
) -> None:
    """Find each hour's busiest terminal from ride files and write it to a table or the console."""
    write_or_print(
        select_busiest_terminals(
            _count_terminal_rides_from_files(spark, run, city), city
        ),
        run.output,
    )


def _count_terminal_rides_from_files(
    spark: SparkSession, run: FileRunConfig, city: City
) -> DataFrame:
    counts_by_event_type = count_ride_files(
        spark, run, city.is_terminal("cell_id"), HOURLY, city
    )
    grouped = with_terminal(counts_by_event_type, city).groupBy("terminal", "pane_ms")
    panes = grouped.agg(F.sum("ride_count").alias("ride_count"))
    return format_terminal_counts(sum_panes(panes, ["terminal"], HOURLY), city)


def count_terminal_taxis(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Count events, distinct rides and taxis, and passengers picked up per terminal and hour."""
    pickup_passengers = when(col("is_start"), col("passenger_count"))
    return (
        locate_terminal_events(events, city)
        .withColumn("window_end_ms", hour_end_ms("event_time"))
        .groupBy("terminal", "window_end_ms", hour_of_day(city))
        .agg(
            count("*").alias("event_count"),
            count_distinct("ride_id").alias("distinct_rides"),
            count_distinct("taxi_id").alias("distinct_taxis"),
            F.sum(coalesce(pickup_passengers, lit(0))).alias("passengers_picked_up"),
        )
    )


def terminal_hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Report event counts per terminal and hour from the archived ride files."""
    return run_on_archive(spark, run_terminal_counts, tables)


def busiest_terminal(spark: SparkSession, tables: str) -> DataFrame:
    """Report each hour's busiest terminal from the archived ride files, for bus dispatch."""
    return run_on_archive(spark, run_busiest_terminal, tables)


def terminal_hourly_taxis(spark: SparkSession, tables: str) -> DataFrame:
    """Report distinct taxis, distinct rides and passengers picked up per terminal and hour."""
    return count_terminal_taxis(read_events(spark, tables))
