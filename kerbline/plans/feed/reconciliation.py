"""Reconcile depot files with the live feed before their records override the feed's."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    nanvl,
    struct,
    unix_seconds,
    when,
)

from kerbline.operators.joins import join_skewed
from kerbline.operators.rides import filter_valid_events
from kerbline.plans.feed.latest_events import EVENT_KEY
from kerbline.sources.ride_lines import COORDINATES, select_valid_events, parse_lines
from kerbline.sources.tables import read_events, read_text_table


def reconcile(
    lines: DataFrame, events: DataFrame, tolerance_degrees: float = 1e-4
) -> DataFrame:
    """Compare valid lines with each event's latest feed record; count them per file and verdict.

    A line is `new` if the event is not in the feed, `retimed` if the timestamps differ at second
    precision (the precision of the files), `moved` if a coordinate differs by more than the
    tolerance or is missing on only one side, and `confirmed` otherwise.
    """
    latest = F.max(struct("arrival_time", "event_time", *COORDINATES))
    feed = filter_valid_events(events).groupBy(*EVENT_KEY).agg(latest.alias("feed"))
    mismatches = []
    for name in COORDINATES:
        file_value = col(name).cast("double")
        feed_value = nanvl(f"feed.{name}", lit(None))
        exceeds_tolerance = F.abs(file_value - feed_value) > tolerance_degrees
        mismatches.append(
            coalesce(exceeds_tolerance, file_value.isNull() != feed_value.isNull())
        )
    verdict = (
        when(col("feed").isNull(), "new")
        .when(unix_seconds("event_time") != unix_seconds("feed.event_time"), "retimed")
        .when(greatest(*mismatches), "moved")
        .otherwise("confirmed")
    )
    return (
        join_skewed(select_valid_events(parse_lines(lines)), feed, EVENT_KEY, "left")
        .groupBy("file_name", verdict.alias("verdict"))
        .agg(count("*").alias("line_count"))
    )


def file_feed_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Count the events in each ride file that are new to the feed, match it or correct it."""
    return reconcile(
        read_text_table(spark, tables, "ride_lines"), read_events(spark, tables)
    )
