"""Streaming aggregations of the ride feed for airport terminals and gates at other sites."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_millis,
)

from kerbline.city import NEW_YORK, City
from kerbline.operators.joins import join_lookup
from kerbline.operators.lateness import MAX_DELAY
from kerbline.operators.places import deduplicate_places
from kerbline.operators.ranking import top_by_ride_count
from kerbline.operators.rides import locate_terminal_events, locate_grid_events
from kerbline.operators.windows import HOURLY
from kerbline.plans.airport.hourly import format_terminal_counts
from kerbline.sources.ride_lines import COORDINATES
from kerbline.sources.tables import read_table
from kerbline.streaming.event_time import assign_open_windows, with_global_watermark
from kerbline.streaming.replay import replay_feed

# How long after an hourly window ends late events can still update the live leaderboard.
TERMINAL_BOARD_ALLOWED_LATENESS = timedelta(hours=3)
BOARD_KEY = ("window_end_ms",)


def live_terminal_counts(
    feed: DataFrame, delay: timedelta = MAX_DELAY, city: City = NEW_YORK
) -> DataFrame:
    """Emit the event count per terminal as each hourly window closes."""
    counts = _count_hourly_rides(
        locate_terminal_events(with_global_watermark(feed, delay), city),
        delay,
        "terminal",
    )
    return _format_window_counts(counts, city)


def live_busiest_terminal(
    feed: DataFrame, delay: timedelta = MAX_DELAY, city: City = NEW_YORK
) -> DataFrame:
    """Emit the terminal with the most events as each hourly window closes."""
    counts = _count_hourly_rides(
        locate_terminal_events(with_global_watermark(feed, delay), city),
        delay,
        "terminal",
    )
    return _format_window_counts(
        top_by_ride_count(counts, ["window"], "terminal"), city
    )


def live_busiest_places(
    feed: DataFrame,
    places: DataFrame,
    delay: timedelta = MAX_DELAY,
    city: City = NEW_YORK,
) -> DataFrame:
    """Emit the place with the most events per site in `places` as each hourly window closes."""
    grid_events = locate_grid_events(with_global_watermark(feed, delay), city)
    events = join_lookup(
        grid_events, deduplicate_places(places, city), ["cell_id"], "inner"
    )
    counts = _count_hourly_rides(events, delay, "site", "place")
    return top_by_ride_count(counts, ["site", "window"], "place").select(
        "site", unix_millis("window.end").alias("window_end_ms"), "place", "ride_count"
    )


def live_terminal_board(
    feed: DataFrame,
    delay: timedelta = TERMINAL_BOARD_ALLOWED_LATENESS,
    city: City = NEW_YORK,
) -> DataFrame:
    """Emit each hour's busiest terminal so far, to be upserted by `BOARD_KEY` on every change.

    Aggregations can't be chained in update mode, so each hour's counters share one state row.
    """
    events = assign_open_windows(
        locate_terminal_events(with_global_watermark(feed, delay), city), HOURLY, delay
    )
    terminal_counts = [
        struct(
            count_if(col("terminal") == name).alias("ride_count"),
            lit(name).alias("terminal"),
        )
        for name in city.terminals
    ]
    top_terminals = events.groupBy("window").agg(
        array_max(array(*terminal_counts)).alias("leader")
    )
    return _format_window_counts(top_terminals.select("window", "leader.*"), city)


def _count_hourly_rides(events: DataFrame, delay: timedelta, *keys: str) -> DataFrame:
    windowed_events = assign_open_windows(events, HOURLY, delay)
    return windowed_events.groupBy("window", *keys).agg(count("*").alias("ride_count"))


def _format_window_counts(counts: DataFrame, city: City) -> DataFrame:
    return format_terminal_counts(
        counts.withColumn("window_end_ms", unix_millis("window.end")), city
    )


def stream_terminal_hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return the hourly event counts per terminal."""
    replay = replay_feed(spark, tables, *COORDINATES)
    return replay.appended(live_terminal_counts(replay.stream))


def stream_busiest_terminal(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return the busiest terminal per hour."""
    replay = replay_feed(spark, tables, *COORDINATES)
    return replay.appended(live_busiest_terminal(replay.stream))


def stream_busiest_terminal_revised(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return the final state of the terminal leaderboard."""
    replay = replay_feed(spark, tables, *COORDINATES)
    return replay.table(
        lambda target: target.upsert(live_terminal_board(replay.stream), BOARD_KEY)
    )


def stream_busiest_place_per_site(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return the busiest place per site and hour."""
    replay = replay_feed(spark, tables, *COORDINATES)
    places = read_table(spark, tables, "place_cells")
    return replay.appended(live_busiest_places(replay.stream, places))
