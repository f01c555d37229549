"""Streaming data cleansing: late event detection, deduplication and city boundary filtering."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import floor_to_multiple, hour_end_ms, to_millis
from kerbline.operators.lateness import (
    FILE_MAX_OUT_OF_ORDERNESS,
    MAX_DELAY,
    DEDUPLICATION_WINDOW,
    arrived_before,
)
from kerbline.operators.rides import is_within_city, filter_valid_events
from kerbline.operators.windows import SLIDING_QUARTER_HOUR, WindowConfig
from kerbline.plans.feed.ingest import read_ingested_events, start_ingestion
from kerbline.sinks.streams import StreamTarget
from kerbline.sources.ride_files import unpack_archive, read_ride_file_stream
from kerbline.sources.ride_lines import COORDINATES, parse_lines
from kerbline.storage.scratch import create_scratch_folder
from kerbline.streaming.event_time import (
    batch_timestamp,
    event_time_column,
    with_global_watermark,
)
from kerbline.streaming.replay import replay_feed

UNIQUE_EVENT_SCHEMA = (
    "ride_id bigint, is_start boolean, event_ms bigint, "
    "start_lon float, start_lat float, end_lon float, end_lat float, arrival_ms bigint"
)


def late_events(
    feed: DataFrame,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    delay: timedelta = MAX_DELAY,
) -> DataFrame:
    """Return the late events that windowed jobs exclude, so that none are dropped silently.

    `missed_sliding` counts the event's sliding windows that had closed when it arrived, and
    `missed_hourly` flags whether its hourly window had closed. The check is stateless: it uses only
    each row's event time and arrival time.
    """
    event_ms = unix_millis("event_time")
    arrival_ms = unix_millis("arrival_time")
    cutoff_ms = arrival_ms - to_millis(delay)
    # Missed windows have start times in the interval (event_ms - size_ms, max_start_ms].
    max_start_ms = least(event_ms, cutoff_ms - windows.size_ms)
    preceding_start_ms = floor_to_multiple(event_ms - windows.size_ms, windows.slide_ms)
    missed_span_ms = (
        floor_to_multiple(max_start_ms, windows.slide_ms) - preceding_start_ms
    )
    return (
        filter_valid_events(feed)
        .select(
            "ride_id",
            "is_start",
            event_ms.alias("event_ms"),
            arrival_ms.alias("arrival_ms"),
            greatest(lit(0), missed_span_ms / windows.slide_ms)
            .cast("int")
            .alias("missed_sliding"),
            (hour_end_ms("event_time") <= cutoff_ms).alias("missed_hourly"),
        )
        .where((col("missed_sliding") > 0) | col("missed_hourly"))
    )


def start_deduplicating(
    feed: DataFrame,
    target: StreamTarget,
    period: timedelta = DEDUPLICATION_WINDOW,
    disorder: timedelta = FILE_MAX_OUT_OF_ORDERNESS,
) -> StreamingQuery:
    """Deduplicate events by ride ID, event type and event time (ms), emitting each immediately.

    Keeps the first message to arrive and breaks ties by the lowest coordinates, whereas
    `dropDuplicates` would keep an arbitrary one. Messages delayed by `period` or more are dropped.
    Input files may arrive out of order by up to `disorder`.
    """
    watermark_delay = period + disorder
    event_time = event_time_column(
        timestamp_millis(unix_millis("event_time")), "moment", watermark_delay
    )
    message = struct(batch_timestamp().alias("batch"), "arrival_time", *COORDINATES)
    deduplicated_events = (
        filter_valid_events(with_global_watermark(feed, watermark_delay))
        .where(arrived_before(col("event_time"), period))
        .select("ride_id", "is_start", event_time, message.alias("message"))
        .groupBy("ride_id", "is_start", "moment")
        .agg(F.min("message").alias("message"))
        .where(col("message.batch") == batch_timestamp())
        .select(
            "ride_id",
            "is_start",
            unix_millis("moment").alias("event_ms"),
            *[f"message.{name}" for name in COORDINATES],
            unix_millis("message.arrival_time").alias("arrival_ms"),
        )
    )
    return target.append_analysis(
        deduplicated_events, lambda batch_df: batch_df, mode="update"
    )


def start_cleansing(
    lines: DataFrame, target: StreamTarget, city: City = NEW_YORK
) -> StreamingQuery:
    """Append events for rides within the city and quarantine invalid lines.

    The output uses the same layout as the ride file loader and is read in the same way.
    """
    parsed = parse_lines(lines)
    return start_ingestion(
        parsed.where(col("reason").isNotNull() | is_within_city(city)), target
    )


def stream_late_events(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return events that arrived after one of their windows closed."""
    replay = replay_feed(spark, tables, "ride_id")
    return replay.appended(late_events(replay.stream))


def stream_ride_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return the deduplicated events."""
    replay = replay_feed(spark, tables, "ride_id", *COORDINATES)
    return replay.batches(
        lambda target: start_deduplicating(replay.stream, target), UNIQUE_EVENT_SCHEMA
    )


def stream_ride_cleansing(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the archived ride files and return the valid events within the city."""
    folder = create_scratch_folder(spark, "cleansing")
    input_path = folder / "files"
    output_path = str(folder / "output")
    lines = read_ride_file_stream(spark, unpack_archive(spark, tables, input_path))
    start_cleansing(
        lines, StreamTarget(output_path, str(folder / "checkpoint"))
    ).awaitTermination()
    input_path.discard()
    event_ms = unix_millis("event_time").alias("event_ms")
    return read_ingested_events(spark, output_path).select(
        "ride_id", "is_start", event_ms, *COORDINATES
    )
