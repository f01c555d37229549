"""Streaming aggregations of the ride feed: popular places, pickup sessions and free taxis."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    session_window,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    unix_millis,
    xxhash64,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import to_interval_string
from kerbline.operators.lateness import MAX_DELAY, arrived_before
from kerbline.operators.rides import (
    locate_grid_events,
    locate_city_events,
    locate_events,
)
from kerbline.operators.windows import SLIDING_QUARTER_HOUR, WindowConfig
from kerbline.plans.popularity.places import POPULARITY_THRESHOLD, filter_popular_cells
from kerbline.sources.ride_lines import COORDINATES
from kerbline.streaming.event_time import (
    assign_open_windows,
    event_time_column,
    with_global_watermark,
)
from kerbline.streaming.replay import replay_feed


def live_popular_places(
    feed: DataFrame,
    threshold: int = POPULARITY_THRESHOLD,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    delay: timedelta = MAX_DELAY,
    city: City = NEW_YORK,
) -> DataFrame:
    """Emit the cells with at least `threshold` pickups, or drop-offs, when each window closes.

    State holds one counter per cell, event type and open window.
    """
    events = assign_open_windows(
        locate_city_events(with_global_watermark(feed, delay), city), windows, delay
    )
    counts = (
        events.groupBy("window", "cell_id", "is_start")
        .agg(count("*").alias("ride_count"))
        .withColumn("window_end_ms", unix_millis("window.end"))
    )
    return filter_popular_cells(counts, threshold, city)


def live_pickup_sessions(
    feed: DataFrame,
    gap: timedelta = timedelta(minutes=5),
    delay: timedelta = MAX_DELAY,
    city: City = NEW_YORK,
) -> DataFrame:
    """Sessionize each cell's pickups with a maximum `gap`, emitting each session when it closes.

    Pickups that arrive `delay` or more after their event time are dropped.
    """
    pickups = locate_grid_events(with_global_watermark(feed, delay), city).where(
        col("is_start") & arrived_before(col("event_time"), delay)
    )
    event_ms = unix_millis("event_time")
    return (
        pickups.groupBy(
            "cell_id", session_window("event_time", to_interval_string(gap))
        )
        .agg(
            F.min(event_ms).alias("first_ms"),
            F.max(event_ms).alias("last_ms"),
            count("*").alias("pickup_count"),
        )
        .drop("session_window")
    )


def live_free_taxis(
    feed: DataFrame,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    delay: timedelta = MAX_DELAY,
    city: City = NEW_YORK,
    shards: int = 32,
) -> DataFrame:
    """Count taxis per cell whose last event in a window was a drop-off there, on window close.

    Ties on event time are broken in favour of pickups, then the highest cell id.

    A taxi has few events per window, so one state entry per taxi is not worth the overhead. Each
    window's events, and then its cells, are grouped into `shards` entries instead. Increase it for
    windows with millions of events; it must not change between runs that share a checkpoint.
    """
    events = locate_events(with_global_watermark(feed, delay), city).where(
        col("taxi_id").isNotNull()
    )
    event_cols = ["taxi_id", "event_us", "is_start", "cell_id"]
    windowed = (
        assign_open_windows(events, windows, delay)
        .withColumn("event_us", unix_micros("event_time"))
        .select(event_time_column(col("window.end"), "window_end", delay), *event_cols)
    )
    # Spark sorts all of a task's rows to collect them, and partial lists don't reduce the data.
    # Repartition by the state key first so the tasks that read the feed don't buffer any rows.
    partitioned = windowed.repartition("window_end", _shard_of("taxi_id", shards))
    taxi_shards = _collect_sorted_shards(
        partitioned, "taxi_id", struct(*event_cols), shards
    )

    def is_final_dropoff(event: Column, index: Column) -> Column:
        is_last = ~event["taxi_id"].eqNullSafe(get("items", index + 1)["taxi_id"])
        return ~event["is_start"] & event["cell_id"].isNotNull() & is_last

    cell_ids = F.filter("items", is_final_dropoff)["cell_id"]
    free_taxis = taxi_shards.select("window_end", explode(cell_ids).alias("cell_id"))
    cell_shards = _collect_sorted_shards(free_taxis, "cell_id", col("cell_id"), shards)
    # Run-length encode the sorted cell ids: each run's length is that cell's free taxi count.
    run_boundaries = F.filter(
        sequence(lit(0), size("items")),
        lambda index: ~get("items", index).eqNullSafe(get("items", index - 1)),
    )
    counts = transform(
        F.slice("edges", 2, size("edges")),
        lambda run_end, index: struct(
            get("items", run_end - 1).alias("cell_id"),
            (run_end - get("edges", index)).cast("bigint").alias("taxi_count"),
        ),
    )
    return (
        cell_shards.withColumn("edges", run_boundaries)
        .select(unix_millis("window_end").alias("window_end_ms"), inline(counts))
        .select("cell_id", "window_end_ms", "taxi_count")
    )


def _collect_sorted_shards(
    df: DataFrame, key: str, item: Column, shards: int
) -> DataFrame:
    """Collect a sorted `items` array per `window_end` and `key` shard, emitted on window close."""
    shard = _shard_of(key, shards).alias("shard")
    return df.groupBy("window_end", shard).agg(
        sort_array(collect_list(item)).alias("items")
    )


def _shard_of(key: str, shards: int) -> Column:
    return pmod(xxhash64(key), lit(shards))


def stream_free_taxis(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return the free taxi counts per cell and window."""
    replay = replay_feed(spark, tables, "taxi_id", *COORDINATES)
    return replay.appended(live_free_taxis(replay.stream))


def stream_popular_places(spark: SparkSession, tables: str) -> DataFrame:
    """What the live popular-places job reports over the stored feed."""
    replay = replay_feed(spark, tables, *COORDINATES)
    return replay.appended(live_popular_places(replay.stream))


def stream_cell_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return the pickup sessions per cell."""
    replay = replay_feed(spark, tables, *COORDINATES)
    return replay.appended(live_pickup_sessions(replay.stream))
