"""User-defined window logic on streams, with final results emitted as each window closes.

The operators expect `events` to have passed through `with_global_watermark` with the same `delay`,
followed by any filters and derived columns that the logic requires.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, timestamp_millis, unix_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kerbline.city import NEW_YORK, City
from kerbline.operators.batches import coalesce_batches, find_run_starts
from kerbline.operators.lateness import MAX_DELAY
from kerbline.operators.rides import locate_grid_events
from kerbline.operators.user_logic import PairwiseReducer, reduce_table, reduce_windows
from kerbline.operators.windows import HOURLY, WindowConfig
from kerbline.plans.cells import custom_reports
from kerbline.sinks.streams import StreamTarget
from kerbline.sources.ride_lines import COORDINATES
from kerbline.streaming.event_time import (
    assign_open_windows,
    event_time_column,
    with_global_watermark,
)
from kerbline.streaming.replay import replay_feed

PACE_SCHEMA = f"cell_id int, window_end_ms bigint, {custom_reports.PACE_SCHEMA}"
CITY_HOUR_SCHEMA = "window_end_ms bigint, cell_count bigint, ride_count bigint, top_cell int, top_count bigint"


def aggregate_closed_windows(
    events: DataFrame,
    columns: Sequence[str],
    windows: WindowConfig = HOURLY,
    delay: timedelta = MAX_DELAY,
) -> DataFrame:
    """Group events by window and `columns`, adding `window_end_ms` and the row count `copies`.

    All rows for a window are emitted in the micro-batch that closes it, so batch logic such as
    `operators.user_logic` sees complete windows. Only the aggregated rows are kept in state.
    """
    return (
        assign_open_windows(events, windows, delay)
        .groupBy("window", *columns)
        .agg(count("*").alias("copies"))
        .select(*columns, unix_millis("window.end").alias("window_end_ms"), "copies")
    )


def live_reduce_windows(
    events: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    reducer: PairwiseReducer,
    windows: WindowConfig = HOURLY,
    delay: timedelta = MAX_DELAY,
    num_shards: int = 8,
) -> DataFrame:
    """Reduce a stream like `reduce_windows`, keeping one row per key and open window in state.

    The reducer is vectorized across keys, so each window's keys are hashed into `num_shards`
    groups with one state store entry each. Increase it for windows with millions of keys.
    """
    group_keys, values = [*keys, "window_end_ms"], list(values)
    windowed_events = assign_open_windows(events, windows, delay).select(
        *keys, unix_millis("window.end").alias("window_end_ms"), *values
    )
    shard_key = ["window_end_ms", "shard"]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            reduced = reduce_table(table, [*shard_key, *keys], values, reducer)
            offsets, partials = find_run_starts(reduced, shard_key), reduced.select(
                [*group_keys, *values]
            )
            payloads = [
                _serialize_table(partials[start:end])
                for start, end in zip(offsets, [*offsets[1:], len(partials)])
            ]
            key_table = reduced.select(shard_key).take(offsets)
            yield from key_table.append_column("rows", pa.array(payloads)).to_batches()

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        payload, *other_payloads = [
            *(state.getOption or ()),
            *(x for batch in batches for x in batch["rows"]),
        ]
        if other_payloads:
            table = pa.concat_tables(
                map(_deserialize_table, [payload, *other_payloads])
            )
            payload = _serialize_table(reduce_table(table, group_keys, values, reducer))
        if key[0] <= state.getCurrentWatermarkMs():
            state.remove()
            yield pd.DataFrame({"rows": [payload]})
        else:
            state.update((payload,))
            state.setTimeoutTimestamp(int(key[0]) - 1)

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [
                _deserialize_table(payload) for payload in batch["rows"].to_pylist()
            ]
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return (
        windowed_events.withColumn("shard", pmod(F.hash(*group_keys), lit(num_shards)))
        .mapInArrow(pre_aggregate, "window_end_ms bigint, shard int, rows binary")
        .select(
            "*",
            event_time_column(timestamp_millis("window_end_ms"), "window_end", delay),
        )
        .groupBy(*shard_key)
        .applyInPandasWithState(
            update_state,
            "rows binary",
            "rows binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .mapInArrow(deserialize_batches, windowed_events.schema)
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def start_hourly_pace(
    feed: DataFrame,
    target: StreamTarget,
    delay: timedelta = MAX_DELAY,
    city: City = NEW_YORK,
) -> StreamingQuery:
    """Append the event count, busiest minute and longest inactivity gap per cell and hour."""
    events = locate_grid_events(with_global_watermark(feed, delay), city)
    events_with_ms = events.withColumn("event_ms", unix_millis("event_time"))
    counts = aggregate_closed_windows(
        events_with_ms, ["cell_id", "event_ms"], HOURLY, delay
    )
    return target.append_analysis(counts, custom_reports.pace_of_cells)


def live_farthest_rides(
    feed: DataFrame, delay: timedelta = MAX_DELAY, city: City = NEW_YORK
) -> DataFrame:
    """Emit the longest-distance ride per cell and event type as each hourly window closes."""
    rides = custom_reports.with_grid_distance(with_global_watermark(feed, delay), city)
    keys = custom_reports.FARTHEST_KEYS
    values = custom_reports.FARTHEST_VALUES
    return live_reduce_windows(
        rides, keys, values, custom_reports.farther, HOURLY, delay
    )


def start_hourly_city_report(
    feed: DataFrame,
    target: StreamTarget,
    reducer: PairwiseReducer = custom_reports.total_and_busiest,
    delay: timedelta = MAX_DELAY,
    city: City = NEW_YORK,
) -> StreamingQuery:
    """Count events per cell and hour, combine all cells with `reducer` and append the result."""
    counts = aggregate_closed_windows(
        locate_grid_events(with_global_watermark(feed, delay), city),
        ["cell_id"],
        HOURLY,
        delay,
    )
    initial_aggregates = {
        "cell_count": lit(1).cast("bigint"),
        "ride_count": col("copies"),
        "top_cell": col("cell_id"),
        "top_count": col("copies"),
    }
    return target.append_analysis(
        counts.withColumns(initial_aggregates),
        lambda batch_df: reduce_windows(
            batch_df, [], HOURLY, initial_aggregates, reducer
        ),
    )


def stream_window_apply(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return the busiest minute and longest gap per cell and hour."""
    replay = replay_feed(spark, tables, *COORDINATES)
    return replay.batches(
        lambda target: start_hourly_pace(replay.stream, target), PACE_SCHEMA
    )


def stream_window_reduce(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return the longest-distance ride per cell, event type and hour."""
    replay = replay_feed(spark, tables, "ride_id", *COORDINATES)
    return replay.appended(live_farthest_rides(replay.stream))


def stream_window_all_reduce(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return the city-wide total and busiest cell per hour."""
    replay = replay_feed(spark, tables, *COORDINATES)
    return replay.batches(
        lambda target: start_hourly_city_report(replay.stream, target), CITY_HOUR_SCHEMA
    )
