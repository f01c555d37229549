"""Stateful matching of pickups to drop-offs on the live feed.

Events are grouped by time slot and ride id shard, so a heavily reused id is spread across many
tasks and only matched against events close in time. Each group's buffered events share one Spark
state entry, because an entry per event costs far more than the matching itself. Increase `shards`
for slots with tens of millions of events; it must not change between runs that share a
checkpoint.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kerbline.functions.clock import floor_to_multiple, to_millis
from kerbline.operators.batches import TABLE_ROWS
from kerbline.operators.lateness import (
    FILE_MAX_OUT_OF_ORDERNESS,
    MAX_DELAY,
    DEDUPLICATION_WINDOW,
    arrived_before,
)
from kerbline.operators.rides import filter_valid_events
from kerbline.streaming.event_time import event_time_column, with_global_watermark
from kerbline.streaming.replay import replay_feed

MAX_RIDE_DURATION = timedelta(hours=2)
RIDE_SHARDS = 32

# A drop-off matches its ride's pickups from `earliest_ms` to its own `event_ms`, inclusive.
_EVENT_COLUMNS = ["ride_id", "is_start", "event_ms", "earliest_ms"]
# Shard for pickups with a null ride id. No drop-off is routed to it.
_SENTINEL_RIDE_ID = -1

# Maps a group's pickups and drop-offs to rows of `ride_id`, `start_ms` and `end_ms`.
_ReportFunction = Callable[[pd.DataFrame, pd.DataFrame], Iterator[pd.DataFrame]]


def live_trips(
    feed: DataFrame,
    longest: timedelta = MAX_RIDE_DURATION,
    period: timedelta = DEDUPLICATION_WINDOW,
    disorder: timedelta = FILE_MAX_OUT_OF_ORDERNESS,
    shards: int = RIDE_SHARDS,
) -> DataFrame:
    """Join each pickup to its ride's drop-offs up to `longest` later, regardless of arrival order.

    Each trip is emitted once, in the batch where its second event arrives. Events delayed by
    `period` or more are dropped. Input files may be up to `disorder` out of order.
    """
    delay = period + disorder
    events = filter_valid_events(with_global_watermark(feed, delay)).where(
        arrived_before(col("event_time"), period)
    )
    trips = _match_ride_events(
        events, unix_millis("event_time"), longest, delay, shards, _new_trips
    )
    return trips.withColumn("duration_ms", col("end_ms") - col("start_ms"))


def live_overdue_rides(
    feed: DataFrame,
    longest: timedelta = MAX_RIDE_DURATION,
    delay: timedelta = MAX_DELAY,
    shards: int = RIDE_SHARDS,
) -> DataFrame:
    """Emit an alert for each pickup with no drop-off by its deadline, `longest` after the pickup.

    A pickup is evaluated when the feed's clock is `delay` past the deadline, using only the rows
    that arrived before then.
    """
    event_ms = unix_millis("event_time")
    first_open_deadline_ms = unix_millis("arrival_time") - to_millis(delay) + 1
    events = filter_valid_events(with_global_watermark(feed, delay)).where(
        event_ms + to_millis(longest) >= first_open_deadline_ms
    )
    min_deadline_ms = greatest(event_ms, first_open_deadline_ms)
    return _match_ride_events(
        events, min_deadline_ms, longest, delay, shards, _unmatched_pickups
    ).select(
        "ride_id",
        "start_ms",
        (col("start_ms") + to_millis(longest)).alias("deadline_ms"),
    )


def _match_ride_events(
    events: DataFrame,
    min_deadline_ms: Column,
    longest: timedelta,
    delay: timedelta,
    shards: int,
    report_fn: _ReportFunction,
) -> DataFrame:
    """Apply `report_fn` to each group's deduplicated pickups and drop-offs, per micro-batch.

    `min_deadline_ms` is the earliest deadline a drop-off meets. An event `is_new` in the batch where
    it first appears. It `is_due`, and is evicted, once the watermark is `longest` past it.
    """
    max_duration_ms = to_millis(longest)

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        buffered = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
            -1, len(_EVENT_COLUMNS)
        )
        incoming = (
            []
            if state.hasTimedOut
            else [chunk[_EVENT_COLUMNS].to_numpy("<i8") for chunk in chunks]
        )
        rows = pd.DataFrame(
            np.concatenate([buffered, *incoming]), columns=_EVENT_COLUMNS
        ).drop_duplicates()
        due_ms = rows["event_ms"].to_numpy() + max_duration_ms
        is_due = due_ms <= state.getCurrentWatermarkMs()
        if is_due.all():
            state.remove()
        else:
            state.update((rows.to_numpy("<i8")[~is_due].tobytes(),))
            state.setTimeoutTimestamp(max(int(due_ms[~is_due].min()) - 1, 1))
        rows = rows.assign(is_new=rows.index >= len(buffered), is_due=is_due)
        is_pickup = rows["is_start"].to_numpy(bool)
        for result in report_fn(rows[is_pickup], rows[~is_pickup]):
            yield result.assign(shard=key[1])

    schema = "ride_id bigint, start_ms bigint, end_ms bigint, shard bigint"
    ride_id = when(col("shard") != _SENTINEL_RIDE_ID, col("ride_id"))
    return (
        _assign_state_groups(events, min_deadline_ms, max_duration_ms, delay, shards)
        .groupBy("slot", "shard")
        .applyInPandasWithState(
            update_state,
            schema,
            "events binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(ride_id.alias("ride_id"), "start_ms", "end_ms")
    )


def _assign_state_groups(
    events: DataFrame,
    min_deadline_ms: Column,
    max_duration_ms: int,
    delay: timedelta,
    shards: int,
) -> DataFrame:
    """Assign each pickup to one `slot` and `shard`, and each drop-off to all it could match in.

    Spark drops rows whose `late_at_us` is at or before the watermark, and counts them as late.
    """
    event_ms = unix_millis("event_time")
    is_start = col("is_start")
    has_id = col("ride_id").isNotNull()
    earliest_ms = when(is_start, event_ms).otherwise(min_deadline_ms - max_duration_ms)
    late_at_us = when(is_start, (event_ms + max_duration_ms) * 1000).otherwise(
        min_deadline_ms * 1000 - 1
    )
    first, last = (
        floor_to_multiple(time_ms, 4 * max_duration_ms)
        for time_ms in (earliest_ms, event_ms)
    )
    slots = when(first == last, array(last)).otherwise(array(first, last))
    shard = when(has_id, pmod(xxhash64("ride_id"), lit(shards))).otherwise(
        _SENTINEL_RIDE_ID
    )
    return events.where(is_start | has_id).select(
        explode(slots).alias("slot"),
        shard.alias("shard"),
        # Fill nulls, which would make pandas cast the ids to float.
        coalesce("ride_id", lit(0)).alias("ride_id"),
        is_start,
        event_ms.alias("event_ms"),
        earliest_ms.alias("earliest_ms"),
        event_time_column(late_at_us, "late_at_us", delay),
    )


def _new_trips(pickups: pd.DataFrame, dropoffs: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Yield the matched pairs in which at least one event is new."""
    yield from _pair_events(pickups, dropoffs[dropoffs["is_new"]])
    yield from _pair_events(pickups[pickups["is_new"]], dropoffs[~dropoffs["is_new"]])


def _pair_events(
    pickups: pd.DataFrame, dropoffs: pd.DataFrame
) -> Iterator[pd.DataFrame]:
    """Join drop-offs to all matching pickups, in chunks because reused ids have a high fan-out."""
    if pickups.empty or dropoffs.empty:
        return
    sorted_pickups, starts, stops = _find_pickup_ranges(pickups, dropoffs)
    end_offsets = np.cumsum(stops - starts)
    for chunk_start in range(0, end_offsets[-1], TABLE_ROWS):
        pair_idx = np.arange(
            chunk_start, min(chunk_start + TABLE_ROWS, end_offsets[-1])
        )
        dropoff_idx = np.searchsorted(end_offsets, pair_idx, side="right")
        pickup_idx = stops[dropoff_idx] - (end_offsets[dropoff_idx] - pair_idx)
        yield _trip_rows(
            sorted_pickups.take(pickup_idx),
            dropoffs["event_ms"].to_numpy()[dropoff_idx],
        )


def _unmatched_pickups(
    pickups: pd.DataFrame, dropoffs: pd.DataFrame
) -> Iterator[pd.DataFrame]:
    """Yield the due pickups outside every drop-off's range, without materializing any pairs."""
    due = pickups[pickups["is_due"]]
    if due.empty:
        return
    sorted_pickups, starts, stops = _find_pickup_ranges(due, dropoffs)
    opened, closed = (
        np.bincount(bound, minlength=len(due) + 1) for bound in (starts, stops)
    )
    yield _trip_rows(sorted_pickups[np.cumsum(opened - closed)[:-1] == 0], None)


def _find_pickup_ranges(
    pickups: pd.DataFrame, dropoffs: pd.DataFrame
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return pickups sorted by ride and time, and each drop-off's matching [start, stop) indices.

    Ride and time are encoded as a single composite sort key, so one binary search covers all rides.
    """
    ride_codes, _ = pd.factorize(
        np.concatenate([pickups["ride_id"], dropoffs["ride_id"]])
    )
    start_ms = pickups["event_ms"].to_numpy()
    origin = start_ms.min()
    span = np.ptp(start_ms) + 1
    sort_keys = ride_codes[: len(pickups)] * span + (start_ms - origin)
    order = np.argsort(sort_keys)
    starts, stops = (
        np.searchsorted(
            sort_keys[order],
            ride_codes[len(pickups) :] * span + (bound - origin).clip(0, span),
        )
        for bound in (
            dropoffs["earliest_ms"].to_numpy(),
            dropoffs["event_ms"].to_numpy() + 1,
        )
    )
    return pickups.take(order), starts, stops


def _trip_rows(pickups: pd.DataFrame, end_ms: np.ndarray | None) -> pd.DataFrame:
    ride_id = pickups["ride_id"].to_numpy()
    start_ms = pickups["event_ms"].to_numpy()
    return pd.DataFrame({"ride_id": ride_id, "start_ms": start_ms, "end_ms": end_ms})


def stream_ride_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return the completed trips."""
    replay = replay_feed(spark, tables, "ride_id")
    return replay.appended(live_trips(replay.stream))


def stream_overdue_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return alerts for rides with no drop-off within two hours."""
    replay = replay_feed(spark, tables, "ride_id")
    return replay.appended(live_overdue_rides(replay.stream))
