"""Online learning of trip durations, with a prediction for each ride at pickup.

The model is refitted for every arrival hour on the rides completed before that hour. This prevents
future data from leaking into a prediction, regardless of micro-batch size.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    struct,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import HOUR_MS, hour_end_ms, to_interval_string, to_millis
from kerbline.learning.trip_duration import DurationModel, fit, trip_count
from kerbline.operators.rides import route_cells
from kerbline.operators.trips import MAX_TRIP_SECONDS, timed_trips
from kerbline.sinks.streams import StreamTarget
from kerbline.sources.ride_lines import COORDINATES
from kerbline.sources.tables import read_events
from kerbline.storage.scratch import cached
from kerbline.streaming.event_time import batch_timestamp
from kerbline.streaming.replay import replay_feed

PREDICTION_SCHEMA = "ride_id bigint, pickup_ms bigint, predicted_s double, learned_trips bigint, reason string"
# Minimum time an event stays in state. An id seen again after that may be treated as a new ride.
STATE_RETENTION = timedelta(days=3)

_MODEL_HISTORY_SCHEMA = pa.schema(
    {
        "hour_ms": pa.int64(),
        "weights": pa.list_(pa.float64()),
        "learned_trips": pa.int64(),
    }
)


@dataclass(frozen=True)
class _ModelState:
    """Training statistics accumulated from `trips` rides, through the hour ending at `hour_ms`."""

    hour_ms: int
    trips: int
    sums: list[list[float]]

    def plus(
        self, hour_ms: int, stats: np.ndarray, half_life: timedelta
    ) -> _ModelState:
        decay = 0.5 ** (max(hour_ms - self.hour_ms, 0) / to_millis(half_life))
        sums = decay * np.array(self.sums) + stats
        trips = self.trips + int(trip_count(stats))
        return _ModelState(max(hour_ms, self.hour_ms), trips, sums.tolist())


def start_learning_durations(
    feed: DataFrame,
    target: StreamTarget,
    half_life: timedelta = timedelta(days=7),
    memory: timedelta = STATE_RETENTION,
    city: City = NEW_YORK,
) -> StreamingQuery:
    """Start a query that appends one prediction per ride on its first pickup event, however late.

    If no prediction is possible, `reason` is `no_time` or `off_grid`. A completed ride's weight
    halves every `half_life`, so the model adapts to changing traffic. Model state is stored next to
    the checkpoint and committed after the predictions, so a restart never trains on or predicts a
    ride twice.
    """
    model = DurationModel(city)
    state = target.state_table(feed.sparkSession, "model")
    initial = vars(_ModelState(-(2**62), 0, model.no_lessons.tolist()))

    def build_model_history(rides: DataFrame) -> list[_ModelState]:
        """Return end-of-hour model states, from the last saved snapshots through this batch."""
        history = [
            _ModelState(**saved) for saved in state.progress.get("knowledge", [initial])
        ]
        hourly_stats = model.lessons_by_hour(
            _newly_completed_trips(rides), "last_heard"
        )
        for hour_ms in sorted(hourly_stats):
            history.append(history[-1].plus(hour_ms, hourly_stats[hour_ms], half_life))
        return list({snapshot.hour_ms: snapshot for snapshot in history}.values())

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Cache after a shuffle so a lost partition is recomputed without repeating state updates.
        with cached(batch.repartition("ride_id")) as rides:
            history = build_model_history(rides)
            target.append_batch(_predict_durations(rides, history, model), batch_id)
            # The last hour may extend into the next batch, which then needs the prior snapshot too.
            state.note(
                {
                    "batch_id": batch_id,
                    "knowledge": [vars(snapshot) for snapshot in history[-2:]],
                }
            )

    return target.each_batch(
        _track_ride_events(feed, memory, city), process_batch, state, "update"
    )


def _track_ride_events(feed: DataFrame, memory: timedelta, city: City) -> DataFrame:
    """Return the first `pickup` and `dropoff` of each ride in a batch, flagging the new ones.

    Spark only evicts state by window, so each event is stored in two overlapping arrival-time
    windows. It only counts as new in the window that started at least `memory` before it arrived.
    """
    is_start = col("is_start")
    message = col("message")
    cells = route_cells(city)
    payload = struct(
        batch_timestamp().alias("batch"), "arrival_time", "event_time", *cells
    )

    def is_new(name: str) -> Column:
        age_ms = unix_millis(f"{name}.arrival_time") - unix_millis("window.start")
        return col(f"{name}.batch").eqNullSafe(batch_timestamp()) & (
            age_ms >= to_millis(memory)
        )

    return (
        feed.withWatermark("arrival_time", to_interval_string(memory))
        .withColumns(cells)
        .withColumn("message", payload)
        .groupBy(
            "ride_id",
            window(
                "arrival_time",
                to_interval_string(2 * memory),
                to_interval_string(memory),
            ),
        )
        .agg(
            F.min(when(is_start, message)).alias("pickup"),
            F.min(when(~is_start & col("event_time").isNotNull(), message)).alias(
                "dropoff"
            ),
        )
        .withColumns({f"new_{name}": is_new(name) for name in ("pickup", "dropoff")})
        .where(col("new_pickup") | col("new_dropoff"))
        .withColumn(
            "last_heard", greatest("pickup.arrival_time", "dropoff.arrival_time")
        )
        .withColumn("start_time", col("pickup.event_time"))
        .select("*", "pickup.start_cell", "pickup.end_cell")
    )


def _rejection_reason() -> Column:
    """Return the reason a ride is invalid model input, or null if it is valid."""
    off_grid = col("start_cell").isNull() | col("end_cell").isNull()
    return when(col("start_time").isNull(), "no_time").when(off_grid, "off_grid")


def _newly_completed_trips(rides: DataFrame) -> DataFrame:
    elapsed_ms = unix_millis("dropoff.event_time") - unix_millis("start_time")
    return (
        rides.where(_rejection_reason().isNull())
        .withColumn("duration_s", floor(elapsed_ms / 1000))
        .where(col("duration_s").between(1, MAX_TRIP_SECONDS))
    )


def _predict_durations(
    rides: DataFrame, history: list[_ModelState], model: DurationModel
) -> DataFrame:
    """Score each new pickup with the latest model from before its arrival hour."""
    arrival_hour = hour_end_ms("pickup.arrival_time")
    pickups = rides.where("new_pickup")
    models = []
    for (hour_ms,) in pickups.select(arrival_hour).distinct().collect():
        earlier = [
            snapshot for snapshot in history if snapshot.hour_ms <= hour_ms - HOUR_MS
        ]
        snapshot = earlier[-1] if earlier else history[0]
        weights = fit(np.array(snapshot.sums))
        models.append(
            {"hour_ms": hour_ms, "weights": weights, "learned_trips": snapshot.trips}
        )
    # Small enough to broadcast: one short row per hour in the batch.
    models_df = broadcast(
        rides.sparkSession.createDataFrame(
            pa.Table.from_pylist(models, _MODEL_HISTORY_SCHEMA)
        )
    )
    return pickups.join(models_df, arrival_hour == col("hour_ms")).select(
        "ride_id",
        unix_millis("start_time").alias("pickup_ms"),
        when(_rejection_reason().isNull(), model.predict(col("weights"))).alias(
            "predicted_s"
        ),
        "learned_trips",
        _rejection_reason().alias("reason"),
    )


def stream_trip_duration_learning(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored feed and return its predictions, joined with `actual_s` where available."""
    replay = replay_feed(spark, tables, "ride_id", *COORDINATES)
    predictions = replay.batches(
        lambda target: start_learning_durations(replay.stream, target),
        PREDICTION_SCHEMA,
    )
    events = read_events(spark, tables)
    actual = timed_trips(events).select("ride_id", col("duration_s").alias("actual_s"))
    reason = when(col("learned_trips").isNull(), "no_pickup").otherwise(col("reason"))
    rides = events.select("ride_id").distinct().join(predictions, "ride_id", "left")
    return rides.withColumn("reason", reason).join(actual, "ride_id", "left")
