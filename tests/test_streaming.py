"""Tests for when streaming jobs emit results and how they recover from failures and restarts."""

import dataclasses
import functools
import itertools
import os
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, sort_array

from kerbline.cluster import get_core_count
from kerbline.operators.lateness import MAX_DELAY
from kerbline.operators.user_logic import reduce_windows
from kerbline.operators.windows import HOURLY, SLIDING_QUARTER_HOUR
from kerbline.plans.feed.ingest import read_ingested_events, read_quarantined_lines
from kerbline.sinks.streams import (
    DEFAULT_SETTINGS,
    STATE_STORE_PROVIDER_KEY,
    StreamTarget,
    await_stream,
)
from kerbline.sources.feeds import read_table_stream, read_text_stream
from kerbline.sources.ride_files import read_ride_file_stream
from kerbline.storage.paths import SharedPath
from kerbline.storage.table import Table
from kerbline.streaming import (
    airport,
    cleansing,
    closed_windows,
    popularity,
    trips,
    words,
)
from kerbline.streaming.duration_learning import start_learning_durations
from kerbline.streaming.event_time import with_global_watermark
from kerbline.streaming.replay import replay_events
from tests.support import (
    MIDTOWN,
    OUT_OF_TOWN,
    TERMINAL_CELLS,
    add_file,
    timestamp_at,
    make_evening_events,
    make_event,
    make_df,
    epoch_ms_at,
    make_ride_events,
    ride_line,
    collect_sorted_rows,
    write_lines,
)


class StreamingJobHarness:
    """Run a streaming job, restarting it from its checkpoint for each input file."""

    def __init__(self, spark, folder, start, table="ride_events"):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.table = table
        settings = {"spark.sql.shuffle.partitions": "2"}
        self.target = StreamTarget(
            f"{folder}/out", f"{folder}/checkpoint", settings=settings
        )

    def feed(self, *rows):
        add_file(self.folder / "in", list(rows), self.table)
        self.run()

    def run(self):
        stream_df = read_table_stream(self.spark, str(self.folder / "in"), self.table)
        await_stream(self.start(stream_df, self.target))

    def state(self, **options):
        return (
            self.spark.read.format("statestore")
            .options(**options)
            .load(self.target.checkpoint)
        )

    def repeat_last_batch(self):
        """Rerun the last batch, simulating a crash between the output write and the checkpoint commit."""
        commits_dir = self.folder / "checkpoint/commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)
        self.run()

    def appended(self, *columns):
        return collect_sorted_rows(
            self.spark.read.parquet(self.target.output), *columns
        )

    def stored(self, *columns):
        return collect_sorted_rows(
            Table(self.spark, self.target.output).read(), *columns
        )


@pytest.fixture
def job(spark, tmp_path):
    return functools.partial(StreamingJobHarness, spark, tmp_path)


def make_append_starter(transform):
    return lambda stream_df, target: target.append(transform(stream_df))


def make_heartbeat_event(event_time):
    """Build an event that advances the watermark without contributing to any result."""
    return make_event(event_time, OUT_OF_TOWN, is_start=None, ride_id=-1)


def count_state_writes(harness, rows):
    """Run the job on `rows` and return the number of state store rows updated."""
    add_file(harness.folder / "in", rows)
    query = harness.start(
        read_table_stream(harness.spark, str(harness.folder / "in"), harness.table),
        harness.target,
    )
    query.awaitTermination()
    return sum(
        op.numRowsUpdated
        for progress in query.recentProgress
        for op in progress.stateOperators
    )


def line(text, minutes=0):
    return {"value": text, "arrival_time": timestamp_at(minutes)}


def test_hourly_window_closes_one_minute_after_end_without_airport_events(job):
    harness = job(make_append_starter(airport.live_busiest_terminal))
    harness.feed(
        make_event(timestamp_at(10), TERMINAL_CELLS[3]),
        make_heartbeat_event(timestamp_at(60, 59.999)),
    )
    assert harness.appended() == []
    harness.feed(
        make_event(
            timestamp_at(20), TERMINAL_CELLS[3], arrival=timestamp_at(60, 59.999)
        ),
        *[make_event(timestamp_at(30), TERMINAL_CELLS[4], arrival=timestamp_at(61))]
        * 3,
        make_heartbeat_event(timestamp_at(61)),
    )
    harness.repeat_last_batch()
    assert harness.appended() == [("TERMINAL_3", 2, 20, epoch_ms_at(60))]


def test_late_event_counts_in_sliding_windows_still_open(job):
    harness = job(
        make_append_starter(
            functools.partial(popularity.live_popular_places, threshold=1)
        )
    )
    harness.feed(make_event(timestamp_at(1)), make_heartbeat_event(timestamp_at(7)))
    harness.feed(
        make_event(timestamp_at(2), arrival=timestamp_at(7)),
        make_heartbeat_event(timestamp_at(99)),
    )
    assert harness.appended("window_end_ms", "ride_count") == [
        (epoch_ms_at(5), 1),
        (epoch_ms_at(10), 2),
        (epoch_ms_at(15), 2),
    ]


def test_custom_aggregation_receives_each_complete_sliding_window_once(job):
    def collect_ride_ids(events_df):
        ride_ids = sort_array(collect_list("ride_id")).alias("ids")
        return events_df.groupBy("window_end_ms").agg(ride_ids)

    def start(feed, target):
        watermarked_df = with_global_watermark(feed, MAX_DELAY)
        closed_windows_df = closed_windows.aggregate_closed_windows(
            watermarked_df, ["ride_id"], SLIDING_QUARTER_HOUR
        )
        return target.append_analysis(closed_windows_df, collect_ride_ids)

    harness = job(start)
    harness.feed(make_event(timestamp_at(1), ride_id=1))
    harness.feed(
        make_event(timestamp_at(2), ride_id=2, arrival=timestamp_at(5, 59)),
        make_event(None, arrival=timestamp_at(5, 59)),
    )
    harness.feed(make_event(timestamp_at(6), ride_id=3))
    harness.repeat_last_batch()
    harness.feed(
        make_event(timestamp_at(3), ride_id=4, arrival=timestamp_at(6)),
        make_event(timestamp_at(16), ride_id=5),
    )
    expected = [
        (epoch_ms_at(5), [1, 2]),
        (epoch_ms_at(10), [1, 2, 3, 4]),
        (epoch_ms_at(15), [1, 2, 3, 4]),
    ]
    assert harness.appended("window_end_ms", "ids") == expected


def test_streaming_reducer_stores_one_row_per_key_and_window_and_preserves_id_precision(
    job,
):
    def max_by_taxi_id(left, right):
        return left.where(
            left["taxi_id"].fillna(0) > right["taxi_id"].fillna(0), right, axis=0
        )

    def reduce_stream(feed):
        watermarked_df = with_global_watermark(feed, MAX_DELAY).dropna(
            subset="is_start"
        )
        return closed_windows.live_reduce_windows(
            watermarked_df, ["ride_id"], ["taxi_id"], max_by_taxi_id
        )

    harness = job(make_append_starter(reduce_stream))
    for minute in range(3):
        taxi_ids = [None, *range(2**60, 2**60 + 50 - minute)]
        harness.feed(
            *[
                make_event(timestamp_at(minute), ride_id=n, taxi_id=taxi_id)
                for n in (1, 2)
                for taxi_id in taxi_ids
            ]
        )
    state_rows = collect_sorted_rows(harness.state(), "value.groupState.rows")
    assert (
        sum(
            len(closed_windows._deserialize_table(payload)) for (payload,) in state_rows
        )
        == 2
    )
    harness.feed(make_heartbeat_event(timestamp_at(61)))
    harness.repeat_last_batch()
    assert harness.appended() == [(n, epoch_ms_at(60), 2**60 + 49) for n in (1, 2)]
    assert harness.state().isEmpty()


def test_global_reducer_finds_busiest_terminal_per_hour(job):
    def max_by_ride_count(left, right):
        return left.where(left["ride_count"] > right["ride_count"], right, axis=0)

    def find_busiest_terminals(counts_df):
        return reduce_windows(
            counts_df,
            [],
            HOURLY,
            ["terminal", "ride_count", "hour_of_day"],
            max_by_ride_count,
        )

    harness = job(
        lambda feed, target: target.append_analysis(
            airport.live_terminal_counts(feed), find_busiest_terminals
        )
    )
    harness.feed(*make_evening_events(), make_heartbeat_event(timestamp_at(301)))
    assert [row[1:4] for row in harness.appended()] == [
        ("TERMINAL_4", 30, 20),
        ("TERMINAL_3", 39, 21),
        ("TERMINAL_3", 16, 22),
        ("TERMINAL_3", 3, 23),
        ("TERMINAL_4", 14, 0),
    ]


def busiest_gate(feed):
    gate = {
        "entry_id": 1,
        "site": "airport",
        "place": "gate",
        "grid_cell": TERMINAL_CELLS[1],
    }
    return airport.live_busiest_places(
        feed, make_df(feed.sparkSession, [gate], "place_cells")
    )


def keep_board(feed, target):
    return target.upsert(
        airport.live_terminal_board(feed, MAX_DELAY), airport.BOARD_KEY
    )


@pytest.mark.parametrize(
    ("start", "measure", "expected"),
    [
        (
            make_append_starter(lambda feed: popularity.live_popular_places(feed, 1)),
            "ride_count",
            [1] * 15,
        ),
        (make_append_starter(airport.live_terminal_counts), "ride_count", [1, 1, 1, 2]),
        (
            make_append_starter(airport.live_busiest_terminal),
            "ride_count",
            [1, 1, 1, 2],
        ),
        (keep_board, "ride_count", [1, 1, 1, 2]),
        (make_append_starter(busiest_gate), "ride_count", [1, 1, 1, 2]),
        (make_append_starter(popularity.live_pickup_sessions), "pickup_count", [1] * 5),
        (
            make_append_starter(trips.live_overdue_rides),
            "ride_id",
            [1, 30, 70, 130, 600],
        ),
        (closed_windows.start_hourly_pace, "ride_count", [1, 1, 1, 2]),
        (
            make_append_starter(closed_windows.live_farthest_rides),
            "ride_id",
            [30, 70, 130, 600],
        ),
        (cleansing.start_deduplicating, "ride_id", [1, 30, 70, 130, 600]),
    ],
)
def test_future_timestamp_does_not_drop_on_time_events(job, start, measure, expected):
    def make_pickup(minute, arrival=None):
        return make_event(
            timestamp_at(minute), TERMINAL_CELLS[1], ride_id=minute, arrival=arrival
        )

    harness = job(start)
    harness.feed(make_pickup(1), make_pickup(600, arrival=timestamp_at(2)))
    harness.feed(make_pickup(30))
    harness.feed(
        make_pickup(70), make_pickup(130), make_heartbeat_event(timestamp_at(999))
    )
    results = (
        harness.stored(measure) if start is keep_board else harness.appended(measure)
    )
    assert [value for (value,) in results] == expected


def test_file_weeks_older_than_latest_is_processed(spark, tmp_path):
    target = StreamTarget(f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    for word, age_days in (("fresh", 0), ("stale", 30)):
        path = write_lines(tmp_path / f"in/{word}.txt", [word])
        os.utime(path, (timestamp_at(-1440 * age_days).timestamp(),) * 2)
        await_stream(
            words.start_word_totals(read_text_stream(spark, f"{tmp_path}/in"), target)
        )
    assert collect_sorted_rows(Table(spark, target.output).read()) == [
        ("fresh", 1),
        ("stale", 1),
    ]


def test_late_events_update_terminal_board_for_three_hours(job):
    harness = job(
        lambda feed, target: target.upsert(
            airport.live_terminal_board(feed), airport.BOARD_KEY
        )
    )
    harness.feed(make_event(timestamp_at(1), TERMINAL_CELLS[5]))
    assert harness.stored("terminal", "ride_count") == [("TERMINAL_5", 1)]
    harness.feed(
        *[
            make_event(
                timestamp_at(2), TERMINAL_CELLS[1], arrival=timestamp_at(minutes)
            )
            for minutes in (100, 239, 240)
        ]
    )
    harness.repeat_last_batch()
    assert harness.stored("terminal", "ride_count") == [("TERMINAL_1", 2)]


def test_free_taxis_avoids_state_row_per_taxi_or_cell(job):
    harness = job(make_append_starter(popularity.live_free_taxis))
    dropoffs = [
        make_event(timestamp_at(1), n % 500, is_start=False, taxi_id=n)
        for n in range(1000)
    ]
    pickups = [make_event(timestamp_at(6), taxi_id=n) for n in range(500)]
    assert count_state_writes(harness, dropoffs) <= 3 * 32
    assert (
        count_state_writes(
            harness, [*dropoffs, *pickups, make_heartbeat_event(timestamp_at(99))]
        )
        <= (4 + 3) * 32
    )
    counts = {epoch_ms_at(5): 2, epoch_ms_at(10): 1, epoch_ms_at(15): 1}
    assert harness.appended() == [
        (cell, *count) for cell in range(500) for count in counts.items()
    ]


def test_free_taxis_shuffles_before_collect_list(job, capsys):
    harness = job(make_append_starter(popularity.live_free_taxis))
    add_file(harness.folder / "in", [make_event(timestamp_at(1), is_start=False)])
    query = harness.start(
        read_table_stream(harness.spark, str(harness.folder / "in"), harness.table),
        harness.target,
    )
    query.awaitTermination()
    query.explain()
    _, *stages = capsys.readouterr().out.split("Exchange")
    assert ["collect_list" in stage for stage in stages] == [True, False]


def test_free_taxis_handles_ties_nulls_duplicates_and_late_rows_across_restarts(job):
    def make_dropoff(taxi_id, location, minute=1, arrival=None):
        return make_event(
            timestamp_at(minute),
            location,
            is_start=False,
            taxi_id=taxi_id,
            arrival=arrival,
        )

    harness = job(make_append_starter(popularity.live_free_taxis))
    initial_events = [
        *[make_dropoff(1, location) for location in (10, 11, OUT_OF_TOWN)],
        *[make_dropoff(2, 20), make_event(timestamp_at(1), taxi_id=2)],
        *[make_dropoff(3, 30), make_dropoff(3, (None, None), minute=2)],
        *[make_dropoff(4, 40), make_event(timestamp_at(2), is_start=None, taxi_id=4)],
        make_event(None, taxi_id=4, arrival=timestamp_at(2)),
        make_dropoff(None, 50),
    ]
    harness.feed(*initial_events, make_heartbeat_event(timestamp_at(5, 59.999)))
    assert harness.appended() == []
    harness.feed(*initial_events, make_heartbeat_event(timestamp_at(6)))
    harness.repeat_last_batch()
    assert harness.appended() == [(11, epoch_ms_at(5), 1), (40, epoch_ms_at(5), 1)]
    harness.feed(
        make_dropoff(6, 40, arrival=timestamp_at(6)),
        make_event(timestamp_at(3), taxi_id=1, arrival=timestamp_at(11)),
        make_heartbeat_event(timestamp_at(16)),
    )
    assert harness.appended() == [
        (11, epoch_ms_at(5), 1),
        (11, epoch_ms_at(10), 1),
        (40, epoch_ms_at(5), 1),
        (40, epoch_ms_at(10), 2),
        (40, epoch_ms_at(15), 2),
    ]


def test_session_spans_restarts_and_gaps_of_exactly_five_minutes(job):
    harness = job(make_append_starter(popularity.live_pickup_sessions))
    harness.feed(make_event(timestamp_at(0)))
    harness.feed(
        make_event(timestamp_at(5)),
        make_event(timestamp_at(10, 0.001)),
        make_heartbeat_event(timestamp_at(11)),
    )
    assert harness.appended() == [(MIDTOWN, epoch_ms_at(0), epoch_ms_at(5), 2)]


def test_removes_duplicates_across_restarts(job):
    harness = job(cleansing.start_deduplicating)
    harness.feed(
        make_event(timestamp_at(0), arrival=timestamp_at(2)),
        make_event(timestamp_at(0), arrival=timestamp_at(1)),
    )
    harness.repeat_last_batch()
    harness.feed(
        make_event(timestamp_at(0), arrival=timestamp_at(59)),
        make_event(timestamp_at(59), ride_id=2),
    )
    harness.repeat_last_batch()
    assert harness.appended("ride_id", "arrival_ms") == [
        (1, epoch_ms_at(1)),
        (2, epoch_ms_at(59)),
    ]


@pytest.mark.parametrize(("minutes", "is_reported"), [(15, True), (600, False)])
def test_out_of_order_file_adds_no_duplicates_and_is_logged_if_behind_watermark(
    job, caplog, minutes, is_reported
):
    max_out_of_orderness = timedelta(minutes=minutes)
    harness = job(
        functools.partial(cleansing.start_deduplicating, disorder=max_out_of_orderness)
    )
    harness.feed(make_event(timestamp_at(0)))
    harness.feed(make_event(timestamp_at(300), ride_id=2))
    harness.feed(make_event(timestamp_at(0), arrival=timestamp_at(1)))
    assert harness.appended("ride_id") == [(1,), (2,)]
    assert ("left out 1 rows behind the watermark" in caplog.text) == is_reported


def test_buffered_dropoff_joins_pickup_after_restart(job):
    harness = job(make_append_starter(trips.live_trips))
    harness.feed(make_event(timestamp_at(10), is_start=False))
    harness.feed(
        make_event(timestamp_at(0), arrival=timestamp_at(30)),
        make_event(timestamp_at(10), is_start=False, arrival=timestamp_at(31)),
    )
    harness.repeat_last_batch()
    assert harness.appended("start_ms", "end_ms", "duration_ms") == [
        (epoch_ms_at(0), epoch_ms_at(10), 600_000)
    ]


def test_state_retains_events_while_matchable_then_evicts_them(job):
    harness = job(make_append_starter(trips.live_trips))
    harness.feed(make_event(timestamp_at(0)))
    harness.feed(make_event(timestamp_at(179), ride_id=2))
    harness.feed(
        make_event(timestamp_at(120), is_start=False, arrival=timestamp_at(179, 59))
    )
    harness.feed(make_event(timestamp_at(1000), ride_id=3))
    assert harness.appended("ride_id", "duration_ms") == [(1, 7_200_000)]
    state_bytes = b"".join(
        payload
        for (payload,) in collect_sorted_rows(
            harness.state(), "value.groupState.events"
        )
    )
    assert np.frombuffer(state_bytes, "<i8").tolist() == [
        3,
        True,
        epoch_ms_at(1000),
        epoch_ms_at(1000),
    ]


def test_trips_avoid_state_row_per_event(job):
    harness = job(make_append_starter(trips.live_trips))
    ride_ids = range(2**60, 2**60 + 1000)
    rows = [
        row
        for n in ride_ids
        for row in make_ride_events(n, MIDTOWN, MIDTOWN, timestamp_at(180), 60)
    ]
    assert count_state_writes(harness, rows) <= 32
    assert harness.appended() == [
        (n, epoch_ms_at(180), epoch_ms_at(181), 60_000) for n in ride_ids
    ]


def test_reused_ride_id_emits_each_pair_once_across_batches_and_time_buckets(job):
    start_seconds = range(0, 1400, 2)
    end_seconds = range(600, 9000, 7)
    pickups = [make_event(timestamp_at(460, second)) for second in start_seconds]
    dropoffs = [
        make_event(timestamp_at(460, second), is_start=False) for second in end_seconds
    ]
    harness = job(make_append_starter(trips.live_trips))
    harness.feed(
        *pickups[::20],
        *dropoffs[:100],
        *make_ride_events(None, MIDTOWN, MIDTOWN, timestamp_at(460), 60),
    )
    harness.feed(*pickups, *dropoffs)
    expected_pairs = [
        (epoch_ms_at(460, start), epoch_ms_at(460, end))
        for start in start_seconds
        for end in end_seconds
        if 0 <= end - start <= 7200
    ]
    assert harness.appended("start_ms", "end_ms") == expected_pairs


def test_overdue_alert_fires_one_minute_after_deadline(job):
    harness = job(make_append_starter(trips.live_overdue_rides))
    harness.feed(*[make_event(timestamp_at(0), ride_id=n) for n in (1, 2, 3, 3, 4)])
    harness.feed(
        make_event(
            timestamp_at(120),
            is_start=False,
            ride_id=1,
            arrival=timestamp_at(120, 59.999),
        ),
        make_event(timestamp_at(120, 0.001), is_start=False, ride_id=2),
        make_heartbeat_event(timestamp_at(120, 59.999)),
    )
    assert harness.appended() == []
    harness.feed(
        make_event(
            timestamp_at(5), is_start=False, ride_id=4, arrival=timestamp_at(121)
        ),
        make_heartbeat_event(timestamp_at(121)),
    )
    harness.repeat_last_batch()
    alerts = harness.appended("ride_id", "start_ms", "deadline_ms")
    assert alerts == [(n, epoch_ms_at(0), epoch_ms_at(120)) for n in (2, 3, 4)]


def test_overdue_alerts_avoid_state_row_per_event(job):
    harness = job(make_append_starter(trips.live_overdue_rides))
    rows = [
        row
        for n in range(1000)
        for row in make_ride_events(
            n, MIDTOWN, MIDTOWN, timestamp_at(180), 7200 + n % 2
        )
    ]
    assert (
        count_state_writes(harness, [*rows, make_heartbeat_event(timestamp_at(999))])
        <= 32
    )
    assert harness.appended() == [
        (n, epoch_ms_at(180), epoch_ms_at(300)) for n in range(1, 1000, 2)
    ]


def test_pickup_with_null_id_alerts_once_and_late_duplicate_is_logged(job, caplog):
    harness = job(make_append_starter(trips.live_overdue_rides))
    rows = [
        row
        for n in (None, 0)
        for row in make_ride_events(n, MIDTOWN, MIDTOWN, timestamp_at(0), 60)
    ]
    harness.feed(*rows, make_heartbeat_event(timestamp_at(999)))
    harness.feed(rows[0])
    assert harness.appended() == [(None, epoch_ms_at(0), epoch_ms_at(120))]
    assert "left out 1 rows behind the watermark" in caplog.text


def test_running_totals_resume_after_restart(job, monkeypatch):
    monkeypatch.setattr(words, "PIECE_ROWS", 2)
    harness = job(words.start_running_word_count, "text_lines")
    harness.feed(line("to be or not to be"))
    harness.repeat_last_batch()
    harness.feed(line("To be, to to to to"), line(None))
    totals = {"be": 3, "not": 1, "or": 1, "to": 7}
    expected = [(word, n + 1) for word, total in totals.items() for n in range(total)]
    assert harness.appended("word", "word_count") == expected


def test_running_totals_recover_from_crash_between_output_and_totals_writes(
    job, monkeypatch
):
    original_append_batch = StreamTarget.append_batch

    def append_then_fail(*args):
        original_append_batch(*args)
        raise InterruptedError("stopped")

    harness = job(words.start_running_word_count, "text_lines")
    harness.feed(line("a"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(StreamTarget, "append_batch", append_then_fail)
        harness.feed(line("a a"))
    harness.run()
    harness.feed(line("a"))
    assert harness.appended("word_count") == [(1,), (2,), (3,), (4,)]


def test_word_totals_are_idempotent_on_batch_retry(job):
    harness = job(words.start_word_totals, "text_lines")
    harness.feed(line("to be or not to be"))
    harness.repeat_last_batch()
    harness.feed(line("To be"))
    assert harness.stored() == [("be", 3), ("not", 1), ("or", 1), ("to", 3)]


def test_frequent_words_are_idempotent_on_batch_retry(job):
    harness = job(functools.partial(words.start_frequent_words, one_in=4), "text_lines")
    harness.feed(line("?"))
    assert harness.stored() == []
    harness.feed(line("a a b c"))
    harness.repeat_last_batch()
    harness.feed(line("a c d e"))
    assert harness.stored() == [("a", 3, 8), ("c", 2, 8)]


def test_training_and_prediction_are_idempotent_on_batch_retry(job):
    harness = job(start_learning_durations)
    harness.feed(*make_ride_events(1, MIDTOWN, 0, timestamp_at(0), 600))
    harness.repeat_last_batch()
    harness.feed(make_event(timestamp_at(70), ride_id=2))
    assert harness.appended("ride_id", "learned_trips") == [(1, 0), (2, 1)]


@pytest.mark.parametrize(
    "start",
    [
        make_append_starter(lambda df: df),
        words.start_word_totals,
        words.start_running_word_count,
    ],
)
def test_existing_output_rejects_new_checkpoint(job, start):
    harness = job(start, "text_lines")
    harness.feed(line("a"))
    harness.target = dataclasses.replace(
        harness.target, checkpoint=f"{harness.folder}/new"
    )
    with pytest.raises(FileExistsError, match="another checkpoint"):
        harness.run()


def test_long_replay_delivers_each_row_once_in_arrival_order(spark):
    rows = [
        make_event(timestamp_at(0), ride_id=n, arrival=timestamp_at(n * 37 % 50))
        for n in range(200)
    ]
    replay = replay_events(make_df(spark, rows), batches=10)
    recorded_batches = []

    def record_batch(batch_df, batch_id):
        assert DEFAULT_SETTINGS.items() <= batch_df.sparkSession.conf.getAll.items()
        recorded_batches.append(
            collect_sorted_rows(batch_df, "arrival_time", "ride_id")
        )

    replay.batches(
        lambda target: target.each_batch(replay.stream, record_batch), "ride_id bigint"
    )
    assert len(recorded_batches) == 10
    assert all(
        earlier[-1][0] < later[0][0]
        for earlier, later in itertools.pairwise(recorded_batches)
    )
    assert sorted(
        ride_id for batch in recorded_batches for _, ride_id in batch
    ) == list(range(200))


def test_large_replay_restarts_from_state_snapshots_without_changelogs(
    spark, monkeypatch
):
    monkeypatch.setattr("kerbline.streaming.replay.BATCH_ROWS_PER_CORE", 1)
    rows = [
        make_event(timestamp_at(n), ride_id=n % 2)
        for n in range(3 * get_core_count(spark))
    ]
    replay = replay_events(make_df(spark, rows))
    state_dirs = []

    def start(target):
        state_dirs.append(SharedPath(spark, target.checkpoint) / "state/0/0")
        return target.append_analysis(
            replay.stream.select("ride_id").distinct(), lambda df: df
        )

    assert collect_sorted_rows(replay.batches(start, "ride_id bigint")) == [(0,), (1,)]
    assert state_dirs[-1].has_match("3.zip")
    assert not state_dirs[-1].has_match("*.changelog")


def test_cleansing_processes_each_file_once(spark, tmp_path):
    target = StreamTarget(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    for ride_id in (1, 2):
        events = [
            make_event(timestamp_at(), ride_id=ride_id),
            make_event(timestamp_at(), other=OUT_OF_TOWN),
        ]
        write_lines(tmp_path / f"in/{ride_id}.gz", [*map(ride_line, events), ""])
        lines_df = read_ride_file_stream(spark, str(tmp_path / "in"))
        cleansing.start_cleansing(lines_df, target).awaitTermination()
    assert collect_sorted_rows(
        read_ingested_events(spark, target.output), "ride_id"
    ) == [(1,), (2,)]
    quarantined_df = read_quarantined_lines(spark, target.output)
    assert collect_sorted_rows(quarantined_df) == [
        ("1.gz", "blank", ""),
        ("2.gz", "blank", ""),
    ]


def test_query_with_trigger_interval_keeps_running_and_preserves_session_config(
    spark, tmp_path
):
    add_file(tmp_path / "in", [make_event(timestamp_at(0), arrival=timestamp_at(6))])
    late_events_df = cleansing.late_events(
        read_table_stream(spark, str(tmp_path / "in"), "ride_events")
    )
    target = StreamTarget(
        f"{tmp_path}/out", f"{tmp_path}/checkpoint", timedelta(milliseconds=50)
    )
    query = target.append(late_events_df)
    try:
        query.processAllAvailable()
        add_file(
            tmp_path / "in",
            [
                make_event(timestamp_at(0), arrival=timestamp_at(61)),
                make_event(timestamp_at(56), arrival=timestamp_at(60)),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    missed_windows = collect_sorted_rows(
        spark.read.parquet(target.output), "missed_sliding", "missed_hourly"
    )
    assert missed_windows == [(1, False), (3, True)]
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
