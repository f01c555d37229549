"""Test the models against simple baselines on holdout days and check for data leakage."""

import random
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest

from kerbline.learning.place_forecast import forecast_popularity, popular_place_forecast
from kerbline.learning.rhythms import cell_rhythm_clusters, cluster_demand_profiles
from kerbline.learning.stands import pickup_stand_centres, place_stands
from kerbline.learning.terminal_forecasts import (
    busiest_terminal_forecast,
    forecast_demand,
    terminal_demand_forecast,
)
from kerbline.sources.tables import read_events
from kerbline.streaming.duration_learning import (
    PREDICTION_SCHEMA,
    start_learning_durations,
    stream_trip_duration_learning,
)
from kerbline.streaming.replay import replay_events
from tests.support import (
    MIDTOWN,
    TERMINAL_CELLS,
    timestamp_at,
    centre,
    query_definition,
    make_event,
    make_df,
    make_ride_events,
    collect_sorted_rows,
)

HOUR_MS = 3_600_000
METRES_PER_DEGREE = np.array([84300, 111200])


def terminal_series(tables):
    """Return ride counts by hour and terminal, and the local hour of each row."""
    series = query_definition(tables, "terminal_series")
    counts = series.pivot(
        index="window_end_ms", columns="terminal", values="ride_count"
    )
    window_ends = pd.to_datetime(counts.index, unit="ms", utc=True)
    return counts, pd.Series(
        window_ends.tz_convert("America/New_York").hour, counts.index
    )


def test_demand_forecast_is_no_worse_than_hourly_mean_baseline(spark, tables):
    counts, hour = terminal_series(tables)
    result = terminal_demand_forecast(spark, tables).toPandas()
    result = result.pivot(index="window_end_ms", columns="terminal")
    actual = counts.iloc[-72:]
    assert result.actual_count.equals(actual)
    assert (result.predicted_count >= 0).all(axis=None)
    baseline = counts.iloc[:-72].groupby(hour).mean().loc[hour.iloc[-72:]].to_numpy()
    mse = ((result.predicted_count - actual) ** 2).mean(axis=None)
    assert mse <= ((baseline - actual) ** 2).mean(axis=None)


def test_demand_forecast_does_not_leak_target_hour(spark, sample_tables):
    events_df = read_events(spark, sample_tables)
    key_cols = ["window_end_ms", "terminal"]
    before = forecast_demand(events_df).toPandas().set_index(key_cols).sort_index()
    hour_end = before.index.levels[0][30]
    spike_time = pd.Timestamp(hour_end - 1000, unit="ms", tz="UTC")
    with_spike_df = events_df.unionByName(
        make_df(spark, [make_event(spike_time, TERMINAL_CELLS[4])] * 500)
    )
    after = forecast_demand(with_spike_df).toPandas().set_index(key_cols).sort_index()
    change = (after.predicted_count - before.predicted_count).abs()
    assert change.loc[:hour_end].max() < 1e-9 < change.loc[hour_end + HOUR_MS].max()


def test_busiest_terminal_forecast_is_comparable_to_hourly_mode_baseline(spark, tables):
    counts, hour = terminal_series(tables)
    busiest = counts.iloc[:, ::-1].idxmax(axis=1)[counts.sum(axis=1) > 0]
    is_holdout = busiest.index > busiest.index.max() - 72 * HOUR_MS
    baseline = (
        busiest[~is_holdout].groupby(hour).agg(lambda terminals: terminals.mode().max())
    )
    actual = busiest[is_holdout]
    result = busiest_terminal_forecast(spark, tables).toPandas()
    result = result.set_index("window_end_ms").sort_index()
    assert result.actual_terminal.to_dict() == actual.to_dict()
    baseline_correct = (
        hour[actual.index].map(baseline).fillna("TERMINAL_6") == actual
    ).sum()
    assert (result.predicted_terminal == actual).sum() >= 0.9 * baseline_correct


def test_popularity_forecast_beats_training_base_rates(spark, tables):
    key_cols = ["cell_id", "is_start", "window_end_ms"]
    counts = query_definition(tables, "sliding_cell_counts")
    next_counts = counts.assign(window_end_ms=counts.window_end_ms - 300_000)
    samples = counts[counts.ride_count >= 5].merge(
        next_counts, "left", key_cols, suffixes=("", "_next")
    )
    samples["next_popular"] = samples.ride_count_next >= 20
    is_holdout = samples.window_end_ms > samples.window_end_ms.max() - 72 * HOUR_MS
    base_rates = (
        samples[~is_holdout].groupby(samples.ride_count >= 20).next_popular.mean()
    )

    result = popular_place_forecast(spark, tables).toPandas()
    compare_cols = [*key_cols, "ride_count", "next_popular"]
    assert sorted(result[compare_cols].values.tolist()) == sorted(
        samples[is_holdout][compare_cols].values.tolist()
    )
    assert result.probability.between(0, 1).all()
    baseline = (result.ride_count >= 20).map(base_rates)
    labels = result.next_popular.astype(float)
    assert ((result.probability - labels) ** 2).mean() < (
        (baseline - labels) ** 2
    ).mean()


def test_popularity_forecast_does_not_leak_future_events(spark, sample_tables):
    events_df = read_events(spark, sample_tables)
    key_cols = ["window_end_ms", "cell_id", "is_start"]
    before = forecast_popularity(events_df).toPandas().set_index(key_cols).sort_index()
    sample_key = window_end_ms, cell_id, is_start = before[~before.next_popular].index[
        10
    ]
    future_events = [
        make_event(
            pd.Timestamp(window_end_ms, unit="ms", tz="UTC"),
            int(cell_id),
            is_start=bool(is_start),
        )
    ] * 50
    after = (
        forecast_popularity(events_df.unionByName(make_df(spark, future_events)))
        .toPandas()
        .set_index(key_cols)
    )
    assert after.next_popular[sample_key]
    assert after.probability[sample_key] == pytest.approx(
        before.probability[sample_key], abs=1e-6
    )


def test_online_duration_model_improves_as_rides_finish(spark, sample_tables):
    result = stream_trip_duration_learning(spark, sample_tables).toPandas()
    assert (
        result.ride_id.is_unique
        and result.predicted_s[result.reason.isna()].between(1, 7200).all()
    )
    scored = result.dropna(subset=["predicted_s", "actual_s"])
    log_error = np.abs(np.log(scored.predicted_s / scored.actual_s))
    untrained_error = log_error[scored.learned_trips == 0].median()
    assert log_error[scored.learned_trips > 5000].median() < 0.7 * untrained_error
    baseline_mae = (scored.actual_s - scored.actual_s.median()).abs().mean()
    assert (scored.predicted_s - scored.actual_s).abs().mean() < 0.5 * baseline_mae


def test_every_ride_has_prediction_or_skip_reason_regardless_of_lateness(
    spark, odd_tables
):
    result = stream_trip_duration_learning(spark, odd_tables).toPandas()
    assert set(result.ride_id) == set(
        query_definition(odd_tables, "gridded_events", "ride_id").ride_id
    )
    # Ride ID 0 is reused across days, so it counts as a new ride once its state expires.
    assert result.ride_id[result.ride_id != 0].is_unique
    assert (result.predicted_s.between(1, 7200) == result.reason.isna()).all()
    assert set(result.reason.dropna()) == {"no_pickup", "no_time", "off_grid"}
    invalid_pickup_filter = (
        "is_start AND (event_time IS NULL OR start_cell IS NULL OR end_cell IS NULL)"
    )
    invalid_pickup_ids = set(
        query_definition(
            odd_tables, "gridded_events", "ride_id", invalid_pickup_filter
        ).ride_id
    )
    city_ride_ids = set(query_definition(odd_tables, "city_rides", "ride_id").ride_id)
    assert (
        city_ride_ids - invalid_pickup_ids
        <= set(result.ride_id[result.reason.isna()])
        <= city_ride_ids
    )


def test_online_duration_predictions_are_unaffected_by_restarts(spark):
    rng = random.Random(6)
    rides = [
        make_ride_events(
            n,
            MIDTOWN,
            rng.randrange(100_000),
            timestamp_at(rng.uniform(0, 600)),
            rng.randrange(200, 3000),
        )
        for n in range(300)
    ]
    rows = [row for events in rides for row in events]
    delay = timedelta(minutes=50)
    late_duplicates = [
        row | {"arrival_time": row["arrival_time"] + delay} for row in rows[::3]
    ]

    def collect_predictions(num_batches):
        replay = replay_events(make_df(spark, rows + late_duplicates), num_batches)
        result_df = replay.batches(
            partial(start_learning_durations, replay.stream), PREDICTION_SCHEMA
        )
        return np.array(collect_sorted_rows(result_df.drop("reason")))

    single_batch_predictions = collect_predictions(1)
    assert single_batch_predictions[:, 0].tolist() == list(range(300))
    np.testing.assert_allclose(
        collect_predictions(4), single_batch_predictions, rtol=1e-6
    )


def squared_metres(points, stands):
    return (((points[:, None, :] - stands[None, :, :]) * METRES_PER_DEGREE) ** 2).sum(
        axis=2
    )


def test_stands_converge_and_are_no_worse_than_busiest_blocks_baseline(spark, tables):
    columns = "start_lon::DOUBLE AS lon, start_lat::DOUBLE AS lat, cell_id"
    pickups = query_definition(
        tables, "located_events", columns, "is_start AND cell_id IS NOT NULL"
    )
    points = pickups[["lon", "lat"]]
    result = pickup_stand_centres(spark, tables).toPandas().sort_values(["lon", "lat"])
    assert result.stand_id.tolist() == list(range(1, 51))

    def compute_inertia(centroids):
        return squared_metres(points.to_numpy(), centroids.to_numpy()).min(axis=1).sum()

    stands = result[["lon", "lat"]]
    nearest = squared_metres(points.to_numpy(), stands.to_numpy()).argmin(axis=1)
    assert result.pickup_count.tolist() == np.bincount(nearest).tolist()
    assert result.pickup_count.min() >= 1
    assert compute_inertia(points.groupby(nearest).mean()) >= 0.99 * compute_inertia(
        stands
    )
    blocks = points.groupby([pickups.cell_id // 2500, pickups.cell_id % 250 // 10])
    assert compute_inertia(stands) <= compute_inertia(
        blocks.mean().loc[blocks.size().nlargest(50).index]
    )


def test_one_stand_per_distinct_point_when_fewer_than_k(spark):
    lon, lat = centre(MIDTOWN)
    points = [(lon, lat)] * 7 + [(lon + 0.0001, lat)] * 2 + [centre(0), (0.0, 0.0)]
    result_df = place_stands(
        make_df(spark, [make_event(timestamp_at(), point) for point in points])
    )
    assert collect_sorted_rows(result_df, "stand_id", "pickup_count") == [
        (1, 1),
        (2, 7),
        (3, 2),
    ]


def test_demand_profile_clusters_converge_and_are_no_worse_than_peak_hour_baseline(
    spark, tables
):
    slot_expr = (
        "2 * hour(timezone('America/New_York', event_time)) + is_start::INT AS slot"
    )
    events = query_definition(
        tables, "located_events", f"cell_id, {slot_expr}", "cell_id IS NOT NULL"
    )
    counts = pd.crosstab(events.cell_id, events.slot).reindex(
        columns=range(48), fill_value=0
    )
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        cell_rhythm_clusters(spark, tables).toPandas().set_index("cell_id").sort_index()
    )
    assert result.ride_count.to_dict() == counts.sum(axis=1).to_dict()
    assert result.cluster_id.unique().tolist() == [1, 2, 3, 4, 5, 6]

    def compute_inertia(labels):
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = profiles.groupby(result.cluster_id).mean().to_numpy()
    nearest = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1
    assert (nearest == result.cluster_id).mean() >= 0.98
    peak_periods = counts.to_numpy().reshape(-1, 6, 8).sum(axis=2).argmax(axis=1)
    assert compute_inertia(result.cluster_id) <= compute_inertia(peak_periods)


def test_one_cluster_per_distinct_demand_profile_when_fewer_than_k(spark):
    mixed_minutes = [0, 60, 60]
    minutes_by_cell = {
        5: [0] * 20,
        3: mixed_minutes * 7,
        9: mixed_minutes * 21,
        7: [0] * 30,
        8: [60] * 20,
        1: [0],
    }
    events = [
        make_event(timestamp_at(minute), cell_id)
        for cell_id, minutes in minutes_by_cell.items()
        for minute in minutes
    ]
    result_df = cluster_demand_profiles(make_df(spark, events))
    assert collect_sorted_rows(result_df) == [
        (3, 21, 1),
        (5, 20, 2),
        (7, 30, 2),
        (8, 20, 3),
        (9, 63, 1),
    ]
