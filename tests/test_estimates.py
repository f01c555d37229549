"""Check that the approximate reports stay within their documented error bounds."""

import math
from datetime import date

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, rand, when

from kerbline.operators.sketches import frequent_items, summarise_items
from kerbline.plans.cells.daily_tables import (
    approx_cell_taxis,
    estimate_taxis,
    store_taxi_sketches,
)
from kerbline.plans.flows.routes import approx_frequent_routes
from kerbline.plans.trips.reports import approx_trip_time_quantiles
from kerbline.storage.table import Table
from kerbline.streaming.words import (
    stream_approx_frequent_words,
    stream_approx_vocabulary,
)
from tests.support import (
    MIDTOWN,
    timestamp_at,
    query_definition,
    make_event,
    make_df,
    collect_sorted_rows,
)


def assert_close_distinct_counts(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    expected = np.array(list(exact_counts.values()))
    error = np.abs(np.array([estimates[key] for key in exact_counts]) - expected)
    assert min(estimates.values()) >= 1
    assert np.mean(error <= np.maximum(0.05 * expected, 2)) >= 0.99
    assert np.all(error <= np.maximum(0.15 * expected, 3))


def assert_frequent_item_estimates(estimates, exact_counts, one_in, least=1):
    total = sum(exact_counts.values())
    required = {
        item
        for item, count in exact_counts.items()
        if count >= max(least, total / one_in)
    }
    assert required and required <= estimates.keys()
    for item, estimate in estimates.items():
        assert exact_counts[item] >= total / (2 * one_in)
        assert 0 <= estimate - exact_counts[item] <= total / (2 * one_in)


def test_distinct_taxis_per_cell_within_error_bounds(spark, tables):
    columns = "cell_id, taxi_id, event_ms // 86400000 AS day"
    events = query_definition(
        tables, "located_events", columns, "cell_id + taxi_id IS NOT NULL"
    )
    events_by_cell = events.groupby("cell_id")
    rows = approx_cell_taxis(spark, tables).collect()
    assert {
        row.cell_id: row.day_count for row in rows
    } == events_by_cell.day.nunique().to_dict()
    estimates = {row.cell_id: row.approx_taxis for row in rows}
    assert_close_distinct_counts(estimates, events_by_cell.taxi_id.nunique().to_dict())


def test_estimates_taxis_for_date_range_from_stored_sketches(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    taxis_by_day = [(0, [1, 2]), (1, [2, 3, None]), (2, [4]), (1, [2, 3, 5, None])]
    for day, taxis in taxis_by_day:
        store_taxi_sketches(
            make_df(
                spark, [make_event(timestamp_at(day * 1440), taxi_id=t) for t in taxis]
            ),
            table,
        )
    assert collect_sorted_rows(estimate_taxis(table)) == [(MIDTOWN, 3, 5)]
    assert collect_sorted_rows(
        estimate_taxis(table, (date(2024, 1, 1), date(2024, 1, 2)))
    ) == [(MIDTOWN, 2, 4)]
    assert (
        collect_sorted_rows(estimate_taxis(table, (date(2025, 1, 1), date(2025, 1, 2))))
        == []
    )


def test_trip_time_quantiles_within_error_bounds(spark, tables):
    trips = query_definition(tables, "timed_trips", "start_cell, duration_s")
    durations = {
        cell: sorted(values) for cell, values in trips.groupby("start_cell").duration_s
    }
    rows = approx_trip_time_quantiles(spark, tables).collect()
    assert {row.start_cell: row.trip_count for row in rows} == {
        cell: len(values) for cell, values in durations.items()
    }
    for cell, n, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            assert value in durations[cell][min_rank - 1 : math.ceil((q + 0.005) * n)]


def test_frequent_routes_within_error_bounds(spark, tables):
    exact_counts = (
        query_definition(tables, "city_rides", "start_cell, end_cell")
        .value_counts()
        .to_dict()
    )
    estimates = {
        (start, end): count
        for start, end, count in approx_frequent_routes(spark, tables).collect()
    }
    assert_frequent_item_estimates(estimates, exact_counts, one_in=2000, least=2)


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    # Even rows are skewed towards small values; each odd row is a unique item.
    row_id = col("id")
    item = when(row_id % 2 == 0, floor(1 / (rand(5) + 1e-9))).otherwise(-row_id)
    items_df = spark.range(400_000, numPartitions=70).select(item.alias("item"))
    summaries_df = summarise_items(items_df, "item", one_in=200)
    rows = frequent_items(summaries_df, one_in=200).collect()
    assert {row.total for row in rows} == {400_000}
    assert summaries_df.agg(F.max(length("sketch.sketch"))).first()[0] < 60_000
    exact_counts = items_df.toPandas()["item"].value_counts().to_dict()
    assert_frequent_item_estimates(
        {row.item: row.approx_count for row in rows}, exact_counts, one_in=200
    )


def test_live_frequent_words_within_error_bounds(spark, tables):
    exact_counts = (
        query_definition(tables, "line_words", "word").word.value_counts().to_dict()
    )
    rows = stream_approx_frequent_words(spark, tables).collect()
    assert {row.total_words for row in rows} == {sum(exact_counts.values())}
    assert_frequent_item_estimates(
        {row.word: row.approx_count for row in rows}, exact_counts, one_in=1000
    )


def test_live_vocabulary_size_within_error_bounds(spark, tables):
    group_key_expr = (
        "coalesce(channel, 'None') || timezone('UTC', arrival_time)::DATE AS day"
    )
    grouped_words = (
        query_definition(tables, "line_words", f"{group_key_expr}, word")
        .groupby("day")
        .word
    )
    rows = stream_approx_vocabulary(spark, tables).collect()
    rows_by_key = {f"{row.channel}{row.arrival_date}": row for row in rows}
    assert {
        key: row.word_count for key, row in rows_by_key.items()
    } == grouped_words.size().to_dict()
    estimates = {key: row.approx_words for key, row in rows_by_key.items()}
    assert_close_distinct_counts(estimates, grouped_words.nunique().to_dict())
