"""Test the physical plan properties that determine how jobs scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, when

from kerbline.catalog import REPORTS
from kerbline.definitions import load_sql_definition
from kerbline.operators import joins
from kerbline.operators.places import with_place
from kerbline.plans.popularity.places import find_popular_places
from kerbline.sources.ride_lines import select_valid_events, parse_lines
from kerbline.sources.tables import read_table
from tests.support import MIDTOWN, assert_same_table, sql

# Maximum number of shuffles allowed for each report that builds a single lazy plan.
SHUFFLE_COUNTS = {
    "geofence_filter": 0,
    "terminal_filter": 0,
    "event_cell_tagging": 0,
    "tokenize": 0,
    "ride_file_audit": 1,
    "ride_trips": 1,
    "place_tagging": 1,
    "nearest_place": 2,
    "area_daily_rides": 1,
    "popular_cells": 2,
    "sliding_cell_counts": 2,
    "top_cells_per_window": 2,
    "popular_place_episodes": 2,
    "popular_neighbourhoods": 2,
    "origin_destination_flows": 2,
    "corridor_cell_load": 2,
    "cell_net_flow": 2,
    "grid_heatmap_levels": 2,
    "terminal_top_destinations": 2,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    """Count nodes with the given name in the plan tree, using the final plan for executed queries."""
    tree = re.split(r"== Initial Plan ==|\n\n", plan)[0]
    return len(re.findall(rf"[- ]{node_name} +\(\d+\)", tree))


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_report_runs_in_jvm_within_shuffle_limit(spark, sample_tables, plan_of, name):
    plan = plan_of(REPORTS[name](spark, sample_tables))
    assert count_plan_nodes(plan, "Scan parquet") >= 1
    assert count_plan_nodes(plan, "Exchange") <= SHUFFLE_COUNTS[name]
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_geofence_is_pushed_down_and_unused_columns_are_pruned(
    spark, sample_tables, plan_of
):
    plan = plan_of(REPORTS["popular_cells"](spark, sample_tables))
    assert (
        "GreaterThanOrEqual(start_lat,40.5)" in plan
        and "LessThan(end_lon,-73.7)" in plan
    )
    assert not re.search("ReadSchema: .*(ride_id|taxi_id|arrival_time)", plan)


def test_lines_are_parsed_once_despite_downstream_filters(
    spark, sample_tables, plan_of
):
    events_df = select_valid_events(
        parse_lines(read_table(spark, sample_tables, "ride_lines"))
    )
    assert plan_of(find_popular_places(events_df)).count("split(value") == 1


@pytest.mark.parametrize(
    "name", ["terminal_hourly_trend", "top_words_per_source", "trending_words"]
)
def test_reused_counts_are_computed_once(spark, sample_tables, plan_of, name):
    result_df = REPORTS[name](spark, sample_tables)
    result_df.collect()
    assert count_plan_nodes(plan_of(result_df), "Scan parquet") == 1


def test_running_word_count_shuffles_lines_instead_of_words(
    spark, sample_tables, plan_of
):
    plan = plan_of(REPORTS["running_word_count"](spark, sample_tables))
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "word_index" in columns for columns in exchange_inputs
    )


@pytest.fixture
def lists_too_big(monkeypatch, configure):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )


@pytest.mark.parametrize("name", ["place_tagging", "nearest_place", "area_daily_rides"])
def test_large_lookups_use_sort_merge_join_with_same_result(
    spark, odd_tables, plan_of, lists_too_big, name
):
    result_df = REPORTS[name](spark, odd_tables)
    assert "SortMergeJoin" in plan_of(result_df)
    assert_same_table(
        result_df.toArrow(), sql(odd_tables, load_sql_definition(name)).to_arrow_table()
    )


def test_place_shuffle_join_splits_skewed_partition(
    spark, odd_tables, plan_of, lists_too_big
):
    skewed_cell_id = when(col("id") % 4 > 0, MIDTOWN).otherwise(col("id")).cast("int")
    events_df = spark.range(100_000, numPartitions=8).withColumn(
        "cell_id", skewed_cell_id
    )
    tagged_df = with_place(events_df, read_table(spark, odd_tables, "place_cells"))
    assert tagged_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(tagged_df)


def test_top_words_applies_partial_group_limit_before_shuffle(
    spark, sample_tables, plan_of
):
    plan = plan_of(REPORTS["top_words_per_source"](spark, sample_tables))
    assert re.search(r"row_number\(\), 20, Partial", plan)
