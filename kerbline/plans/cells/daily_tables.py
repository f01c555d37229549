"""Per-cell summary tables, updated incrementally by day."""

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    count,
    flatten,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    sort_array,
    timestamp_micros,
    unix_micros,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import hour_end_ms, utc_date
from kerbline.operators.rides import locate_grid_events, pickup_and_dropoff_counts
from kerbline.operators.sketches import distinct_sketch
from kerbline.sources.tables import read_events
from kerbline.storage.scratch import checkpoint_to_parquet, create_scratch_folder
from kerbline.storage.table import Table

CELL_HOUR_KEY = ["event_date", "cell_id", "window_end_ms"]
# An inclusive (start, end) range of arrival times, in epoch microseconds.
Span = Sequence[int]


def merge_daily_loads(
    events: DataFrame, table: Table, loads_per_commit: int = 7, city: City = NEW_YORK
) -> list[date]:
    """Merge unprocessed events into the hourly cell counts and return the merged load dates.

    A load is the events of one UTC arrival date and may be delivered in parts. For each date,
    `events` must contain every event between its earliest and latest arrival time. These spans are
    committed atomically with their counts, so the merge is idempotent and an interrupted run loses
    at most `loads_per_commit` days of work.
    """
    table.create(_count_loads(events, city).schema)
    applied_spans = table.progress.get("loads", {})
    arrival_us = unix_micros("arrival_time")
    input_spans = events.groupBy(utc_date("arrival_time")).agg(
        F.min(arrival_us), F.max(arrival_us)
    )
    pending_loads = [
        (day, (first, last))
        for day, first, last in sorted(input_spans.collect())
        if not any(
            start <= first and last <= end
            for start, end in applied_spans.get(str(day), ())
        )
    ]
    for offset in range(0, len(pending_loads), loads_per_commit):
        _merge_loads(
            events, table, dict(pending_loads[offset : offset + loads_per_commit]), city
        )
    return [day for day, _ in pending_loads]


def hourly_cell_counts(table: Table) -> DataFrame:
    """Read the hourly counts, each with its number of contributing loads and latest load date."""
    load_stats = size("loads").alias("load_count"), array_max("loads").alias(
        "last_load"
    )
    return table.read().select(
        "cell_id", "window_end_ms", "pickups", "dropoffs", *load_stats
    )


def _merge_loads(
    events: DataFrame, table: Table, loads: Mapping[date, Span], city: City
) -> None:
    """Rewrite only the event date partitions that `loads` affect; late events update older ones."""
    applied_spans = dict(table.progress.get("loads", {}))
    skip_spans = [span for day in loads for span in applied_spans.get(str(day), ())]
    new_events = events.where(_arrived_in(loads.values()) & ~_arrived_in(skip_spans))
    new_counts = checkpoint_to_parquet(_count_loads(new_events, city))
    affected_dates = [
        day for (day,) in new_counts.select("event_date").distinct().collect()
    ]
    merged = (
        table.read(partitions=affected_dates)
        .unionByName(new_counts)
        .groupBy(*CELL_HOUR_KEY)
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            sort_array(array_distinct(flatten(collect_list("loads")))).alias("loads"),
        )
    )
    applied_spans |= {
        str(day): _merge_spans(applied_spans.get(str(day), []), span)
        for day, span in loads.items()
    }
    table.replace_partitions(merged, col("event_date"), {"loads": applied_spans})


def _arrived_in(spans: Iterable[Span]) -> Column:
    bounds = ([timestamp_micros(lit(bound)) for bound in span] for span in spans)
    predicates = (col("arrival_time").between(start, end) for start, end in bounds)
    return functools.reduce(operator.or_, predicates, lit(False))


def _merge_spans(spans: Sequence[Span], new_span: Span) -> list[Span]:
    """Return `spans` with `new_span` added and merged with any spans it overlaps."""
    disjoint = [
        span for span in spans if span[1] < new_span[0] or new_span[1] < span[0]
    ]
    bounds = [
        bound for span in (new_span, *spans) if span not in disjoint for bound in span
    ]
    return [*disjoint, (min(bounds), max(bounds))]


def _count_loads(events: DataFrame, city: City) -> DataFrame:
    return (
        locate_grid_events(events, city)
        .groupBy(
            utc_date("event_time").alias("event_date"),
            "cell_id",
            hour_end_ms("event_time").alias("window_end_ms"),
            utc_date("arrival_time").alias("load"),
        )
        .agg(*pickup_and_dropoff_counts())
        .select(*CELL_HOUR_KEY, "pickups", "dropoffs", array("load").alias("loads"))
    )


def store_taxi_sketches(events: DataFrame, table: Table, city: City = NEW_YORK) -> None:
    """Merge `events` into the stored HLL sketches of distinct taxis per cell and UTC date.

    Sketches are unioned, so late events only add to their event date and duplicates have no effect.
    """
    new_sketches = checkpoint_to_parquet(
        locate_grid_events(events, city)
        .where(col("taxi_id").isNotNull())
        .groupBy("cell_id", utc_date("event_time").alias("event_date"))
        .agg(distinct_sketch("taxi_id").alias("taxis"))
    )
    table.create(new_sketches.schema)
    affected_dates = [
        day for (day,) in new_sketches.select("event_date").distinct().collect()
    ]
    sketches = (
        table.read(partitions=affected_dates)
        .unionByName(new_sketches)
        .groupBy("cell_id", "event_date")
        .agg(hll_union_agg("taxis").alias("taxis"))
    )
    table.replace_partitions(
        sketches.hint("rebalance", "event_date"), col("event_date")
    )


def estimate_taxis(table: Table, days: tuple[date, date] | None = None) -> DataFrame:
    """Estimate distinct taxis per cell over the inclusive range `days`, or all dates by default.

    Only the sketch partitions in that range are read.
    """
    partition_dates = None
    if days is not None:
        partition_dates = [
            days[0] + timedelta(days=n) for n in range((days[1] - days[0]).days + 1)
        ]
    return (
        table.read(partitions=partition_dates)
        .groupBy("cell_id")
        .agg(
            count("*").alias("day_count"),
            hll_sketch_estimate(hll_union_agg("taxis")).alias("approx_taxis"),
        )
    )


def cell_counts_daily_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all daily loads into a table and return its hourly cell counts."""
    table = Table(spark, create_scratch_folder(spark, "cell-hours"))
    merge_daily_loads(read_events(spark, tables), table)
    return hourly_cell_counts(table)


def approx_cell_taxis(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct taxis serving each cell from stored daily sketches."""
    table = Table(spark, create_scratch_folder(spark, "cell-taxis"))
    store_taxi_sketches(read_events(spark, tables), table)
    return estimate_taxis(table)
