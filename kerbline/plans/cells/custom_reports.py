"""Reports that pass custom functions to the generic operators; also templates for new reports."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, lit, sequence

from kerbline.city import NEW_YORK, City
from kerbline.functions.grid import Grid
from kerbline.operators.rides import (
    locate_grid_events,
    locate_city_events,
    is_city_ride,
    route_cells,
)
from kerbline.operators.user_logic import (
    apply_window_batches,
    count_expanded,
    reduce_windows,
)
from kerbline.operators.windows import HOURLY
from kerbline.sources.tables import read_events

PEAK_SPAN_MS = 60_000
PACE_SCHEMA = "ride_count bigint, peak_minute_count bigint, longest_lull_ms bigint"
FARTHEST_KEYS = ("cell_id", "is_start")
FARTHEST_VALUES = ("ride_id", "grid_steps")


def pace(rows: pa.Table, starts: np.ndarray) -> list[np.ndarray]:
    """Compute each hourly window's event count, peak one-minute count and longest idle gap."""
    until_end_ms = rows["window_end_ms"].to_numpy() - rows["event_ms"].to_numpy()
    since_start_ms = HOURLY.size_ms - until_end_ms
    event_counts = rows["copies"].to_numpy()
    # Space the windows apart on a single time axis so that no one-minute range spans two of them.
    window_index = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
    times = 2 * HOURLY.size_ms * window_index + since_start_ms
    prefix_sums = np.concatenate([[0], event_counts.cumsum()])
    minute_counts = (
        prefix_sums[times.searchsorted(times + PEAK_SPAN_MS)] - prefix_sums[:-1]
    )
    gaps_ms = np.minimum(np.diff(times, prepend=0), since_start_ms)
    return [
        np.add.reduceat(event_counts, starts),
        np.maximum.reduceat(minute_counts, starts),
        np.maximum(
            np.maximum.reduceat(gaps_ms, starts),
            np.minimum.reduceat(until_end_ms, starts),
        ),
    ]


def pace_of_cells(located_events: DataFrame) -> DataFrame:
    """Return the event count, peak one-minute count and longest idle gap per cell and hour."""
    return apply_window_batches(located_events, ["cell_id"], HOURLY, pace, PACE_SCHEMA)


def farther(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Reduce each pair to the ride with more `grid_steps`, breaking ties by higher `ride_id`."""
    distance_diff = left["grid_steps"] - right["grid_steps"]
    keep_left = (distance_diff > 0) | (
        (distance_diff == 0) & (left["ride_id"] > right["ride_id"])
    )
    return left.where(keep_left, right, axis="index")


def farthest_rides(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Return the ride with the greatest Manhattan distance per cell, event type and hour."""
    rides = with_grid_distance(events, city)
    return reduce_windows(rides, FARTHEST_KEYS, HOURLY, FARTHEST_VALUES, farther)


def with_grid_distance(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Return in-city ride events with `grid_steps`, the ride's Manhattan distance in cells."""
    dx, dy = _displacement(city.grid)
    rides = locate_city_events(events, city).withColumns(route_cells(city))
    return rides.withColumn("grid_steps", F.abs(dx) + F.abs(dy))


def total_and_busiest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Sum each pair's cell and event counts, and keep the busier top cell (higher id on ties)."""
    count_diff = left["top_count"] - right["top_count"]
    keep_left = (count_diff > 0) | (
        (count_diff == 0) & (left["top_cell"] > right["top_cell"])
    )
    totals = {name: left[name] + right[name] for name in ("cell_count", "ride_count")}
    return left.where(keep_left, right, axis="index").assign(**totals)


def explode_path_cells(routes: DataFrame, grid: Grid) -> DataFrame:
    """Emit one row per `cell_id` on the straight line from `start_cell` to `end_cell`."""
    dx, dy = _displacement(grid)
    steps = col("steps")

    def interpolate_offset(delta_col: str) -> Column:
        numerator = 2 * col("step").cast("bigint") * col(delta_col) + steps
        return floor(numerator / (2 * greatest(steps, lit(1))))

    cell = grid.cell_at(
        grid.x("start_cell") + interpolate_offset("dx"),
        grid.y("start_cell") + interpolate_offset("dy"),
    )
    return (
        routes.withColumns(
            {"dx": dx, "dy": dy, "steps": greatest(F.abs(dx), F.abs(dy))}
        )
        .withColumn("step", explode(sequence(lit(0), steps)))
        .withColumn("cell_id", cell)
    )


def corridor_load(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Count the rides whose straight-line path crosses each cell."""
    return count_expanded(
        events,
        keep=is_city_ride(city),
        derive=route_cells(city),
        expand=lambda routes: explode_path_cells(routes, city.grid),
        by=["cell_id"],
        count="ride_count",
    )


def _displacement(grid: Grid) -> tuple[Column, Column]:
    return grid.x("end_cell") - grid.x("start_cell"), grid.y("end_cell") - grid.y(
        "start_cell"
    )


def window_apply(spark: SparkSession, tables: str) -> DataFrame:
    """Report the peak minute and longest idle gap per cell and hour via a full-window function."""
    return pace_of_cells(locate_grid_events(read_events(spark, tables)))


def window_reduce(spark: SparkSession, tables: str) -> DataFrame:
    """Report the farthest ride per cell and hour via a pairwise reducer."""
    return farthest_rides(read_events(spark, tables))


def corridor_cell_load(spark: SparkSession, tables: str) -> DataFrame:
    """Report the number of rides crossing each cell via a filter, map and flat-map pipeline."""
    return corridor_load(read_events(spark, tables))
