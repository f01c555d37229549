"""Popular places: cells with many pickups, or many drop-offs, in a sliding window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from kerbline.city import NEW_YORK, City
from kerbline.operators.ranking import top_k
from kerbline.operators.rides import (
    locate_city_events,
    is_within_city,
    with_cell_centre,
)
from kerbline.operators.windows import (
    SLIDING_QUARTER_HOUR,
    WindowConfig,
    count_in_windows,
    sum_panes,
)
from kerbline.plans.feed.file_jobs import (
    FileRunConfig,
    count_ride_files,
    run_on_archive,
)
from kerbline.sinks.results import write_or_print
from kerbline.sources.tables import read_events

# Minimum number of events of one type (pickup or drop-off) in a window for a cell to be popular.
POPULARITY_THRESHOLD = 20
# Partition keys for the counts: one cell's time series, or a citywide snapshot of one window.
CELL_SERIES_KEY = ("cell_id", "is_start")
SNAPSHOT_KEY = ("window_end_ms", "is_start")


def count_cells(
    events: DataFrame,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    city: City = NEW_YORK,
    layout: Sequence[str] = CELL_SERIES_KEY,
) -> DataFrame:
    """Compute `ride_count` per cell, window and event type for rides within the city."""
    counts = count_in_windows(
        locate_city_events(events, city), CELL_SERIES_KEY, windows, layout
    )
    return counts.select("cell_id", "window_end_ms", "is_start", "ride_count")


def filter_popular_cells(
    counts: DataFrame, threshold: int = POPULARITY_THRESHOLD, city: City = NEW_YORK
) -> DataFrame:
    """Filter to counts of at least `threshold` and add each cell's centre coordinates."""
    popular = with_cell_centre(counts.where(col("ride_count") >= threshold), city)
    return popular.select(
        "cell_id", "lon", "lat", "window_end_ms", "is_start", "ride_count"
    )


def find_popular_places(
    events: DataFrame,
    threshold: int = POPULARITY_THRESHOLD,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    city: City = NEW_YORK,
) -> DataFrame:
    """Return the cells whose pickup count or drop-off count in a window is at least `threshold`."""
    return filter_popular_cells(count_cells(events, windows, city), threshold, city)


def run_popular_places(
    spark: SparkSession,
    run: FileRunConfig,
    threshold: int = POPULARITY_THRESHOLD,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    city: City = NEW_YORK,
) -> None:
    """Compute popular places from ride files and write them to a table or the console."""
    panes = count_ride_files(spark, run, is_within_city(city), windows, city)
    write_or_print(
        filter_popular_cells(
            sum_panes(panes, CELL_SERIES_KEY, windows), threshold, city
        ),
        run.output,
    )


def rank_cells(
    events: DataFrame,
    k: int = 10,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    city: City = NEW_YORK,
) -> DataFrame:
    """Return the `k` busiest cells per window and event type, breaking ties by lowest `cell_id`."""
    counts = count_cells(events, windows, city, layout=SNAPSHOT_KEY)
    ranked = top_k(
        counts, SNAPSHOT_KEY, [desc("ride_count"), "cell_id"], k, "cell_rank"
    )
    return ranked.select(*SNAPSHOT_KEY, "cell_rank", "cell_id", "ride_count")


def popular_places(spark: SparkSession, tables: str) -> DataFrame:
    """Find the popular places per 15-minute sliding window in the archived ride files."""
    return run_on_archive(spark, run_popular_places, tables)


def popular_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Find the popular places in the entire stored feed, including late events."""
    return find_popular_places(read_events(spark, tables))


def sliding_cell_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count pickups and drop-offs per cell and 15-minute sliding window over the full history."""
    return count_cells(read_events(spark, tables))


def top_cells_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten busiest pickup cells and drop-off cells per 15-minute sliding window."""
    return rank_cells(read_events(spark, tables))
