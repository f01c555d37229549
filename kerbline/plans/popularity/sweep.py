"""Tuning the popular-places job: what other window lengths and thresholds would report."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    when,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import MINUTE_MS
from kerbline.operators.rides import locate_city_events
from kerbline.operators.windows import WindowConfig, count_in_panes
from kerbline.plans.popularity.places import CELL_SERIES_KEY
from kerbline.sources.tables import read_events

SWEEP_KEY = ["window_minutes", "threshold", "is_start"]


def sweep_thresholds(
    events: DataFrame,
    window_minutes: Sequence[int] = (5, 15, 30, 60),
    thresholds: Sequence[int] = (5, 10, 20, 50, 100),
    slide_minutes: int = 5,
    city: City = NEW_YORK,
) -> DataFrame:
    """Count popular rows and distinct cells per window length, threshold and event type.

    All combinations share one pass over the events and one set of pane counts.
    """
    if any(minutes <= 0 or minutes % slide_minutes for minutes in window_minutes):
        raise ValueError("every window length must be a positive multiple of the slide")
    slide = timedelta(minutes=slide_minutes)
    panes = count_in_panes(
        locate_city_events(events, city), CELL_SERIES_KEY, WindowConfig(slide, slide)
    )

    # `age` is the minutes from pane start to window end; windows at least that long include the pane.
    pane_ages = list(range(slide_minutes, max(window_minutes) + 1, slide_minutes))
    counts_by_length = [
        F.sum(when(col("age") <= minutes, col("ride_count")))
        for minutes in window_minutes
    ]
    count_map = map_from_arrays(lit(list(window_minutes)), array(*counts_by_length))
    exploded_thresholds = explode(lit(list(thresholds)))
    popular_counts = (
        panes.repartition(*CELL_SERIES_KEY)
        .withColumn("age", explode(lit(pane_ages)))
        .groupBy(
            *CELL_SERIES_KEY,
            col("pane_ms") + col("age") * lit(MINUTE_MS).cast("bigint")
        )
        .agg(F.sum("ride_count").alias("longest_count"), count_map.alias("counts"))
        .where(col("longest_count") >= min(thresholds))
        .select(
            *CELL_SERIES_KEY, explode("counts").alias("window_minutes", "ride_count")
        )
        .withColumn("threshold", exploded_thresholds)
        .where(col("ride_count") >= col("threshold"))
        .groupBy(*SWEEP_KEY)
        .agg(
            count("*").alias("popular_rows"),
            count_distinct("cell_id").alias("popular_cells"),
        )
    )
    param_grid = (
        events.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(window_minutes))).alias("window_minutes"))
        .withColumn("threshold", exploded_thresholds)
        .withColumn("is_start", explode(lit([True, False])))
    )
    return param_grid.join(popular_counts, SWEEP_KEY, "left").fillna(0)


def popularity_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count the popular places for each combination of window length and threshold."""
    return sweep_thresholds(read_events(spark, tables))
