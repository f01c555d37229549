"""Backfill the published popular places with late events that the streaming job dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, timestamp_millis, when

from kerbline.city import NEW_YORK, City
from kerbline.operators.lateness import MAX_DELAY, arrived_before
from kerbline.operators.rides import locate_city_events
from kerbline.operators.windows import (
    SLIDING_QUARTER_HOUR,
    WindowConfig,
    with_window_end,
)
from kerbline.plans.popularity.places import POPULARITY_THRESHOLD, filter_popular_cells
from kerbline.sources.tables import read_events
from kerbline.storage.paths import SharedPath
from kerbline.storage.scratch import checkpoint_to_parquet, create_scratch_folder
from kerbline.storage.table import Table

CELL_WINDOW_KEY = ["cell_id", "window_end_ms", "is_start"]


def recount_popular_places(
    events: DataFrame,
    threshold: int = POPULARITY_THRESHOLD,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    delay: timedelta = MAX_DELAY,
    city: City = NEW_YORK,
) -> DataFrame:
    """Recompute popular places from all events, with the streaming job's count as `on_time_count`."""
    is_on_time = arrived_before(timestamp_millis("window_end_ms"), delay)
    return (
        with_window_end(locate_city_events(events, city), windows)
        .groupBy(*CELL_WINDOW_KEY)
        .agg(
            count_if(is_on_time).alias("on_time_count"), count("*").alias("ride_count")
        )
        .where(col("ride_count") >= threshold)
    )


def publish_on_time_counts(
    recounted: DataFrame,
    published: Table,
    threshold: int = POPULARITY_THRESHOLD,
    city: City = NEW_YORK,
) -> None:
    """Overwrite `published` with the popular places that the streaming job would report."""
    on_time_counts = recounted.withColumn("ride_count", col("on_time_count"))
    published.replace(filter_popular_cells(on_time_counts, threshold, city))


def merge_live_output(folder: str, published: Table) -> None:
    """Insert rows from the streaming output in `folder` whose keys are missing from `published`.

    The streaming job's files are immutable, so corrections are stored in the table instead.
    """
    spark = published.spark
    if not (SharedPath(spark, folder) / "_spark_metadata").exists():
        raise FileNotFoundError(f"{folder} is not the output of a live job")
    live_df = spark.read.parquet(folder)
    if not {*CELL_WINDOW_KEY, "ride_count"} <= set(live_df.columns):
        raise ValueError(f"{folder} does not hold popular places")
    published.create(live_df.schema, CELL_WINDOW_KEY)
    published.upsert(
        live_df.join(published.read(), CELL_WINDOW_KEY, "left_anti")[live_df.columns],
        CELL_WINDOW_KEY,
    )


def apply_corrections(
    recounted: DataFrame,
    published: Table,
    threshold: int = POPULARITY_THRESHOLD,
    city: City = NEW_YORK,
) -> DataFrame:
    """Upsert new or changed counts into `published` and return those corrections.

    `change_kind` marks each row as an insert or an update. Idempotent: a rerun finds no corrections.
    """
    published.create(
        filter_popular_cells(recounted, threshold, city).schema, CELL_WINDOW_KEY
    )
    stored_counts = published.read().select(
        *CELL_WINDOW_KEY, col("ride_count").alias("stored_count")
    )
    change_kind = when(col("stored_count").isNull(), "insert").otherwise("update")
    corrections = checkpoint_to_parquet(
        recounted.join(stored_counts, CELL_WINDOW_KEY, "left")
        .where(~col("ride_count").eqNullSafe(col("stored_count")))
        .select(
            *CELL_WINDOW_KEY,
            "on_time_count",
            "ride_count",
            change_kind.alias("change_kind"),
        )
    )
    published.upsert(
        filter_popular_cells(corrections, threshold, city), CELL_WINDOW_KEY
    )
    return corrections


def popular_places_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Return the late-event corrections to the popular places published by the streaming job."""
    published = Table(spark, create_scratch_folder(spark, "backfill"))
    recounted = checkpoint_to_parquet(
        recount_popular_places(read_events(spark, tables))
    )
    publish_on_time_counts(recounted, published)
    return apply_corrections(recounted, published)
