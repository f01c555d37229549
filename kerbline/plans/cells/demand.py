"""Demand per cell over time.

Each report first aggregates events to one row per cell and hour, so high-volume cells do not skew
the later stages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit, when

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import hour_end_ms, local_date, local_hour
from kerbline.operators.rides import locate_grid_events, pickup_and_dropoff_counts
from kerbline.sources.tables import read_events

ALL_HOURS = -1


def net_flow(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Compute drop-offs minus pickups per cell and hour, with a running `balance` per cell."""
    running_window = Window.partitionBy("cell_id").orderBy("window_end_ms")
    return (
        locate_grid_events(events, city)
        .groupBy("cell_id", hour_end_ms("event_time").alias("window_end_ms"))
        .agg(*pickup_and_dropoff_counts())
        .withColumn("net_flow", col("dropoffs") - col("pickups"))
        .withColumn("balance", F.sum("net_flow").over(running_window))
    )


def heatmaps(
    events: DataFrame,
    block_sizes: Sequence[int] = (1, 5, 25, 125),
    city: City = NEW_YORK,
) -> DataFrame:
    """Count pickups and drop-offs per square block of each size, by local hour and `ALL_HOURS`."""
    block_size = col("block_size")
    return (
        locate_grid_events(events, city)
        .groupBy(
            "cell_id", local_hour("event_time", city.time_zone).alias("local_hour")
        )
        .agg(*pickup_and_dropoff_counts())
        .withColumn("block_size", explode(lit(list(block_sizes))))
        .withColumn("local_hour", explode(array("local_hour", lit(ALL_HOURS))))
        .groupBy(
            block_size,
            city.grid.block_x("cell_id", block_size).alias("block_x"),
            city.grid.block_y("cell_id", block_size).alias("block_y"),
            "local_hour",
        )
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )


def find_surges(
    events: DataFrame, min_count: int = 20, factor: float = 3, city: City = NEW_YORK
) -> DataFrame:
    """Find local hours when a cell has at least `min_count` events and `factor` times its baseline.

    The baseline, `usual_count`, is the mean for that cell and hour over all other dates in the feed.
    """
    ride_count = col("ride_count")
    counts = (
        locate_grid_events(events, city)
        .groupBy(
            "cell_id",
            local_date("event_time", city.time_zone).alias("local_date"),
            local_hour("event_time", city.time_zone).alias("local_hour"),
        )
        .agg(count("*").alias("ride_count"))
    )
    # Referencing `ride_count` gives both uses of `counts` the same plan, so events are scanned once.
    date_count = counts.agg(
        count_distinct(when(ride_count > 0, col("local_date")))
    ).scalar()
    other_dates = col("other_dates")
    other_events = col("other_events")
    cell_hour_window = Window.partitionBy("cell_id", "local_hour")
    return (
        counts.withColumn(
            "other_events", F.sum(ride_count).over(cell_hour_window) - ride_count
        )
        .where(ride_count >= min_count)
        .withColumn("other_dates", date_count - 1)
        .where((other_dates > 0) & (ride_count * other_dates >= other_events * factor))
        .select(*counts.columns, (other_events / other_dates).alias("usual_count"))
    )


def cell_net_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Report the taxi surplus or deficit per cell and hour, with a running balance."""
    return net_flow(read_events(spark, tables))


def grid_heatmap_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Build pickup and drop-off heatmaps at four zoom levels, by local hour and for all hours."""
    return heatmaps(read_events(spark, tables))


def cell_demand_surges(spark: SparkSession, tables: str) -> DataFrame:
    """Report the hours when a cell's demand far exceeds its baseline for that time of day."""
    return find_surges(read_events(spark, tables))
