"""Origin-destination ride counts between cells."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from kerbline.city import NEW_YORK, City
from kerbline.operators.rides import city_rides
from kerbline.operators.sketches import frequent_items, summarise_items
from kerbline.sources.tables import read_events


def route_flows(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Compute each route's ride count, reverse ride count and share of its origin's rides.

    Both directions of a cell pair are aggregated in one row, so the reverse flow needs no self-join.
    """
    start = col("start_cell")
    end = col("end_cell")
    pairs = (
        city_rides(events, city)
        .groupBy(least(start, end).alias("low"), greatest(start, end).alias("high"))
        .agg(count_if(start <= end).alias("up"), count_if(start >= end).alias("down"))
    )

    def build_route(*columns: str) -> Column:
        names = ("start_cell", "end_cell", "ride_count", "return_count")
        return struct(
            *[col(c).alias(name) for c, name in zip(columns, names, strict=True)]
        )

    reverse_route = when(
        col("low") != col("high"), build_route("high", "low", "down", "up")
    )
    ride_count = col("ride_count")
    return (
        pairs.select(
            inline(array(build_route("low", "high", "up", "down"), reverse_route))
        )
        .where(ride_count > 0)
        .withColumn(
            "origin_share",
            ride_count / F.sum(ride_count).over(Window.partitionBy(start)),
        )
    )


def frequent_routes(
    events: DataFrame, one_in: int = 2000, city: City = NEW_YORK
) -> DataFrame:
    """Return approximate counts for routes with at least 1/`one_in` of all rides (minimum two).

    Each task emits one fixed-size sketch instead of a count for every route it has seen.
    """
    num_cells = city.grid.size
    route_id = col("start_cell").cast("bigint") * num_cells + col("end_cell")
    heavy_hitters = frequent_items(
        summarise_items(city_rides(events, city), route_id, one_in), one_in
    )
    return heavy_hitters.where(col("approx_count") >= 2).select(
        call_function("div", col("item"), lit(num_cells))
        .cast("int")
        .alias("start_cell"),
        (col("item") % num_cells).cast("int").alias("end_cell"),
        "approx_count",
    )


def origin_destination_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Count rides between each pair of cells, with the reverse flow and origin share."""
    return route_flows(read_events(spark, tables))


def approx_frequent_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the heavy-hitter routes with their approximate ride counts."""
    return frequent_routes(read_events(spark, tables))
