"""Counts of rides within, leaving and entering multiple overlapping geofences."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from kerbline.city import NEW_YORK, City
from kerbline.functions.clock import local_date
from kerbline.operators.places import area_contains, join_areas
from kerbline.sources.tables import read_events, read_table


def count_area_rides(
    events: DataFrame, areas: DataFrame, city: City = NEW_YORK
) -> DataFrame:
    """Count rides per area and local day with both ends, only the start or only the end inside."""

    def build_point(endpoint: str) -> Column:
        return struct(
            lit(endpoint == "start").alias("is_pickup"),
            col(f"{endpoint}_lon").alias("lon"),
            col(f"{endpoint}_lat").alias("lat"),
        )

    points = (
        events.where(col("is_start") & col("event_time").isNotNull())
        .withColumn("local_date", local_date("event_time", city.time_zone))
        .select(
            "local_date",
            "end_lon",
            "end_lat",
            inline(array(build_point("start"), build_point("end"))),
        )
    )
    is_pickup = col("is_pickup")
    within_count = count_if(is_pickup & area_contains("end_lon", "end_lat"))
    counts = (
        join_areas(points, areas.drop("area_name"), city)
        .groupBy("area_id", "local_date")
        .agg(
            within_count.alias("within_rides"),
            (count_if(is_pickup) - within_count).alias("leaving_rides"),
            (count_if(~is_pickup) - within_count).alias("entering_rides"),
        )
    )
    return areas.select("area_id", "area_name").join(counts, "area_id")


def area_daily_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Report daily counts of rides within, leaving and entering each service area."""
    return count_area_rides(
        read_events(spark, tables), read_table(spark, tables, "service_areas")
    )
