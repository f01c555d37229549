"""Map ride events to the city grid. Works on both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from kerbline.city import NEW_YORK, City


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null `is_start` and `event_time`."""
    return events.where(col("is_start").isNotNull() & col("event_time").isNotNull())


def is_within_city(city: City = NEW_YORK) -> Column:
    """Check whether the event's ride both starts and ends inside the city's bounding box."""
    return city.grid.contains("start_lon", "start_lat") & city.grid.contains(
        "end_lon", "end_lat"
    )


def geofence(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Keep events whose ride both starts and ends in the city."""
    return events.where(is_within_city(city))


def with_location(events: DataFrame) -> DataFrame:
    """Add `lon` and `lat`: the pickup point for start events, otherwise the drop-off point."""
    is_start = col("is_start")
    return events.withColumns(
        {
            axis: when(is_start, col(f"start_{axis}")).otherwise(col(f"end_{axis}"))
            for axis in ("lon", "lat")
        }
    )


def locate_events(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Return valid events with `lon`, `lat` and `cell_id`, which is null outside the grid."""
    return with_location(filter_valid_events(events)).withColumn(
        "cell_id", city.grid.cell("lon", "lat")
    )


def locate_grid_events(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Locate events and keep those inside the grid, regardless of the ride's other endpoint."""
    return locate_events(events, city).where(city.grid.contains("lon", "lat"))


def locate_city_events(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Locate the events of rides that both start and end in the city."""
    return locate_events(geofence(events, city), city)


def locate_terminal_events(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Locate events and keep those at an airport terminal, adding its name as `terminal`."""
    return with_terminal(
        locate_events(events, city).where(city.is_terminal("cell_id")), city
    )


def with_terminal(cells: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Add the `terminal` for each `cell_id`, or `NOT_A_TERMINAL` for null or non-terminal cells."""
    return cells.withColumn("terminal", city.terminal("cell_id"))


def with_cell_centre(
    cells: DataFrame, city: City = NEW_YORK, lon: str = "lon", lat: str = "lat"
) -> DataFrame:
    """Add the centre coordinates of `cell_id` as two float columns with the given names."""
    return cells.withColumns(
        {
            lon: city.grid.centre_lon("cell_id").cast("float"),
            lat: city.grid.centre_lat("cell_id").cast("float"),
        }
    )


def is_city_ride(city: City = NEW_YORK) -> Column:
    """Check whether a row represents a ride within the city. Rides are counted by start event."""
    return col("is_start") & col("event_time").isNotNull() & is_within_city(city)


def route_cells(city: City = NEW_YORK) -> dict[str, Column]:
    """Return the `start_cell` and `end_cell` column expressions for an event's ride."""
    return {
        "start_cell": city.grid.cell("start_lon", "start_lat"),
        "end_cell": city.grid.cell("end_lon", "end_lat"),
    }


def city_rides(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Return the rides within the city, with their `start_cell` and `end_cell`."""
    return events.where(is_city_ride(city)).withColumns(route_cells(city))


def count_rides_by_route(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Return the `ride_count` for each (`start_cell`, `end_cell`) pair."""
    rides = city_rides(events, city)
    return rides.groupBy("start_cell", "end_cell").agg(count("*").alias("ride_count"))


def pickup_and_dropoff_counts() -> list[Column]:
    """Return aggregate expressions that count events as `pickups` and `dropoffs`."""
    is_start = col("is_start")
    return [count_if(is_start).alias("pickups"), count_if(~is_start).alias("dropoffs")]
