"""Tag and filter ride events by location without shuffling them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from kerbline.city import NEW_YORK, City
from kerbline.operators.places import with_nearest_place, with_place
from kerbline.operators.rides import (
    locate_terminal_events,
    geofence,
    locate_grid_events,
    locate_events,
    filter_valid_events,
    with_cell_centre,
    with_terminal,
)
from kerbline.sources.ride_lines import COORDINATES
from kerbline.sources.tables import read_events, read_table


def tag_cells(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Tag each event with its location, cell, cell centre and airport terminal."""
    with_centres = with_cell_centre(
        locate_events(events, city), city, "centre_lon", "centre_lat"
    )
    return with_terminal(with_centres, city).select(
        *_event_id_columns(),
        "lon",
        "lat",
        "cell_id",
        "centre_lon",
        "centre_lat",
        "terminal"
    )


def tag_places(
    events: DataFrame, places: DataFrame, city: City = NEW_YORK
) -> DataFrame:
    """Tag each event with the first entry in `places` matching its cell, or `NOT_A_PLACE`."""
    tagged = with_place(locate_events(events, city), places, city)
    return tagged.select(*_event_id_columns(), "cell_id", "site", "place")


def tag_nearest_places(
    events: DataFrame, places: DataFrame, radius_m: float = 200.0, city: City = NEW_YORK
) -> DataFrame:
    """Tag each event on the grid with the nearest entry in `places` within `radius_m`, if any."""
    tagged = with_nearest_place(
        locate_grid_events(events, city), places, radius_m, city
    )
    return tagged.select(*_event_id_columns(), "entry_id", "distance_m")


def _event_id_columns() -> list[Column | str]:
    return ["ride_id", "is_start", unix_millis("event_time").alias("event_ms")]


def geofence_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Return the events of rides that both start and end in the city."""
    return geofence(filter_valid_events(read_events(spark, tables))).select(
        *_event_id_columns(), *COORDINATES
    )


def terminal_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Return the events at an airport terminal, regardless of the ride's other endpoint."""
    return locate_terminal_events(read_events(spark, tables)).select(
        *_event_id_columns(), "cell_id", "terminal"
    )


def event_cell_tagging(spark: SparkSession, tables: str) -> DataFrame:
    """Tag every ride event with its location, grid cell, cell centre and airport terminal."""
    return tag_cells(read_events(spark, tables))


def place_tagging(spark: SparkSession, tables: str) -> DataFrame:
    """Tag every ride event using the `place_cells` lookup table."""
    return tag_places(
        read_events(spark, tables), read_table(spark, tables, "place_cells")
    )


def nearest_place(spark: SparkSession, tables: str) -> DataFrame:
    """Match every ride event to the nearest named place within 200 metres."""
    return tag_nearest_places(
        read_events(spark, tables), read_table(spark, tables, "place_cells")
    )
