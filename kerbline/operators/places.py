"""Spatial joins between geolocated rows and user-defined places and areas.

Each is an equi-join on a cell or tile, never a cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.grid import Grid, offsets
from kerbline.operators.joins import join_lookup

NOT_A_PLACE = "NOT_A_PLACE"
# Areas are indexed using this many tiles along each axis of the city's bounding box.
TILES_PER_AXIS = 64


def deduplicate_places(places: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Return the first entry (`entry_id`, `site`, `place`) for each valid `cell_id` listed."""
    return (
        places.where(col("grid_cell").between(0, city.grid.size - 1))
        .groupBy(col("grid_cell").alias("cell_id"))
        .agg(F.min(struct("entry_id", "site", "place")).alias("entry"))
        .select("cell_id", "entry.*")
    )


def with_place(cells: DataFrame, places: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Add the `site` and `place` for each `cell_id`, defaulting both to `NOT_A_PLACE`."""
    lookup_df = deduplicate_places(places, city).drop("entry_id")
    return join_lookup(cells, lookup_df, ["cell_id"], "left").fillna(
        NOT_A_PLACE, ["site", "place"]
    )


def with_nearest_place(
    points: DataFrame, places: DataFrame, radius_m: float, city: City = NEW_YORK
) -> DataFrame:
    """Add `entry_id` and `distance_m` of the nearest place within the radius, or nulls if none.

    `points` must have `lon`, `lat` and `cell_id`. Places are located at their cell's centre.
    Distances are compared to the millimetre, and ties go to the lowest `entry_id`. Candidate places
    are precomputed per cell, at most one per surrounding cell, so points are neither exploded nor
    grouped.
    """
    grid = city.grid
    max_dx = int(radius_m / (grid.cell_width * city.metres_per_lon) + 0.501)
    max_dy = int(radius_m / (grid.cell_height * city.metres_per_lat) + 0.501)
    candidates = (
        deduplicate_places(places, city)
        .withColumns(
            {"lon": grid.centre_lon("cell_id"), "lat": grid.centre_lat("cell_id")}
        )
        .select("*", offsets(max_dx, max_dy))
        .groupBy(grid.shifted("cell_id", col("dx"), col("dy")).alias("cell_id"))
        .agg(
            sort_array(collect_list(struct("entry_id", "lon", "lat"))).alias("_nearby")
        )
    )

    def compute_distance_m(place: Column) -> Column:
        dx_m = (col("lon").cast("double") - place["lon"]) * city.metres_per_lon
        dy_m = (col("lat").cast("double") - place["lat"]) * city.metres_per_lat
        return sqrt(dx_m**2 + dy_m**2)

    def to_mm_if_within_radius(distance_m: Column) -> Column:
        return when(distance_m <= radius_m, rint(distance_m * 1000))

    # Candidates are sorted by `entry_id`, so taking the first minimum breaks ties by lowest ID.
    nearest_index = array_position("_millimetres", array_min("_millimetres")) - 1
    return (
        join_lookup(points, candidates, ["cell_id"], "left")
        .withColumn("_metres", transform("_nearby", compute_distance_m))
        .withColumn("_millimetres", transform("_metres", to_mm_if_within_radius))
        .withColumn("_first", nearest_index.cast("int"))
        .select(
            *points.columns,
            get("_nearby", "_first")["entry_id"].alias("entry_id"),
            get("_metres", "_first").alias("distance_m"),
        )
    )


def area_contains(lon: str, lat: str) -> Column:
    """Check whether a point is within the inclusive bounds `west`, `east`, `south` and `north`."""
    return col(lon).cast("double").between(col("west"), col("east")) & (
        col(lat).cast("double").between(col("south"), col("north"))
    )


def join_areas(points: DataFrame, areas: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Join each point (`lon`, `lat`) to every rectangle in `areas` that contains it.

    Areas with null, NaN or reversed bounds match nothing. The city's bounding box only defines the
    tiling: edge tiles extend to infinity, so points and areas outside it still match exactly.
    """
    grid = city.grid
    west = _tile_x(grid, "west")
    east = _tile_x(grid, "east")
    south = _tile_y(grid, "south")
    north = _tile_y(grid, "north")
    tiled_areas = (
        areas.dropna(subset=["west", "east", "south", "north"])
        .where((col("west") <= col("east")) & (col("south") <= col("north")))
        .withColumn("_tile_x", explode(sequence(west, east)))
        .withColumn("_tile_y", explode(sequence(south, north)))
    )
    tiled_points = points.withColumns(
        {"_tile_x": _tile_x(grid, "lon"), "_tile_y": _tile_y(grid, "lat")}
    )
    return (
        join_lookup(tiled_points, tiled_areas, ["_tile_x", "_tile_y"], "inner")
        .where(area_contains("lon", "lat"))
        .drop("_tile_x", "_tile_y")
    )


def _tile_x(grid: Grid, lon: str) -> Column:
    return _tile_index(lon, grid.west, grid.east)


def _tile_y(grid: Grid, lat: str) -> Column:
    return _tile_index(lat, grid.south, grid.north)


def _tile_index(coord_col: str, low: float, high: float) -> Column:
    position = (col(coord_col).cast("double") - low) * (TILES_PER_AXIS / (high - low))
    return least(greatest(position, lit(0.0)), lit(TILES_PER_AXIS - 1.0)).cast("int")
