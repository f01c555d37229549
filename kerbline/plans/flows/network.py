"""Graph analysis of the city, with cells as nodes and observed rides as edges."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, explode, lit, map_from_arrays

from kerbline.city import NEW_YORK, City
from kerbline.operators.graphs import page_rank, shortest_paths
from kerbline.operators.ranking import exact_quantiles
from kerbline.operators.rides import count_rides_by_route
from kerbline.operators.trips import timed_trips
from kerbline.sources.tables import read_events


def compute_cell_page_rank(
    events: DataFrame, damping: float = 0.85, city: City = NEW_YORK
) -> DataFrame:
    """Compute each cell's PageRank `score`, its stationary probability in a random walk of rides."""
    routes = count_rides_by_route(events, city).toDF("source", "target", "weight")
    return page_rank(routes, city.grid.size, damping).toDF("cell_id", "score")


def shortest_travel_times(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Compute the minimum `travel_s` from each terminal to each cell, preferring fewer hops on ties.

    An edge connects two cells with observed trips and is weighted by their median duration.
    """
    # A shortest path has fewer edges than the grid has cells, so a single cost can order paths by
    # time and then by hop count: each edge costs seconds * num_cells + 1.
    num_cells = city.grid.size
    route_key = ["start_cell", "end_cell"]
    trips = timed_trips(events, city).where(col("start_cell") != col("end_cell"))
    medians = exact_quantiles(
        trips, route_key, "duration_s", {"seconds": Fraction(1, 2)}, "trips"
    )
    edges = medians.select(*route_key, col("seconds") * num_cells + 1).toDF(
        "source", "target", "cost"
    )

    terminals = map_from_arrays(
        lit(list(city.terminals)), lit(list(city.terminals.values()))
    )
    origins = events.sparkSession.range(1, numPartitions=1).select(
        explode(terminals).alias("origin", "node")
    )
    return shortest_paths(
        edges, origins, max_rows=len(city.terminals) * num_cells
    ).select(
        col("origin").alias("terminal"),
        col("node").alias("cell_id"),
        call_function("div", col("cost"), lit(num_cells)).alias("travel_s"),
        (col("cost") % num_cells).cast("int").alias("link_count"),
    )


def cell_flow_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Score cells with PageRank to show where taxis end up in the long run."""
    return compute_cell_page_rank(read_events(spark, tables))


def terminal_reach_times(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the shortest travel time from each terminal to every cell over the trip graph."""
    return shortest_travel_times(read_events(spark, tables))
