"""Destinations, travel times and ride-sharing opportunities for airport rides."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    sequence,
    struct,
    unix_millis,
)

from kerbline.city import NEW_YORK, NOT_A_TERMINAL, City
from kerbline.functions.clock import floor_to_multiple, local_hour, to_millis
from kerbline.functions.grid import Grid, offsets
from kerbline.operators.joins import join_skewed
from kerbline.operators.ranking import exact_quantiles, top_k
from kerbline.operators.rides import city_rides
from kerbline.operators.trips import timed_trips
from kerbline.sources.tables import read_events
from kerbline.storage.scratch import checkpoint_to_parquet

DEPARTURE_KEY = ["start_cell", "end_cell", "pickup_ms"]


def top_destinations(
    events: DataFrame, k: int = 10, block_side: int = 5, city: City = NEW_YORK
) -> DataFrame:
    """Return each terminal's top `k` destination grid blocks, with their share of its rides."""
    ride_count = col("ride_count")
    destinations = (
        _terminal_rides(events, city)
        .groupBy(
            city.terminal("start_cell").alias("terminal"),
            city.grid.block_x("end_cell", block_side).alias("block_x"),
            city.grid.block_y("end_cell", block_side).alias("block_y"),
        )
        .agg(count("*").alias("ride_count"))
        .withColumn(
            "ride_share",
            ride_count / F.sum(ride_count).over(Window.partitionBy("terminal")),
        )
    )
    order_by = [ride_count.desc(), "block_y", "block_x"]
    return top_k(destinations, ["terminal"], order_by, k, "destination_rank").select(
        "terminal", "destination_rank", "block_x", "block_y", "ride_count", "ride_share"
    )


def travel_times(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Compute the exact median and p90 trip duration per terminal, direction and start hour."""
    terminal_by_direction = create_map(
        lit("from"), city.terminal("start_cell"), lit("to"), city.terminal("end_cell")
    )
    terminal_trips = (
        timed_trips(events, city)
        .where(city.is_terminal("start_cell") | city.is_terminal("end_cell"))
        .select(
            explode(terminal_by_direction).alias("direction", "terminal"),
            local_hour("start_time", city.time_zone).alias("start_hour"),
            "duration_s",
        )
        .where(col("terminal") != NOT_A_TERMINAL)
    )
    quantiles = {"median_s": Fraction(1, 2), "p90_s": Fraction(9, 10)}
    group_cols = ["terminal", "direction", "start_hour"]
    return exact_quantiles(
        terminal_trips, group_cols, "duration_s", quantiles, count="trip_count"
    )


def shareable_rides(
    events: DataFrame,
    max_wait: timedelta = timedelta(minutes=5),
    radius: int = 3,
    city: City = NEW_YORK,
) -> DataFrame:
    """Return each airport pickup with `partner_count`, the number of rides it could share with.

    A partner ride leaves the same terminal at most `max_wait` earlier or later, and ends within
    `radius` grid columns and `radius` grid rows of this ride's destination.
    """
    rides = checkpoint_to_parquet(
        _terminal_rides(events, city)
        .groupBy("ride_id")
        .agg(F.min(struct("event_time", "start_cell", "end_cell")).alias("first"))
        .select("ride_id", "first.*")
        .select(
            "ride_id",
            "start_cell",
            "end_cell",
            unix_millis("event_time").alias("pickup_ms"),
        )
    )
    departures = rides.groupBy(*DEPARTURE_KEY).agg(count("*").alias("rides"))
    nearby_counts = _count_nearby_rides(
        departures, to_millis(max_wait), radius, city.grid
    )
    return join_skewed(rides, nearby_counts, DEPARTURE_KEY, "inner").select(
        "ride_id",
        city.terminal("start_cell").alias("terminal"),
        "pickup_ms",
        "end_cell",
        (col("nearby_rides") - 1).alias("partner_count"),
    )


def _count_nearby_rides(
    departures: DataFrame, wait_ms: int, radius: int, grid: Grid
) -> DataFrame:
    """Count each departure's `nearby_rides` by pickup time and destination, including its own.

    Avoids a self-join, so the work stays linear regardless of departure density. Each departure
    emits counts along its grid row and probes along its grid column, so a probe and a count within
    `radius` share exactly one cell. In that cell, the total within `wait_ms` is the difference of
    two running sums. Time is bucketed to spread a hot destination across many tasks.
    """
    bucket_ms = 12 * max(wait_ms, 1)
    pickup_ms = col("pickup_ms")
    meeting_cell = grid.shifted("end_cell", col("dx"), col("dy")).alias("meeting_cell")
    buckets_in_range = sequence(
        floor_to_multiple(pickup_ms - wait_ms, bucket_ms),
        floor_to_multiple(pickup_ms + wait_ms, bucket_ms),
        lit(bucket_ms),
    )
    counts = departures.select("*", offsets(radius, 0)).select(
        *DEPARTURE_KEY, meeting_cell, explode(buckets_in_range).alias("slot"), "rides"
    )
    probes = departures.select("*", offsets(0, radius)).select(
        *DEPARTURE_KEY, meeting_cell, floor_to_multiple(pickup_ms, bucket_ms), lit(0)
    )
    cell_window = Window.partitionBy("start_cell", "meeting_cell", "slot").orderBy(
        "pickup_ms"
    )

    def sum_rides_up_to(offset_ms: int) -> Column:
        frame = cell_window.rangeBetween(Window.unboundedPreceding, offset_ms)
        return coalesce(F.sum("rides").over(frame), lit(0))

    return (
        counts.union(probes)
        .where(col("meeting_cell").isNotNull())
        .withColumn("met", sum_rides_up_to(wait_ms) - sum_rides_up_to(-wait_ms - 1))
        .where((col("rides") == 0) & (col("met") > 0))
        .groupBy(*DEPARTURE_KEY)
        .agg(F.sum("met").alias("nearby_rides"))
    )


def _terminal_rides(events: DataFrame, city: City) -> DataFrame:
    return city_rides(events, city).where(city.is_terminal("start_cell"))


def terminal_top_destinations(spark: SparkSession, tables: str) -> DataFrame:
    """Report the top ten destination blocks per terminal, as candidate bus stops."""
    return top_destinations(read_events(spark, tables))


def terminal_travel_times(spark: SparkSession, tables: str) -> DataFrame:
    """Report median and p90 travel times to and from each terminal, by departure hour."""
    return travel_times(read_events(spark, tables))


def terminal_shared_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many other rides each airport pickup could have shared a taxi with."""
    return shareable_rides(read_events(spark, tables))
