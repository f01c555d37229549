"""Taxi turnaround between an airport drop-off and the next pickup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    col,
    get,
    lit,
    pmod,
    unix_millis,
    when,
)

from kerbline.city import NEW_YORK, NOT_A_TERMINAL, City
from kerbline.operators.rides import locate_events
from kerbline.operators.running import with_block, with_running_aggregate
from kerbline.sources.tables import read_events


def taxi_turnaround(events: DataFrame, city: City = NEW_YORK) -> DataFrame:
    """Return each airport drop-off with the wait time and terminal of the taxi's next pickup.

    Equivalent to an as-of join, but computed as a running minimum over each taxi's events in
    reverse time order. A heavily skewed taxi id is split across many tasks.
    """
    # Index terminals by name descending, the tie-break order for simultaneous pickups. Each pickup
    # is then encoded as a single integer that sorts by time, then terminal.
    terminals = sorted([*city.terminals, NOT_A_TERMINAL], reverse=True)
    terminal_index = (
        array_position(lit(terminals), city.terminal("cell_id")) - 1
    ).cast("int")
    encoded_pickup = when(
        col("is_start"), col("event_ms") * len(terminals) + col("terminal_number")
    )

    stops = (
        locate_events(events, city)
        .where(
            col("taxi_id").isNotNull() & (col("is_start") | city.is_terminal("cell_id"))
        )
        .select(
            "taxi_id",
            "is_start",
            unix_millis("event_time").alias("event_ms"),
            terminal_index.alias("terminal_number"),
        )
    )
    # Drop-offs sort first within a millisecond, so they match only strictly later pickups.
    reverse_order = [-col("event_ms"), col("is_start").cast("int")]
    stops = with_block(
        stops, ["taxi_id", *reverse_order], row_count=events.count() // 2
    )
    stops = stops.distinct().withColumn("pickup", encoded_pickup)
    stops_with_next = with_running_aggregate(
        stops, ["taxi_id"], reverse_order, F.min, "pickup", "next"
    )

    next_terminal_index = pmod("next", lit(len(terminals)))
    next_pickup_ms = call_function(
        "div", col("next") - next_terminal_index, lit(len(terminals))
    )
    return stops_with_next.where(~col("is_start")).select(
        "taxi_id",
        get(lit(terminals), col("terminal_number")).alias("terminal"),
        col("event_ms").alias("dropoff_ms"),
        (next_pickup_ms - col("event_ms")).alias("wait_ms"),
        get(lit(terminals), next_terminal_index.cast("int")).alias("next_terminal"),
    )


def terminal_taxi_turnaround(spark: SparkSession, tables: str) -> DataFrame:
    """Report how long taxis wait after an airport drop-off and where their next ride starts."""
    return taxi_turnaround(read_events(spark, tables))
