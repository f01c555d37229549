"""Partition the grid into dispatch districts so that most rides stay within one district.

Districts are rectangles, which keeps them contiguous and easy to describe to a dispatcher. They are
built top-down, like a decision tree: each pass scores all candidate splits of all current districts
in one aggregation over the routes, and collects only the best split per district.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.grid import Grid
from kerbline.operators.rides import count_rides_by_route
from kerbline.sources.tables import read_events
from kerbline.storage.scratch import checkpoint_to_parquet

# Minimum side length of a district after a split, about two kilometres on the default grid.
MIN_SIDE_CELLS = 16


class _Split(NamedTuple):
    """A boundary just before the grid column (`axis` 0) or row (`axis` 1) at index `line`.

    The whole grid is district 1, and splitting district n produces districts 2n and 2n + 1.
    """

    axis: int
    line: int


def build_districts(
    events: DataFrame,
    containment: float = 0.6,
    min_share: float = 0.02,
    balance: float = 0.2,
    city: City = NEW_YORK,
) -> DataFrame:
    """Return each cell's `district_id`, ride count and number of rides ending in the same district.

    Districts are split along the boundaries that rides cross least, as long as the fraction
    `containment` of all rides stays within a district and each district retains `min_share` of all
    ride endpoints. A split leaves at least the fraction `balance` of the traffic on each side.

    `district_containment` is the fraction of a district's rides that end in it. `chance_containment`
    is the expected fraction if destinations were independent of origins; if the two are close, the
    district is not a meaningful cluster.
    """
    if not 0.02 <= min_share <= 0.5:
        raise ValueError(
            "min_share must be from 0.02, which allows 50 districts, to 0.5"
        )
    grid = city.grid
    routes = checkpoint_to_parquet(count_rides_by_route(events, city))
    (total_rides,) = routes.agg(coalesce(F.sum("ride_count"), lit(0))).first()

    splits: dict[int, _Split] = {}
    crossing_budget = (1 - containment) * total_rides
    while candidates := _find_best_splits(
        routes, splits, crossing_budget, 2 * total_rides * min_share, balance, grid
    ):
        for candidate in candidates:
            if candidate.crossing <= crossing_budget:
                splits[candidate.district] = _Split(candidate.axis, candidate.line)
                crossing_budget -= candidate.crossing

    children = {
        child for district in splits for child in (2 * district, 2 * district + 1)
    }
    leaves = lit(sorted(({1} | children) - set(splits))).cast("array<bigint>")
    cells = events.sparkSession.range(grid.size).select(
        col("id").cast("int").alias("cell_id")
    )

    def get_district_id(cell: str) -> Column:
        return array_position(leaves, _district_id(cell, splits, grid)).cast("int")

    is_internal = get_district_id("start_cell") == get_district_id("end_cell")
    ride_counts = routes.groupBy(col("start_cell").alias("cell_id")).agg(
        F.sum("ride_count").alias("ride_count"),
        F.sum(when(is_internal, col("ride_count"))).alias("internal_rides"),
    )
    flows = routes.select(
        get_district_id("start_cell"), get_district_id("end_cell"), "ride_count"
    )
    return (
        cells.withColumn("district_id", get_district_id("cell_id"))
        .join(
            _compute_containment(flows.toDF("origin", "destination", "n"), total_rides),
            "district_id",
            "left",
        )
        .join(ride_counts, "cell_id", "left")
        .fillna(0, ["ride_count", "internal_rides"])
    )


def _compute_containment(flows: DataFrame, total_rides: int) -> DataFrame:
    """Compute each district's observed containment and the containment expected by chance."""
    is_origin, is_destination = (
        col(name) == col("district_id") for name in ("origin", "destination")
    )

    def count_rides(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    endpoint_districts = explode(array_distinct(array("origin", "destination")))
    return (
        flows.withColumn("district_id", endpoint_districts)
        .groupBy("district_id")
        .agg(
            try_divide(
                count_rides(is_origin & is_destination), count_rides(is_origin)
            ).alias("district_containment"),
            try_divide(count_rides(is_destination), lit(total_rides)).alias(
                "chance_containment"
            ),
        )
    )


def _district_id(
    cell: str, splits: dict[int, _Split], grid: Grid, node: int = 1
) -> Column:
    if node not in splits:
        return lit(node).cast("bigint")
    position = (grid.x, grid.y)[splits[node].axis](cell)
    return when(
        position < splits[node].line, _district_id(cell, splits, grid, 2 * node)
    ).otherwise(_district_id(cell, splits, grid, 2 * node + 1))


def _find_best_splits(
    routes: DataFrame,
    splits: dict[int, _Split],
    crossing_budget: float,
    min_endpoints: float,
    balance: float,
    grid: Grid,
) -> list[Row]:
    """Return the best valid split of each district that has one, sorted best first.

    Splits are ranked by the number of crossing rides relative to the number expected by chance,
    given the traffic on each side (Shi and Malik, "Normalized cuts and image segmentation", 2000).
    """
    endpoints = [
        struct(
            lit(axis), bound_fn(coord_fn("start_cell"), coord_fn("end_cell")), lit(sign)
        )
        for axis, coord_fn in enumerate((grid.x, grid.y))
        for bound_fn, sign in ((least, 1), (greatest, -1))
    ]
    # Sweep line per axis: a ride crosses every boundary between its lower and upper endpoint.
    position, line = col("at"), col("line")
    axis_window = Window.partitionBy("district", "axis")
    running_window = axis_window.orderBy(position)
    crossing = col("crossing")
    ends_before = col("ends_before")
    ends_after = col("ends_after")
    min_width = least(
        line - F.min(position).over(axis_window),
        F.max(position).over(axis_window) + 1 - line,
    )
    best_splits = (
        routes.withColumn("district", _district_id("start_cell", splits, grid))
        .where(col("district") == _district_id("end_cell", splits, grid))
        .select(
            "district",
            "ride_count",
            inline(array(*endpoints)).alias("axis", "at", "sign"),
        )
        .groupBy("district", "axis", position)
        .agg(
            F.sum("ride_count").alias("ends"),
            F.sum(col("ride_count") * col("sign")).alias("opened"),
        )
        .withColumn("line", ceil((position + lead(position).over(running_window)) / 2))
        .withColumn("crossing", F.sum("opened").over(running_window))
        .withColumn("ends_before", F.sum("ends").over(running_window))
        .withColumn("ends_after", F.sum("ends").over(axis_window) - ends_before)
        .withColumn("is_wide", min_width >= MIN_SIDE_CELLS)
        .where(
            col("is_wide")
            & (crossing <= crossing_budget)
            & (least(ends_before, ends_after) >= min_endpoints)
        )
        .where(least(ends_before, ends_after) >= balance * (ends_before + ends_after))
        .withColumn("ratio", crossing / ends_before + crossing / ends_after)
        .groupBy("district")
        .agg(F.min(struct("ratio", "crossing", "axis", "line")).alias("cut"))
        .select("cut.*", "district")
    )
    return sorted(best_splits.collect())


def flow_districts(spark: SparkSession, tables: str) -> DataFrame:
    """Partition the grid into dispatch districts so most rides start and end in the same one."""
    return build_districts(read_events(spark, tables))
