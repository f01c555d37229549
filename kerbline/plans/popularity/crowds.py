"""Detect crowds by aggregating cell counts across consecutive windows and adjacent cells."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from kerbline.city import NEW_YORK, City
from kerbline.functions.grid import offsets
from kerbline.operators.graphs import connected_components
from kerbline.operators.windows import SLIDING_QUARTER_HOUR, WindowConfig
from kerbline.plans.popularity.places import (
    CELL_SERIES_KEY,
    POPULARITY_THRESHOLD,
    SNAPSHOT_KEY,
    count_cells,
)
from kerbline.sources.tables import read_events
from kerbline.storage.scratch import checkpoint_to_parquet


def find_episodes(
    events: DataFrame,
    threshold: int = POPULARITY_THRESHOLD,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    city: City = NEW_YORK,
) -> DataFrame:
    """Return each cell's runs of consecutive popular windows, with their length and earliest peak."""
    peak = F.max(struct("ride_count", (-col("window_end_ms")).alias("earliness")))
    return (
        _sessionize_popular_windows(events, threshold, windows, city)
        .groupBy(*CELL_SERIES_KEY, "first_end_ms")
        .agg(
            F.max("window_end_ms").alias("last_end_ms"),
            count("*").alias("window_count"),
            peak["ride_count"].alias("peak_count"),
            (-peak["earliness"]).alias("peak_end_ms"),
        )
    )


def find_neighbourhoods(
    events: DataFrame,
    threshold: int = POPULARITY_THRESHOLD,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    city: City = NEW_YORK,
) -> DataFrame:
    """Return the non-empty cells whose 3x3 neighbourhood has at least `threshold` events.

    Each window's cells are indexed in row-major order, with padding after each row to prevent
    wraparound. A neighbourhood is then three range frames, which avoids exploding or joining counts.
    """
    stride = city.grid.columns + 1
    position = city.grid.x("cell_id") + city.grid.y("cell_id").cast("bigint") * stride
    position_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy("position")
    above_count, same_row_count, below_count = (
        coalesce(
            F.sum("ride_count").over(
                position_window.rangeBetween(offset - 1, offset + 1)
            ),
            lit(0),
        )
        for offset in (-stride, 0, stride)
    )
    return (
        count_cells(events, windows, city, layout=SNAPSHOT_KEY)
        .withColumn("position", position)
        .withColumn("nearby_count", above_count + same_row_count + below_count)
        .where(col("nearby_count") >= threshold)
        .select(*CELL_SERIES_KEY, "window_end_ms", "ride_count", "nearby_count")
    )


def find_regions(
    events: DataFrame,
    threshold: int = POPULARITY_THRESHOLD,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    city: City = NEW_YORK,
) -> DataFrame:
    """Merge popular places adjacent in space and time into regions, with their extent and peak.

    Graph nodes are episodes rather than single windows, so a cell that is popular for weeks is one
    node. Episodes in neighbouring cells are connected if and only if the later one starts during or
    immediately after the other, so only each episode's first window is probed for neighbours.
    """
    first_pane = floor(col("first_end_ms") / windows.pane_ms)
    episode_id = (first_pane * city.grid.size + col("cell_id")) * 2 + col(
        "is_start"
    ).cast("int")
    hotspots = checkpoint_to_parquet(
        _sessionize_popular_windows(events, threshold, windows, city).withColumn(
            "node", episode_id
        )
    )

    window_end = col("window_end_ms")
    probes = (
        hotspots.where(window_end == col("first_end_ms"))
        .select("*", offsets(1, 1))
        .select(
            col("node").alias("a"),
            "is_start",
            city.grid.shifted("cell_id", col("dx"), col("dy")).alias("cell_id"),
            explode(array(window_end, window_end - windows.slide_ms)).alias(
                "window_end_ms"
            ),
        )
    )
    edges = (
        probes.join(hotspots, [*CELL_SERIES_KEY, "window_end_ms"])
        .select("a", col("node").alias("b"))
        .where(col("a") != col("b"))
    )
    return (
        hotspots.join(connected_components(edges), "node", "left")
        .groupBy("is_start", coalesce("component", "node").alias("region"))
        .agg(
            F.min(window_end).alias("first_end_ms"),
            min_by("cell_id", "node").alias("first_cell"),
            F.max(window_end).alias("last_end_ms"),
            count("*").alias("spot_count"),
            count_distinct("cell_id").alias("cell_count"),
            F.max("ride_count").alias("peak_count"),
        )
        .drop("region")
    )


def _sessionize_popular_windows(
    events: DataFrame, threshold: int, windows: WindowConfig, city: City
) -> DataFrame:
    """Return each cell's popular windows, labelled with the `first_end_ms` of their episode."""
    window_end = col("window_end_ms")
    cell_window = Window.partitionBy(*CELL_SERIES_KEY).orderBy(window_end)
    is_episode_start = (
        ~lag(window_end).over(cell_window).eqNullSafe(window_end - windows.slide_ms)
    )
    return (
        count_cells(events, windows, city)
        .where(col("ride_count") >= threshold)
        .withColumn("first_end_ms", when(is_episode_start, window_end))
        .withColumn("first_end_ms", F.max("first_end_ms").over(cell_window))
    )


def popular_place_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the start, length and peak of each place's popularity episodes."""
    return find_episodes(read_events(spark, tables))


def popular_neighbourhoods(spark: SparkSession, tables: str) -> DataFrame:
    """Find crowds that span cell boundaries by summing counts over each cell and its neighbours."""
    return find_neighbourhoods(read_events(spark, tables))


def hotspot_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Merge popular places that are adjacent in space and time into hotspot regions."""
    return find_regions(read_events(spark, tables))
