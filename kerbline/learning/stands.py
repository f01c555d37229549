"""Place taxi stands with weighted k-means so that pickups are close to their nearest stand."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc

from kerbline.city import NEW_YORK, City
from kerbline.learning.k_means import Clustering, KMeans
from kerbline.operators.rides import locate_grid_events
from kerbline.sources.tables import read_events
from kerbline.storage.scratch import checkpoint_to_parquet

STAND_SCHEMA = "stand_id int, lon double, lat double, pickup_count bigint"
# Side length of a square block, in cells. Centroids are initialised in the densest blocks.
SEED_BLOCK_SIZE = 10


def place_stands(
    events: DataFrame,
    num_stands: int = 50,
    tolerance: float = 0.009,
    city: City = NEW_YORK,
) -> DataFrame:
    """Return stand locations, numbered by longitude and latitude, with their pickup counts.

    Each pickup counts towards its nearest stand. K-means stops when another iteration would reduce
    the sum of squared distances by a fraction of at most `tolerance`. Pickups are scanned once and
    aggregated to distinct points, and most iterations run on one weighted point per cell. The
    final cost never exceeds that of the initial centroids in the densest blocks.
    """
    position = array("lon", "lat").cast("array<double>").alias("position")
    pickups = locate_grid_events(events, city).where("is_start")
    points = checkpoint_to_parquet(
        pickups.groupBy("cell_id", position).agg(count("*").alias("weight"))
    )
    cells = checkpoint_to_parquet(
        points.groupBy("cell_id").agg(
            _weighted_mean_position().alias("position"), F.sum("weight").alias("weight")
        )
    )
    initial_centroids = _densest_block_centroids(cells, num_stands, city)
    if not len(initial_centroids):
        return events.sparkSession.createDataFrame([], STAND_SCHEMA)

    def has_converged(current: Clustering, updated: Clustering) -> bool:
        return current.cost - updated.cost <= tolerance * current.cost

    metres_per_degree = np.array([city.metres_per_lon, city.metres_per_lat])
    k_means = KMeans(points, num_stands, metres_per_degree)
    best = k_means.fit(
        KMeans(cells, num_stands, metres_per_degree)
        .fit(initial_centroids, has_converged)
        .means,
        has_converged,
    )
    if best.cost > k_means.measure(initial_centroids).cost:
        best = k_means.fit(initial_centroids, has_converged)

    stand_ids = np.arange(1, len(best.centres) + 1, dtype=np.int32)
    columns = [stand_ids, *best.centres.T, best.weights.astype(np.int64)]
    result = pa.table(columns, names=["stand_id", "lon", "lat", "pickup_count"])
    return events.sparkSession.createDataFrame(result, STAND_SCHEMA)


def _weighted_mean_position() -> Column:
    weight = col("weight")
    return array(
        *[F.sum(col("position")[axis] * weight) / F.sum(weight) for axis in (0, 1)]
    )


def _densest_block_centroids(
    cells: DataFrame, num_blocks: int, city: City
) -> np.ndarray:
    """Return the pickup centroids of the top `num_blocks` blocks by pickup count."""
    blocks = cells.groupBy(
        city.grid.block_y("cell_id", SEED_BLOCK_SIZE).alias("block_y"),
        city.grid.block_x("cell_id", SEED_BLOCK_SIZE).alias("block_x"),
    ).agg(F.sum("weight").alias("pickups"), _weighted_mean_position().alias("mean"))
    densest_blocks = blocks.orderBy(desc("pickups"), "block_y", "block_x").limit(
        num_blocks
    )
    return np.array([row.mean for row in densest_blocks.collect()])


def pickup_stand_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Place fifty taxi stands so that pickups are close to their nearest stand."""
    return place_stands(read_events(spark, tables))
