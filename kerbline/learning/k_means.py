"""Lloyd's k-means with caller-supplied initial centroids.

MLlib's k-means doesn't accept custom initial centroids, which these jobs need to guarantee a result
no worse than their baseline. Points are rows of `position` (an array of doubles) and `weight`. They
stay distributed: in each pass, a task returns only one set of partial sums per centroid.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from kerbline.cluster import get_core_count

TASKS_PER_CORE = 4


@dataclass(frozen=True)
class Clustering:
    """Centroids in lexicographic order, with the total `weights` and `means` of their clusters.

    `cost` is the weighted sum of squared distances from points to their centroids. `moved` is the
    total weight of the points reassigned to another cluster in the latest iteration.
    """

    centres: np.ndarray
    weights: np.ndarray
    means: np.ndarray
    cost: float
    moved: float


ConvergenceCheck = Callable[[Clustering, Clustering], bool]


@dataclass(frozen=True)
class KMeans:
    """Groups `points` into `k` clusters, multiplying each axis by its `scale` to compute distances."""

    points: DataFrame
    k: int
    scale: np.ndarray

    def fit(
        self, initial_centroids: np.ndarray, has_converged: ConvergenceCheck
    ) -> Clustering:
        """Return `current` once `has_converged(current, candidate)` holds or the cost stops falling.

        The result has `k` non-empty clusters, or one per distinct point if there are fewer. The cost
        never increases between iterations.
        """
        current = self._filled(self.measure(initial_centroids))
        while True:
            candidate = self.measure(current.means, came_from=current.centres)
            if candidate.cost >= current.cost or has_converged(current, candidate):
                return current
            current = self._filled(candidate)

    def measure(
        self, centroids: np.ndarray, came_from: np.ndarray | None = None
    ) -> Clustering:
        """Compute cluster statistics in one pass over the points, dropping empty clusters."""
        order = np.lexsort(centroids.T[::-1])
        centroids, scale = centroids[order], self.scale
        previous_centroids = None if came_from is None else came_from[order]
        num_stats = 3 + centroids.shape[1]

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), num_stats))
            for batch in filter(len, batches):
                points = _to_matrix(batch["position"])
                weights = batch["weight"].to_numpy()
                assignments, sq_distances = _find_nearest_centroids(
                    points, centroids, scale
                )
                reassigned = (
                    0
                    if previous_centroids is None
                    else _find_nearest_centroids(points, previous_centroids, scale)[0]
                    != assignments
                )
                for stat_index, values in enumerate(
                    [1, sq_distances, reassigned, *(points - centroids[assignments]).T]
                ):
                    sums[:, stat_index] += np.bincount(
                        assignments, weights * values, len(centroids)
                    )
            yield pa.record_batch({"sums": [sums.ravel()]})

        # Each task returns one small matrix, and the number of tasks is bounded by the core count.
        max_tasks = TASKS_PER_CORE * get_core_count(self.points.sparkSession)
        points = self.points.select("position", "weight").coalesce(max_tasks)
        partial_sums = points.mapInArrow(
            compute_partial_sums, "sums array<double>"
        ).collect()
        sums = np.sum([row.sums for row in partial_sums], axis=0).reshape(
            len(centroids), num_stats
        )
        centroids, sums = centroids[sums[:, 0] > 0], sums[sums[:, 0] > 0]
        means = centroids + sums[:, 3:] / sums[:, :1]
        return Clustering(
            centroids, sums[:, 0], means, sums[:, 1].sum(), sums[:, 2].sum()
        )

    def nearest(self, centroids: np.ndarray) -> Column:
        """Return each point's nearest `centre` index (lowest on a tie) and `squared` distance."""
        scale = self.scale

        @arrow_udf("centre bigint, squared double")
        def find_nearest(positions: pa.Array) -> pa.Array:
            indices_and_distances = _find_nearest_centroids(
                _to_matrix(positions), centroids, scale
            )
            return pa.StructArray.from_arrays(
                indices_and_distances, ["centre", "squared"]
            )

        return find_nearest("position")

    def _filled(self, clustering: Clustering) -> Clustering:
        """Reseed missing centroids from the points that contribute most to the cost."""
        while len(clustering.centres) < self.k and clustering.cost > 0:
            highest_cost_points = (
                self.points.groupBy("position")
                .agg(F.sum("weight").alias("weight"))
                .withColumn(
                    "cost", col("weight") * self.nearest(clustering.centres)["squared"]
                )
                .orderBy(desc("cost"), "position")
                .limit(self.k - len(clustering.centres))
            )
            new_centroids = [row.position for row in highest_cost_points.collect()]
            clustering = self.measure(np.vstack([clustering.centres, new_centroids]))
        return clustering


def _to_matrix(positions: pa.Array) -> np.ndarray:
    return positions.flatten().to_numpy().reshape(len(positions), -1)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    coords_by_axis = np.ascontiguousarray(points.T)
    assignments = np.zeros(len(points), dtype=np.int64)
    min_sq_distances = np.full(len(points), np.inf)
    for index, centroid in enumerate(centroids):
        sq_distances = (
            ((coords_by_axis - centroid[:, None]) * scale[:, None]) ** 2
        ).sum(axis=0)
        assignments[sq_distances < min_sq_distances] = index
        np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
    return assignments, min_sq_distances
