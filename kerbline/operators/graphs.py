"""Graph algorithms implemented as iterative joins and aggregations.

Edges stay distributed throughout. Reliable checkpoints truncate the lineage, so losing an executor
costs at most the iterations since the last checkpoint. Every algorithm runs to convergence.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from kerbline.cluster import get_core_count
from kerbline.storage.scratch import cached, checkpoint_to_parquet

# Narrow numeric tables are broadcast up to this many rows. Larger ones are shuffled.
MAX_BROADCAST_ROWS = 2_000_000
STEPS_PER_CHECKPOINT = 6

# Virtual node for PageRank teleports. Its self-loop keeps the iteration from oscillating.
_HUB_NODE = -1
_HUB_SELF_LOOP_PROBABILITY = 0.5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for every `node` in the undirected edges (`a`, `b`).

    In each iteration, every node is relabelled to the lowest-hashing node among itself and its
    neighbours, and nodes with the same label are merged. Reseeding the hash each time shrinks even
    a long chain by a constant factor, so the number of iterations is logarithmic (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). On alternate iterations, leaf
    nodes take their neighbour's ID regardless of hash, collapsing a star of any size in one step.
    """
    label_mappings = []
    edges = checkpoint_to_parquet(edges)
    endpoints = stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    for iteration in itertools.count():
        min_endpoint = least(
            *[
                struct(
                    xxhash64(endpoint, lit(iteration)).alias("hash"),
                    col(endpoint).alias("name"),
                )
                for endpoint in ("a", "b")
            ]
        )
        should_merge_leaf = (count("*") == 1) & lit(iteration % 2 == 1)
        label = when(should_merge_leaf, F.min("neighbour")).otherwise(
            F.min("lowest")["name"]
        )
        mapping = checkpoint_to_parquet(
            edges.select(min_endpoint.alias("lowest"), endpoints)
            .groupBy("node")
            .agg(label.alias("component"))
        )
        label_mappings.append(mapping)
        edges = checkpoint_to_parquet(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .where(col("new_a") != col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def page_rank(
    edges: DataFrame, max_nodes: int, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank `score` of every `node` in the edges (`source`, `target`, `weight`).

    Node IDs are non-negative, and there are at most `max_nodes` nodes. Each score has a relative
    error of at most `tolerance`: if no node's visits change in an iteration by more than some
    fraction of its teleport contribution, then all are within that fraction of the solution.
    """
    edges = checkpoint_to_parquet(edges)
    self_loop_weight = when(col("source") == col("target"), col("weight")).otherwise(0)
    nodes = checkpoint_to_parquet(
        edges.select(
            col("source").alias("node"), "weight", self_loop_weight.alias("looping")
        )
        .union(edges.select("target", lit(None), lit(None)))
        .groupBy("node")
        .agg(F.sum("weight").alias("exits"), F.sum("looping").alias("looping"))
        .withColumn("looping", coalesce(col("looping") / col("exits"), lit(0)))
        .withColumn("leaving", 1 - damping * col("looping"))
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.select("node", lit(1.0).alias("score"))
    hub_to_node_prob = (1 - _HUB_SELF_LOOP_PROBABILITY) / node_count
    transitions = _partition_by_target(
        _build_transitions(edges, nodes, max_nodes, damping, hub_to_node_prob)
    )

    def update_ranks(current: DataFrame) -> DataFrame:
        source_ranks = _broadcast_if_small(
            current.select(col("node").alias("source"), "visits"), max_nodes
        )
        previous_rank = F.max(when(col("source") == col("target"), col("visits")))
        return (
            transitions.join(source_ranks, "source")
            .groupBy(col("target").alias("node"))
            .agg(
                F.sum(col("visits") * col("chance")).alias("visits"),
                previous_rank.alias("before"),
            )
        )

    ranks = nodes.select("node", lit(1.0).alias("visits"))
    max_delta, hub_rank = math.inf, 0.0
    with cached(transitions):
        # Normalising the scores to sum to 1 can double their error.
        while max_delta > hub_rank * hub_to_node_prob * tolerance / (2 + tolerance):
            for _ in range(STEPS_PER_CHECKPOINT):
                ranks = update_ranks(ranks)
            ranks = checkpoint_to_parquet(ranks)
            max_delta, hub_rank = ranks.agg(
                F.max(F.abs(col("visits") - col("before"))),
                F.max(when(col("node") == _HUB_NODE, col("before"))),
            ).first()
    raw_scores = ranks.join(nodes, "node").withColumn(
        "time", col("visits") / col("leaving")
    )
    (total,) = raw_scores.agg(F.sum("time")).first()
    return raw_scores.select("node", (col("time") / total).alias("score"))


def _build_transitions(
    edges: DataFrame,
    nodes: DataFrame,
    max_nodes: int,
    damping: float,
    hub_to_node_prob: float,
) -> DataFrame:
    """Build the transition probabilities (`chance`) from `source` to `target`.

    Teleports and transitions out of dangling nodes go through a virtual hub node, which keeps the
    other scores proportional and makes each iteration a single join and sum. Input self-loops are
    dropped because they slow convergence and their effect can be recovered from `leaving`.
    """
    edge_prob = damping * col("weight") / col("exits") / col("leaving")
    teleport_prob = when(col("exits").isNull(), 1.0).otherwise(
        (1 - damping) / col("leaving")
    )
    hub = lit(_HUB_NODE)
    return (
        edges.where(col("source") != col("target"))
        .join(_broadcast_if_small(nodes, max_nodes), col("source") == col("node"))
        .select("source", "target", edge_prob.alias("chance"))
        .union(nodes.select("node", hub, teleport_prob))
        .union(nodes.select(hub, "node", lit(hub_to_node_prob)))
        # Zero-probability self-loops let each iteration read a node's previous value.
        .union(nodes.select("node", "node", lit(0.0)))
        .union(
            edges.sparkSession.range(1, numPartitions=1).select(
                hub, hub, lit(_HUB_SELF_LOOP_PROBABILITY)
            )
        )
    )


def shortest_paths(edges: DataFrame, origins: DataFrame, max_rows: int) -> DataFrame:
    """Compute the minimum `cost` from each `origin`'s starting `node` to every reachable node.

    Edges have a `source`, a `target` and a positive integer `cost`. `max_rows` is an upper bound on
    the result size. Each iteration extends only the paths that improved in the previous one, until
    none improves.
    """
    edges = checkpoint_to_parquet(edges)
    nodes = (
        edges.select(col("target").alias("node"))
        .union(origins.select("node"))
        .distinct()
    )
    self_loops = nodes.select("node", "node", lit(0))
    transitions = _partition_by_target(
        edges.toDF("source", "target", "toll").union(self_loops)
    )
    is_self_loop = col("toll") == 0
    # Self-loops carry every path forward. Paths that just improved also follow outgoing edges.
    self_loop_flags = when(col("improved"), lit([True, False])).otherwise(lit([True]))

    def relax_edges(current: DataFrame) -> DataFrame:
        candidates = _broadcast_if_small(
            current.withColumn("stays", explode(self_loop_flags)), 2 * max_rows
        )
        min_cost = F.min(col("cost") + col("toll"))
        previous_cost = F.min(when(is_self_loop, col("cost")))
        return (
            transitions.join(
                candidates,
                (col("source") == col("node")) & (is_self_loop == col("stays")),
            )
            .groupBy("origin", col("target").alias("node"))
            .agg(
                min_cost.alias("cost"),
                (~min_cost.eqNullSafe(previous_cost)).alias("improved"),
            )
        )

    paths = origins.withColumns({"cost": lit(0).cast("bigint"), "improved": lit(True)})
    with cached(transitions):
        while not paths.where("improved").isEmpty():
            for _ in range(STEPS_PER_CHECKPOINT):
                paths = relax_edges(paths)
            paths = checkpoint_to_parquet(paths)
    return paths.drop("improved")


def _partition_by_target(edges: DataFrame) -> DataFrame:
    """Repartition edges by `target` so that each iteration aggregates without a shuffle."""
    return edges.repartition(get_core_count(edges.sparkSession), "target")


def _broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df
