"""Exact set similarity join using recursive partitioning of the Jaccard metric space.

Pivots partition a region into Voronoi cells, and a set's home cell is that of its nearest pivot. By
the triangle inequality, a set within distance r of a member of another cell is at most 2r farther
from that cell's pivot than from its own. Sets inside this window are replicated to that cell and
flagged as `guest`. Each cell then becomes a region in which only pairs with at least one home
member need to be compared (Jacox and Samet, "Metric space similarity joins", 2008; Silva and Reed,
"Exploiting MapReduce-based similarity joins", 2012).

Cells are split recursively until they fit in one task. A cell that pivots no longer shrink is split
into task-sized tiles, so no task has to hold an entire large cluster of near-duplicates.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbline.operators.joins import join_skewed
from kerbline.storage.scratch import checkpoint_to_parquet

NUM_PIVOTS = 4
# Approximate limits on the number of sets and elements on each side of a tile.
MAX_LEAF_SETS = 256
MAX_LEAF_ELEMENTS = 1 << 19
# A cell is split again only if it holds at most this fraction of its region's members.
SPLIT_PROGRESS_RATIO = 0.6
_MATRIX_COLUMNS = 1 << 13


def all_links(
    members: DataFrame, sets: DataFrame, percent: int, leaf_sets: int = MAX_LEAF_SETS
) -> DataFrame:
    """Return all node pairs `a` < `b` within a region whose `similarity` is at least `percent`.

    `members` maps each `node` to a `region`, with a `centrality` used to pick the first pivot.
    `sets` holds each node's `size` and `elements`, excluding elements found in no other set.
    """
    leaves = [
        leaf
        for leaf, _ in _iter_partition_levels(
            members, sets, percent, leaf_sets, absorb=False
        )
    ]
    tiles = _build_tiles(_union_all(leaves), sets).groupBy("region", "row", "column")
    return tiles.applyInArrow(
        lambda tile: _compute_tile_links(percent, tile),
        "a bigint, b bigint, similarity double",
    ).distinct()


def spanning_links(
    members: DataFrame, sets: DataFrame, percent: int, leaf_sets: int = MAX_LEAF_SETS
) -> DataFrame:
    """Return far fewer pairs `a`, `b` than `all_links`, with the same connected components.

    Sets that match a region's first pivot are connected through it and are never compared with each
    other. This avoids quadratic cost on large clusters of near-duplicates.
    """
    leaves, pivot_links = zip(
        *_iter_partition_levels(members, sets, percent, leaf_sets, absorb=True)
    )
    tiles = _build_tiles(_union_all(leaves), sets).groupBy("region", "row", "column")
    forests = tiles.applyInArrow(
        lambda tile: _build_spanning_forest(_compute_tile_links(percent, tile)),
        "a bigint, b bigint",
    )
    return _union_all([forests, *pivot_links])


def _iter_partition_levels(
    members: DataFrame, sets: DataFrame, percent: int, leaf_sets: int, absorb: bool
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the leaf cell members and the links to first pivots at each recursion level."""
    members = members.withColumn("guest", lit(False))
    load = greatest(col("size") / MAX_LEAF_ELEMENTS, lit(1 / leaf_sets))
    should_split = (col("load") > 1) & (
        col("cell_members") <= SPLIT_PROGRESS_RATIO * col("members")
    )
    while True:
        assigned = checkpoint_to_parquet(
            _assign_to_cells(
                _with_pivot_distances(members, sets, percent), percent, absorb
            )
        )
        cell_stats = assigned.groupBy("region").agg(
            count("*").alias("cell_members"),
            F.sum(load).alias("load"),
            ceil(F.sum(when(~col("guest"), load))).alias("home_blocks"),
            ceil(F.sum(when(col("guest"), load).otherwise(0))).alias("guest_blocks"),
        )
        cells_with_pairs = cell_stats.where(
            (col("cell_members") > 1) & (col("home_blocks") > 0)
        )
        with_stats = checkpoint_to_parquet(
            join_skewed(assigned, cells_with_pairs, ["region"], "inner")
        )
        pivot_links = assigned.where(col("anchor") != col("node")).select(
            "anchor", "node"
        )
        yield with_stats.where(~should_split), pivot_links
        members = with_stats.where(should_split).select(
            "region", "node", "centrality", "guest"
        )
        if members.isEmpty():
            return


def _with_pivot_distances(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Add each member's `pivots`, nearest first, dropping single-member regions."""
    central_pivot = max_by("node", struct("centrality", "node"))
    sampled_pivots = [
        min_by("node", xxhash64("node", "region", lit(i))) for i in range(1, NUM_PIVOTS)
    ]
    pivots = (
        members.groupBy("region")
        .agg(
            count("*").alias("members"),
            bool_or("guest").alias("has_guests"),
            array_distinct(array(central_pivot, *sampled_pivots)).alias("chosen"),
        )
        .where(col("members") > 1)
        .select(
            "region",
            "members",
            "has_guests",
            posexplode("chosen").alias("cell", "node"),
        )
        .join(sets, "node")
        .withColumnsRenamed({name: f"pivot_{name}" for name in sets.columns})
    )
    overlap = col("overlap")
    union = col("size") + col("pivot_size") - col("overlap")
    pivot = struct(
        (1 - overlap / union).alias("distance"),
        "cell",
        when(100 * overlap >= percent * union, col("pivot_node")).alias("linked"),
    )
    return (
        join_skewed(members.join(sets, "node"), pivots, ["region"], "inner")
        .withColumn(
            "overlap", size(array_intersect("elements", "pivot_elements")).cast("long")
        )
        # If the aggregation reused the join's partitioning, Spark could not split skewed regions.
        .repartition("region", "node")
        .groupBy(
            "region", "node", "size", "centrality", "guest", "members", "has_guests"
        )
        .agg(sort_array(collect_list(pivot)).alias("pivots"))
    )


def _assign_to_cells(
    pivot_distances: DataFrame, percent: int, absorb: bool
) -> DataFrame:
    """Assign each member to its home cell and replicate it to cells whose window it falls in.

    The cells become the regions of the next level.
    """
    home = col("pivots")[0]
    # The epsilon stops rounding errors from excluding a set exactly on a window boundary.
    window_width = 2 * (100 - percent) / 100 + 1e-9
    first_pivot = F.filter("pivots", lambda pivot: pivot.cell == 0)[0]
    # Replicas are never compared with each other, so only absorb sets in regions without replicas.
    anchor = when(lit(absorb) & ~col("has_guests"), first_pivot.linked)

    def is_target_cell(pivot: Column) -> Column:
        # Two home members only need to be compared in one of their two cells.
        needed = col("guest") | (pivot.cell <= home.cell)
        return needed & (pivot.distance - home.distance <= window_width)

    return (
        pivot_distances.withColumns(
            {"anchor": anchor, "guest": col("guest") | anchor.isNotNull()}
        )
        .withColumn("cell", explode(F.filter("pivots", is_target_cell).cell))
        .select(
            xxhash64("region", "cell").alias("region"),
            (col("guest") | (col("cell") != home.cell)).alias("guest"),
            when(col("cell") == home.cell, col("anchor")).alias("anchor"),
            *["node", "size", "centrality", "members"],
        )
    )


def _build_tiles(leaves: DataFrame, sets: DataFrame) -> DataFrame:
    """Hash-partition each cell into blocks and pair each home block with itself and later blocks.

    Replica (`guest`) blocks are numbered after home blocks.
    """
    home_blocks = col("home_blocks")
    guest_blocks = col("guest_blocks")
    is_guest = col("guest")
    node_hash = xxhash64("node")
    block = when(is_guest, home_blocks + pmod(node_hash, guest_blocks)).otherwise(
        pmod(node_hash, home_blocks)
    )
    num_tiles = when(is_guest, home_blocks).otherwise(home_blocks + guest_blocks)
    return (
        leaves.select(
            "region", "node", block.alias("block"), num_tiles.alias("partners")
        )
        .join(sets, "node")
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"row": least("block", "other"), "column": greatest("block", "other")}
        )
        .drop("partners", "other")
    )


def _compute_tile_links(percent: int, tile: pa.Table) -> pa.Table:
    nodes, sizes, blocks = (tile[name].to_numpy() for name in ("node", "size", "block"))
    overlaps = _intersection_sizes(tile["elements"].combine_chunks())
    unions = sizes[:, None] + sizes - overlaps
    is_match = (100 * overlaps >= percent * unions) & (nodes[:, None] < nodes)
    if tile["row"][0] != tile["column"][0]:
        is_match &= blocks[:, None] != blocks
    a, b = np.nonzero(is_match)
    return pa.table(
        {"a": nodes[a], "b": nodes[b], "similarity": overlaps[a, b] / unions[a, b]}
    )


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices in column chunks."""
    set_ids = sets.value_parent_indices().to_numpy()
    elements, columns = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(elements), _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, len(elements) - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _build_spanning_forest(links: pa.Table) -> pa.Table:
    """Link each node in a tile's links to the minimum node of its connected component."""
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    a, b = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, endpoints, np.tile(np.minimum(roots[a], roots[b]), 2))
        roots = roots[roots]
    non_root = nodes[roots] != nodes
    return pa.table({"a": nodes[roots][non_root], "b": nodes[non_root]})


def _union_all(dfs: list[DataFrame] | tuple[DataFrame, ...]) -> DataFrame:
    return functools.reduce(DataFrame.union, dfs)
