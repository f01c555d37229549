"""Mix sources into a single training order whose proportions change over time.

Training runs from time 0 to 1. Each source has a target token count and a schedule: its relative
weight at evenly spaced times, linearly interpolated. The schedule's integral, scaled to the target,
is the source's cumulative token demand. Its documents are shuffled, concatenated and repeated for
each epoch, and each is scheduled when the demand reaches its midpoint. The epoch start offset in
the shuffled order is chosen so that the target ends between documents, not inside a long one.

Documents need `doc_id`, `source` and a `size` in tokens. A null source is treated as its own
source, and a null size as 0.
"""

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from kerbline.cluster import get_shuffle_partitions
from kerbline.llm.columns import evaluate_once, temp_column_name
from kerbline.operators.joins import join_lookup
from kerbline.storage.scratch import checkpoint_to_parquet

# Split each source into this many blocks per shuffle partition, so no task gets an entire source.
BLOCKS_PER_PARTITION = 4
# Number of leading shuffle-hash bits. Epochs can start wherever this prefix changes.
START_BITS = 5
# The (weight, schedule) pairs that `build_round_robin_recipe` cycles through.
DEFAULT_WEIGHT_SCHEDULES = (
    (1.0, (3.0, 2.0, 1.0)),
    (2.0, (1.0, 1.0, 1.0)),
    (3.0, (1.0, 2.0, 3.0)),
)


def build_round_robin_recipe(docs: DataFrame) -> DataFrame:
    """Build a default recipe that assigns weights 1, 2, 3, 1, ... to sources in name order.

    The lowest-weight sources ramp down during training and the highest-weight ones ramp up. The
    null source sorts last.
    """
    presets = array(
        *[
            struct(lit(weight).alias("weight"), lit(list(schedule)).alias("schedule"))
            for weight, schedule in DEFAULT_WEIGHT_SCHEDULES
        ]
    )
    # Sources can be high-cardinality (e.g. web hosts), so avoid numbering them in a global window.
    sources = checkpoint_to_parquet(
        docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    )
    preset = presets[col("sequence_number") % len(DEFAULT_WEIGHT_SCHEDULES)]
    return (
        with_sequence_number(sources)
        .withColumn("kind", preset)
        .select("source", "kind.*")
    )


def assign_positions(
    docs: DataFrame,
    recipe: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, the source's `target`, the document's `positions` and the tokens `taken`.

    `recipe` has one row per `source`, with its `weight` and `schedule`. The mix contains `budget`
    times the tokens in `docs`, allocated by weight. Each source is capped at `max_epochs` times
    its size, and the excess is redistributed to the others. Documents are never truncated, so a
    source misses its target by at most half a document, and usually by far less. `positions` holds
    one training time per sampled copy.

    Documents of size 0 and sources without a positive weight are never sampled. A schedule that is
    null, has fewer than two values or has zero area is treated as constant. Duplicate rows count
    as separate documents. The result depends on `seed` and not on partitioning, except that rows
    with the same source, id and size may swap positions. Empty input gives empty output. Existing
    columns with the same names are overwritten, and all others pass through.
    """
    key_col = temp_column_name()
    plan_col = temp_column_name()
    offset_col = temp_column_name()
    size = coalesce(col("size").cast("bigint"), lit(0))
    shuffle_hash = xxhash64("doc_id", lit(seed))
    min_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    block_bits = max(math.ceil(math.log2(min_blocks)), START_BITS)
    # A struct makes the join key null-safe: unlike plain columns, null fields match each other.
    block_key = struct(
        struct("source").alias("of"),
        shiftright(shuffle_hash, 64 - block_bits).alias("at"),
    )

    blocks = checkpoint_to_parquet(
        docs.groupBy(block_key.alias("block")).agg(F.sum(size).alias("tokens"))
    )
    source_sizes = blocks.groupBy(col("block.of").alias("of")).agg(
        F.sum("tokens").alias("source_size")
    )
    sources = _with_targets(
        source_sizes.join(_clean_recipe(recipe), "of", "left"), budget, max_epochs
    )
    block_plans = checkpoint_to_parquet(
        _with_block_offsets(blocks, _with_demand(sources), block_bits).select(
            col("block").alias(key_col),
            struct("opening", "source_size", "target", "rates", "demand").alias(
                plan_col
            ),
        )
    )

    plan = col(plan_col)
    midpoint = plan["opening"] + col(offset_col) + size / 2
    midpoints = array(
        *[midpoint + epoch * plan["source_size"] for epoch in range(max_epochs)]
    )
    sampled_midpoints = F.filter(
        midpoints, lambda tokens: (size > 0) & (tokens < plan["target"])
    )
    return (
        join_lookup(
            docs.withColumn(key_col, block_key), block_plans, [key_col], "inner"
        )
        .withColumn(
            offset_col,
            F.sum(size).over(
                _cumulative_window(key_col, shuffle_hash, col("doc_id"), size)
            )
            - size,
        )
        .withColumns(
            {
                "source_size": plan["source_size"],
                "target": plan["target"],
                "taken": size * F.size(sampled_midpoints),
                "positions": transform(
                    sampled_midpoints, lambda tokens: _time_at_demand(tokens, plan)
                ),
            }
        )
        .drop(key_col, plan_col, offset_col)
    )


def build_training_order(positioned_docs: DataFrame) -> DataFrame:
    """Return one row per sampled copy, with `epoch` and `position`, globally sorted by position.

    Ties are broken by `doc_id`. Once written, the files in part-number order form the training
    sequence.
    """
    epoch_col = temp_column_name()
    position_col = temp_column_name()
    return (
        positioned_docs.select(
            "*", posexplode("positions").alias(epoch_col, position_col)
        )
        .withColumns({"epoch": col(epoch_col), "position": col(position_col)})
        .drop("positions", epoch_col, position_col)
        .orderBy("position", "doc_id", "epoch")
    )


def with_sequence_number(df: DataFrame) -> DataFrame:
    """Add a zero-based `sequence_number` to a training order read back from Parquet.

    Spark does not guarantee file read order, so the number is derived from the file name and row
    index. It is null for rows that are not read directly from such files.
    """
    file_col = temp_column_name()
    index_col = temp_column_name()
    offset_col = temp_column_name()
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.withColumns(
            {file_col: metadata["file_path"], index_col: metadata["row_index"]}
        )
    except AnalysisException:
        return df.withColumn("sequence_number", lit(None).cast("bigint"))
    # Sort numerically, as part numbers can exceed their padding: part-100000 follows part-99999.
    part_number = regexp_extract(file_col, r"/part-(\d+)[^/]*$", 1).try_cast("bigint")
    preceding_rows = F.sum("count").over(
        Window.orderBy(part_number, length(file_col), file_col)
    ) - col("count")
    file_offsets = checkpoint_to_parquet(
        indexed_df.groupBy(file_col)
        .count()
        .select(file_col, preceding_rows.alias(offset_col))
    )
    return (
        join_lookup(indexed_df, file_offsets, [file_col], "inner")
        .withColumn("sequence_number", col(offset_col) + col(index_col))
        .drop(file_col, index_col, offset_col)
    )


def _cumulative_window(partition_col: str, *order_cols: Column) -> Window:
    return (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _clean_recipe(recipe: DataFrame) -> DataFrame:
    """Sanitise weights and schedules, and deduplicate by source, keeping the highest weight."""
    schedule = transform(
        col("schedule").cast("array<double>"), lambda x: greatest(x, lit(0))
    )
    is_valid = (F.size(schedule) > 1) & (array_max(schedule) > 0)
    entry = struct(
        greatest(col("weight").cast("double"), lit(0)).alias("weight"),
        when(is_valid, schedule).otherwise(lit([1.0, 1.0])).alias("schedule"),
    )
    entries = recipe.groupBy(struct("source").alias("of")).agg(
        F.max(entry).alias("entry")
    )
    return entries.select("of", "entry.*")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target`, allocating the token budget by weighted water-filling with per-source caps."""
    sources = checkpoint_to_parquet(sources.fillna(0.0, "weight"))
    weight = col("weight")
    cap = max_epochs * col("source_size")
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight >= cap
        total_tokens, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * tokens_per_weight, cap))
        tokens_per_weight = (budget * total_tokens - capped_tokens) / uncapped_weight
        prev_num_capped = num_capped


def _with_demand(sources: DataFrame) -> DataFrame:
    """Add the cumulative `demand` and the `rates` (tokens per segment) at each schedule point."""
    schedule = col("schedule")

    def integrate_up_to(value: Column, index: Column) -> Column:
        total = aggregate(
            F.slice(schedule, 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return total - (schedule[0] + value) / 2

    scale = col("target") / element_at("areas", -1)
    return sources.withColumn(
        "areas", transform(schedule, integrate_up_to)
    ).withColumns(
        {
            "rates": transform(schedule, lambda value: value * scale),
            "demand": transform("areas", lambda area: area * scale),
        }
    )


def _with_block_offsets(
    blocks: DataFrame, sources: DataFrame, block_bits: int
) -> DataFrame:
    """Join each block to its source and add `opening`, its token offset within an epoch.

    A source's blocks form a circular sequence with a few candidate start boundaries (`edges`).
    Epochs start at the one that puts the end of the target closest to a boundary, since no
    document spans a boundary.
    """
    preceding_tokens = F.sum("tokens").over(_cumulative_window("of", col("at"))) - col(
        "tokens"
    )
    block_offsets = blocks.select("*", "block.*").withColumn(
        "opening", preceding_tokens
    )
    boundaries = (
        block_offsets.groupBy("of", shiftright("at", block_bits - START_BITS))
        .agg(F.min("opening").alias("edge"))
        .groupBy("of")
        .agg(collect_list("edge").alias("edges"))
    )
    epoch_size = greatest("source_size", lit(1))

    def score_start(start: Column) -> Column:
        overshoots = transform(
            "edges", lambda boundary: pmod(start - boundary + col("target"), epoch_size)
        )
        min_distance = array_min(
            transform(overshoots, lambda tokens: least(tokens, epoch_size - tokens))
        )
        return struct(F.round(min_distance).alias("miss"), start.alias("start"))

    best_start = array_min(transform("edges", score_start))["start"]
    sources_with_start = sources.join(boundaries, "of").withColumn("start", best_start)
    return block_offsets.join(sources_with_start, "of").withColumn(
        "opening", pmod(col("opening") - col("start"), epoch_size)
    )


def _time_at_demand(tokens: Column, plan: Column) -> Column:
    """Return the time when the source's piecewise-quadratic cumulative demand reaches `tokens`."""
    demand, rates = plan["demand"], plan["rates"]
    num_segments = F.size(demand) - 1

    def solve_in_segment(segment: Column) -> Column:
        remaining = tokens - demand[segment]
        rate = rates[segment]
        slope = rates[segment + 1] - rate
        final_rate = sqrt(greatest(rate * rate + 2 * slope * remaining, lit(0)))
        return (
            segment + least(try_divide(2 * remaining, rate + final_rate), lit(1))
        ) / num_segments

    num_points_below = F.size(F.filter(demand, lambda cumulative: cumulative < tokens))
    return evaluate_once(least(num_points_below, num_segments) - 1, solve_in_segment)
