"""Running sums, minima and maxima over sequences too large for a single task.

A window partitioned by key sorts all of that key's rows in one task. This module instead splits the
sequence into blocks of roughly equal size. Each block is aggregated, a prefix scan over those
aggregates gives each block's initial value, and all blocks are then processed in parallel.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, from_json, get, lit, when

from kerbline.cluster import get_shuffle_partitions

BLOCK_COLUMN = "block"
# Target number of rows per block, until the block count reaches `MAX_BLOCKS`.
# That limit and `SAMPLES_PER_BLOCK` bound the size of the sample used to choose block boundaries.
ROWS_PER_BLOCK = 5_000_000
MAX_BLOCKS = 32_768
SAMPLES_PER_BLOCK = 20


def with_block(
    df: DataFrame,
    order_by: Sequence[Column | str],
    blocks: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add a zero-based `block` index that is non-decreasing in `order_by` (non-null integers).

    Defaults to a few blocks per shuffle partition, or more for large inputs. Rows with equal sort
    keys share a block. Boundaries are drawn from a small sample and embedded as literals, so task
    retries assign the same blocks. Pass an approximate `row_count` to avoid an extra scan.
    """
    total_rows = df.count() if row_count is None else row_count
    default_blocks = max(
        8 * get_shuffle_partitions(df.sparkSession), total_rows // ROWS_PER_BLOCK
    )
    blocks = min(blocks or default_blocks, MAX_BLOCKS)
    sort_key = array(*order_by).cast("array<bigint>")
    fraction = min(1.0, max(blocks * SAMPLES_PER_BLOCK, 1000) / max(total_rows, 1))
    sample = sorted(
        row[0] for row in df.select(sort_key).sample(fraction, seed=1).collect()
    )
    boundaries = [
        sample[len(sample) * block // blocks] for block in range(1, blocks) if sample
    ]

    # Binary search for the number of boundaries at or before each row. Each projection resolves
    # one bit of the result and embeds only the boundaries needed for that bit.
    indexed_df = df.withColumns({"_position": sort_key, BLOCK_COLUMN: lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots_json = json.dumps(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        pivot = get(from_json(lit(pivots_json), "array<array<bigint>>"), BLOCK_COLUMN)
        bit_value = when(pivot <= col("_position"), 1).otherwise(0)
        indexed_df = indexed_df.withColumn(
            BLOCK_COLUMN, 2 * col(BLOCK_COLUMN) + bit_value
        )
    return indexed_df.drop("_position")


def aggregate_preceding_blocks(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Aggregate `value_col` over preceding blocks, for each key and `block` after its first."""
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*keys, BLOCK_COLUMN)
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, agg_func(value_col).over(preceding_blocks))
        .where(col(value_col).isNotNull())
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the running aggregate of `value_col` per key, including the current row.

    `agg_func` is `F.sum`, `F.min` or `F.max`. `df` must have a `block` column that is
    non-decreasing in `order_by`. A task that handles a whole key sees only one row per block.
    """
    initial_values = aggregate_preceding_blocks(df, keys, agg_func, value_col)
    running_window = (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("_is_row", lit(True))
        .unionByName(
            initial_values.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumn(output_col, agg_func(value_col).over(running_window))
        .where("_is_row")
        .drop("_is_row")
    )
