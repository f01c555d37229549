"""Mergeable, bounded-size sketches for distinct counts and frequent items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

# 2^14 registers: at most 16 kB per sketch, for a standard error under 1%.
DISTINCT_PRECISION = 14
# Partial sketches are first merged into this many buckets, so no single task merges them all.
MERGE_BUCKETS = 64
# A frequent-items sketch that tracks m items overcounts by less than this factor times N / m.
OVERCOUNT_FACTOR = 4


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the distinct values into a HyperLogLog sketch."""
    return hll_sketch_agg(value, DISTINCT_PRECISION)


def summarise_items(df: DataFrame, item: Column | str, one_in: int) -> DataFrame:
    """Build the partial `sketch` and `total` rows that `frequent_items` needs for `one_in`.

    Their size depends only on `one_in`, not on item cardinality. In a streaming query, they are
    the entire aggregation state.
    """
    sketch = call_function(
        "approx_top_k_accumulate", col("item"), lit(_max_items_tracked(one_in))
    )
    return (
        df.select(pmod(spark_partition_id(), lit(MERGE_BUCKETS)), item)
        .toDF("lane", "item")
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
    )


def frequent_items(sketches: DataFrame, one_in: int) -> DataFrame:
    """Return each frequent `item` with its `approx_count` and the exact `total` N of all items.

    Includes every item with a frequency of at least 1 / `one_in`, and none below half that
    threshold. Counts are never underestimated, and any overestimate is below N / (2 * `one_in`).
    """
    max_tracked = lit(_max_items_tracked(one_in))
    # Group by a constant to skip empty partitions, which make Spark's sketch merge fail.
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    return merged.select(
        inline(estimates).alias("item", "approx_count"), "total"
    ).where(col("approx_count") * one_in >= col("total"))


def _max_items_tracked(one_in: int) -> int:
    return 2 * one_in * OVERCOUNT_FACTOR
