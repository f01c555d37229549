"""Top-k rows and exact quantiles per group."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def top_by_ride_count(
    counts: DataFrame, group_by: Sequence[Column | str], name_col: str
) -> DataFrame:
    """Return the `name_col` value with the highest `ride_count` in each group.

    Ties go to the greatest value. This is a plain aggregation, so it also works on streams.
    """
    top_row = F.max(struct("ride_count", name_col)).alias("_best")
    return counts.groupBy(*group_by).agg(top_row).select("*", "_best.*").drop("_best")


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `rank_col`.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled
    in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    count: str,
) -> DataFrame:
    """Compute each group's size n (as `count`) and each named quantile q, its ceil(q*n)-th value.

    Rows are aggregated into a histogram before sorting. This suits low-cardinality values, such as
    durations in seconds, where the cost of sorting a group doesn't depend on its row count.
    """
    group_window = Window.partitionBy(*group_by)
    histogram = (
        df.groupBy(*group_by, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_reached", F.sum("_rows").over(group_window.orderBy(value_col)))
        .withColumn("_total", F.sum("_rows").over(group_window))
    )

    def compute_quantile(q: Fraction) -> Column:
        reaches_quantile = (
            col("_reached") * q.denominator >= col("_total") * q.numerator
        )
        return F.min(when(reaches_quantile, col(value_col)))

    return histogram.groupBy(*group_by).agg(
        F.sum("_rows").alias(count),
        *[compute_quantile(q).alias(name) for name, q in quantiles.items()],
    )
