"""Hourly vocabulary growth and trending words in a stream of text lines.

Both reports pre-aggregate to one row per word and hour, so each word's window partition is
bounded by the number of hours, regardless of word frequency.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from kerbline.functions.clock import hour_end_ms
from kerbline.operators.ranking import top_k
from kerbline.operators.text import count_words
from kerbline.sources.tables import read_text_table


def hourly_vocabulary(lines: DataFrame) -> DataFrame:
    """Return hourly counts of total, distinct and new words, and the cumulative vocabulary size."""
    hour = col("window_end_ms")
    hourly_stats = (
        _hourly_counts(lines)
        .withColumn("is_new", hour == F.min(hour).over(Window.partitionBy("word")))
        .groupBy(hour)
        .agg(
            F.sum("word_count").alias("word_count"),
            F.count("*").alias("distinct_words"),
            count_if("is_new").alias("new_words"),
        )
    )
    # An unpartitioned window is safe here: there is one row per hour, under 9,000 a year.
    return hourly_stats.withColumn(
        "vocabulary_size", F.sum("new_words").over(Window.orderBy(hour))
    )


def hourly_trends(lines: DataFrame, k: int = 5, min_count: int = 10) -> DataFrame:
    """Return the top `k` words per hour by `lift`, the ratio of hourly share to overall share."""
    count = col("word_count")
    counts = _hourly_counts(lines)
    hour_totals = counts.groupBy("window_end_ms").agg(F.sum(count).alias("hour_total"))
    grand_total = counts.agg(F.sum(count)).scalar()
    candidates = counts.withColumn(
        "word_total", F.sum(count).over(Window.partitionBy("word"))
    ).where(count >= min_count)

    # Within an hour, ranking by lift is equivalent to ranking by word_count / word_total.
    # A decimal scale of 25 ensures that only equal fractions tie, for counts into the trillions.
    fraction = count.cast("decimal(13,0)") / col("word_total").cast("decimal(24,0)")
    order_by = [fraction.desc(), count.desc(), "word"]
    lift = (count / col("hour_total")) / (col("word_total") / grand_total)
    return (
        top_k(candidates, ["window_end_ms"], order_by, k, "word_rank")
        .join(hour_totals, "window_end_ms")
        .select("window_end_ms", "word_rank", "word", "word_count", lift.alias("lift"))
    )


def _hourly_counts(lines: DataFrame) -> DataFrame:
    # Filtering nulls here gives every consumer the same subplan, so lines are tokenized only once.
    hour = hour_end_ms("arrival_time")
    windowed = lines.withColumn("window_end_ms", hour).where(
        col("window_end_ms").isNotNull()
    )
    return count_words(windowed, by=["window_end_ms"])


def vocabulary_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Report hourly vocabulary growth, which determines the state size of a running word count."""
    return hourly_vocabulary(read_text_table(spark, tables, "text_lines"))


def trending_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five most over-represented words per hour, relative to all lines."""
    return hourly_trends(read_text_table(spark, tables, "text_lines"))
