"""Streaming word counts over text lines in the `value` column."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    least,
    lit,
    sequence,
    unix_millis,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from kerbline.cluster import get_core_count
from kerbline.functions.clock import utc_date
from kerbline.operators.sketches import distinct_sketch, frequent_items, summarise_items
from kerbline.operators.text import count_words, explode_words
from kerbline.operators.windows import SLIDING_QUARTER_HOUR, WindowConfig
from kerbline.sinks.streams import StreamTarget
from kerbline.streaming.event_time import with_global_watermark
from kerbline.streaming.replay import replay_text

WORD_COUNT_SCHEMA = "word string, word_count bigint"
VOCABULARY_KEY = ("channel", "arrival_date")
# Chunk size for spreading a frequent word's running counts across tasks, to avoid skew.
PIECE_ROWS = 100_000


def start_word_totals(lines: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain a table of total counts per word, upserting only the words that change."""
    return target.upsert(count_words(lines), ["word"])


def start_running_word_count(lines: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append a word's running count for each of its occurrences.

    A word that occurs n times in a batch, reaching a total of t, yields t-n+1 to t regardless of
    order. Both numbers are aggregates, with t in Spark's keyed state, so individual occurrences are
    never shuffled or passed through Python, and a batch only touches the totals of its own words.
    """
    occurrences = explode_words(lines).select("word")
    changes = count_words(lines).unionByName(occurrences, allowMissingColumns=True)
    return target.append_analysis(
        changes,
        lambda batch: _explode_running_counts(_running_count_ranges(batch)),
        "update",
    )


def _running_count_ranges(changes: DataFrame) -> DataFrame:
    """Return each word's `first` and `last` running count within a batch."""
    last = F.max("word_count")
    occurrences = count_if(col("word_count").isNull())
    return changes.groupBy("word").agg(
        (last - occurrences + 1).alias("first"), last.alias("last")
    )


def _explode_running_counts(ranges: DataFrame) -> DataFrame:
    """Explode each word's range into one row per count from `first` to `last`, inclusive."""
    chunk_start = col("piece")
    chunks = ranges.withColumn(
        "piece", explode(sequence("first", "last", lit(PIECE_ROWS)))
    )
    counts = sequence(chunk_start, least(chunk_start + (PIECE_ROWS - 1), col("last")))
    partitioned = chunks.repartition(
        get_core_count(ranges.sparkSession), "word", "piece"
    )
    return partitioned.select("word", explode(counts).alias("word_count"))


def live_popular_words(
    lines: DataFrame,
    threshold: int = 20,
    windows: WindowConfig = SLIDING_QUARTER_HOUR,
    delay: timedelta = timedelta(0),
) -> DataFrame:
    """Emit words seen at least `threshold` times in an `arrival_time` window when it closes."""
    watermarked = with_global_watermark(lines, delay, "arrival_time")
    return (
        count_words(watermarked, by=[windows.of("arrival_time")])
        .where(col("word_count") >= threshold)
        .select("word", unix_millis("window.end").alias("window_end_ms"), "word_count")
    )


def live_vocabulary(
    lines: DataFrame, delay: timedelta = timedelta(days=1)
) -> DataFrame:
    """Compute the exact word count and approximate distinct count per `channel` and UTC day.

    Upsert the result on `VOCABULARY_KEY`. State holds one small sketch per channel and day, which
    is evicted `delay` after the day ends.
    """
    words = explode_words(with_global_watermark(lines, delay, "arrival_time"))
    return (
        words.groupBy("channel", window("arrival_time", "1 day"))
        .agg(count("*").alias("word_count"), distinct_sketch("word").alias("sketch"))
        .select(
            "channel",
            utc_date("window.start").alias("arrival_date"),
            "word_count",
            hll_sketch_estimate("sketch").alias("approx_words"),
        )
    )


def start_frequent_words(
    lines: DataFrame, target: StreamTarget, one_in: int = 1000
) -> StreamingQuery:
    """Maintain a table of words with a frequency of at least 1/`one_in`, using fixed-size state."""

    def get_frequent_words(summaries: DataFrame) -> DataFrame:
        return frequent_items(summaries, one_in).toDF(
            "word", "approx_count", "total_words"
        )

    return target.refresh(
        summarise_items(explode_words(lines), "word", one_in), get_frequent_words
    )


def stream_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored lines and return the final table of word totals."""
    replay = replay_text(spark, tables)
    return replay.table(lambda target: start_word_totals(replay.stream, target))


def stream_running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored lines and return every running word count emitted."""
    replay = replay_text(spark, tables)
    return replay.batches(
        lambda target: start_running_word_count(replay.stream, target),
        WORD_COUNT_SCHEMA,
    )


def stream_popular_words(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored lines and return the popular words per 15-minute sliding window."""
    replay = replay_text(spark, tables)
    return replay.appended(live_popular_words(replay.stream))


def stream_approx_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored lines and return approximate distinct word counts per channel and day."""
    replay = replay_text(spark, tables, "channel")
    return replay.table(
        lambda target: target.upsert(live_vocabulary(replay.stream), VOCABULARY_KEY)
    )


def stream_approx_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored lines and return the final table of the most frequent words."""
    replay = replay_text(spark, tables)
    return replay.table(lambda target: start_frequent_words(replay.stream, target))
