"""Tokenization, word counts and running word counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_micros

from kerbline.operators.ranking import top_k
from kerbline.operators.running import (
    BLOCK_COLUMN,
    aggregate_preceding_blocks,
    with_block,
)
from kerbline.operators.text import count_words, explode_words
from kerbline.sinks.results import write_or_print
from kerbline.sources.tables import read_text_table, table_path
from kerbline.sources.text import read_text_column
from kerbline.storage.scratch import create_scratch_folder
from kerbline.storage.table import Table


def run_word_count(texts: DataFrame, output: str | None = None) -> None:
    """Count the words in a table, text files or literal lines, as read by `sources.text`.

    The counts overwrite the table at `output`, or are printed if `output` is None.
    """
    write_or_print(count_words(texts), output)


def running_counts(lines: DataFrame) -> DataFrame:
    """Return each word occurrence with the word's running count, computed in arrival order.

    Lines are partitioned into equal-sized blocks, so even the most frequent word is counted in
    parallel. They are tokenized after repartitioning, as lines are cheaper to shuffle than words.
    Each word's total from preceding blocks is carried in a one-word seed row that sorts first.
    """
    order_by = ["arrival_us", "line_id"]
    timestamped = lines.select(
        unix_micros("arrival_time").alias("arrival_us"), "line_id", "value"
    )
    blocks = with_block(timestamped, order_by).withColumns(
        {"times": lit(1), "is_line": lit(True)}
    )
    preceding_totals = aggregate_preceding_blocks(
        explode_words(blocks), ["word"], F.sum, "times"
    )
    seed_rows = preceding_totals.withColumnRenamed("word", "value").withColumn(
        "is_line", lit(False)
    )
    running_window = (
        Window.partitionBy("word", BLOCK_COLUMN)
        .orderBy("is_line", *order_by, "word_index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        explode_words(
            blocks.unionByName(seed_rows, allowMissingColumns=True).repartition(
                BLOCK_COLUMN
            )
        )
        .withColumn("word_count", F.sum("times").over(running_window))
        .where("is_line")
        .select("line_id", "word_index", "word", "word_count")
    )


def top_words(documents: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` most frequent words per `source`, with their share of its total word count."""
    counts = count_words(documents, "text", by=["source"])
    totals = counts.groupBy(col("source").alias("of")).agg(
        F.sum("word_count").alias("total")
    )
    ranked = top_k(counts, ["source"], [desc("word_count"), "word"], k, "word_rank")
    share = (col("word_count") / col("total")).alias("word_share")
    return ranked.join(totals, col("source").eqNullSafe(col("of"))).select(
        "source", "word_rank", "word", "word_count", share
    )


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    output = str(create_scratch_folder(spark, "word-count"))
    run_word_count(
        read_text_column(spark, table_path(tables, "documents"), "text"), output
    )
    return Table(spark, output).read()


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Split the text lines into lower-case words with their positions."""
    return explode_words(
        read_text_table(spark, tables, "text_lines").select("line_id", "value")
    )


def running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Return each word's running count at every occurrence in the text lines."""
    return running_counts(read_text_table(spark, tables, "text_lines"))


def top_words_per_source(spark: SparkSession, tables: str) -> DataFrame:
    """Return the twenty most frequent words per document source."""
    return top_words(read_text_table(spark, tables, "documents"))
