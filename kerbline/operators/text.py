"""Tokenization and word counts for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, posexplode

from kerbline.functions.words import tokenize_words


def explode_words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Explode `text_col` into one row per `word`, with a zero-based `word_index`."""
    return lines.select(
        "*", posexplode(tokenize_words(text_col)).alias("word_index", "word")
    ).drop(text_col)


def count_words(
    lines: DataFrame, text_col: str = "value", by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the `word_count` of each `word` within each `by` group.

    Map-side partial aggregation means a frequent word is shuffled only once per task.
    """
    return (
        explode_words(lines, text_col)
        .groupBy(*by, "word")
        .agg(count("*").alias("word_count"))
    )
