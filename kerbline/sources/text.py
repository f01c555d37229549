"""Batch text sources. Each returns a DataFrame with a single `value` column."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbline.sources.tables import spread


def literal_lines(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame([(line,) for line in lines], "value string")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, folder or glob. Compression is detected by file extension."""
    return spread(spark.read.text(path, recursiveFileLookup=True), path)


def read_text_column(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read one string column of a Parquet table as `value`."""
    return spread(spark.read.parquet(path).select(col(column).alias("value")), path)
