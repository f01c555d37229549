"""Input table readers. Each table is a `<name>.parquet` file or folder under a common root."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.cluster import get_core_count
from kerbline.storage.paths import SharedPath

SCHEMAS = {
    "ride_events": (
        "ride_id bigint, is_start boolean, event_time timestamp, "
        "start_lon float, start_lat float, end_lon float, end_lat float, "
        "taxi_id bigint, passenger_count int, arrival_time timestamp"
    ),
    "ride_lines": "line_id bigint, file_name string, value string",
    "text_lines": "line_id bigint, channel string, arrival_time timestamp, value string",
    "documents": "doc_id bigint, text string, source string",
    "place_cells": "entry_id bigint, site string, place string, grid_cell int",
    "service_areas": (
        "area_id bigint, area_name string, west double, east double, south double, north double"
    ),
}

# Below SMALL_INPUT_BYTES, a shuffle costs more than leaving cores idle. At SPLITTABLE_FILE_BYTES or
# above, Spark is expected to split a Parquet or plain text file across several tasks.
SMALL_INPUT_BYTES = 1 << 20
SPLITTABLE_FILE_BYTES = 256 << 20


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at `path` using the schema of table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_with_schema(spark, table_path(tables, name), name)


def read_events(spark: SparkSession, tables: str) -> DataFrame:
    """Read the stored ride feed, which has one row per pickup or drop-off message."""
    return read_table(spark, tables, "ride_events")


def read_text_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if needed for CPU-bound parsing or tokenization."""
    return spread(read_table(spark, tables, name), table_path(tables, name))


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` across all cores if it has too few source files to keep them busy.

    Inputs that are small, have many files or contain a large splittable file are not shuffled.
    """
    cores = get_core_count(df.sparkSession)
    source = SharedPath(df.sparkSession, path)
    files = source.first_files(at_most=cores // 2 + 1) if source.exists() else []
    if 2 * len(files) > cores or sum(size for _, size in files) < SMALL_INPUT_BYTES:
        return df
    if any(
        size >= SPLITTABLE_FILE_BYTES and not name.endswith(".gz")
        for name, size in files
    ):
        return df
    return df.repartition(cores)
