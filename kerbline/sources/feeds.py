"""Streaming file and socket sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kerbline.sources.tables import SCHEMAS
from kerbline.storage.paths import SharedPath, escape_glob


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of age.

    By default, Spark silently skips files more than a week older than the newest one.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="365000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files in modification-time order, using the schema of `table_name`."""
    reader = file_stream(spark, files_per_batch).schema(SCHEMAS[table_name])
    return reader.format(file_format).load(to_stream_path(spark, folder))


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files arriving in a folder, as a `value` column."""
    return file_stream(spark, files_per_batch).text(to_stream_path(spark, folder))


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP server, as a `value` column.

    The socket is read on a single machine and can't be replayed after a failure, so it is only
    suitable for testing. Use `read_text_stream` for high volume and exactly-once results.
    """
    return spark.readStream.format("socket").options(host=host, port=port).load()


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to an exact-match glob, as file streams need a folder or a glob."""
    if not SharedPath(spark, path).is_file():
        return path
    folder, separator, file_name = path.rpartition("/")
    return folder + separator + "{" + escape_glob(file_name) + "}"
