"""Ingest ride files into a typed event table and report rejected lines to depots.

The table is a partitioned Parquet dataset. Events are under `status=loaded`, partitioned by UTC
`event_date`, and invalid lines are under `status=quarantined`. Both are written in one pass and one
commit, so together they always account for every line of the ingested files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.clock import utc_date
from kerbline.sinks.streams import StreamTarget
from kerbline.sources.ride_files import unpack_archive, read_ride_file_stream
from kerbline.sources.ride_lines import (
    COORDINATES,
    EVENT_COLUMNS,
    parse_lines,
    with_validation_outcome,
)
from kerbline.sources.tables import read_text_table
from kerbline.storage.scratch import create_scratch_folder

LOADED, QUARANTINED = "loaded", "quarantined"
EVENT_TABLE_SCHEMA = (
    "file_name string, ride_id bigint, is_start boolean, event_time timestamp, "
    "start_lon float, start_lat float, end_lon float, end_lat float, "
    "reason string, refused_line string, status string, event_date date"
)


def ingest_ride_files(
    spark: SparkSession, files: str, output: str, strict: bool = False
) -> None:
    """Append a ride file, or a folder of ride files, to the event table at `output`.

    The checkpoint tracks ingested paths, so reloading a file is a no-op. With `strict`, an invalid
    line fails the load and none of the load's files are committed.
    """
    parsed = parse_lines(read_ride_file_stream(spark, files), strict)
    start_ingestion(
        parsed, StreamTarget(output, f"{output}/_checkpoint")
    ).awaitTermination()


def start_ingestion(parsed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append a stream of parsed lines to an event table, rebalancing to control file sizes."""
    status = when(col("reason").isNull(), LOADED).otherwise(QUARANTINED)
    rows = parsed.withColumns({"status": status, "event_date": utc_date("event_time")})
    partition_columns = ["status", "event_date"]
    return target.append(
        rows.hint("rebalance", *partition_columns), partition_by=partition_columns
    )


def read_ingested_events(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the loaded events from an event table. Filtering on `event_date` prunes partitions."""
    return _read_by_status(spark, table_path, LOADED).select(
        "file_name", *EVENT_COLUMNS, "event_date"
    )


def read_quarantined_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the raw invalid lines from an event table, with their file name and rejection reason."""
    raw_line = col("refused_line").alias("value")
    return _read_by_status(spark, table_path, QUARANTINED).select(
        "file_name", "reason", raw_line
    )


def _read_by_status(spark: SparkSession, table_path: str, status: str) -> DataFrame:
    return (
        spark.read.schema(EVENT_TABLE_SCHEMA)
        .parquet(table_path)
        .where(col("status") == status)
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return the line count and first line ID per file and validation outcome."""
    return (
        with_validation_outcome(lines)
        .groupBy("file_name", "outcome")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def ride_file_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the archived ride files and return the loaded events."""
    folder = create_scratch_folder(spark, "ingest")
    files = folder / "files"
    output = str(folder / "events")
    ingest_ride_files(spark, unpack_archive(spark, tables, files), output)
    files.discard()
    event_ms = unix_millis("event_time").alias("event_ms")
    events = read_ingested_events(spark, output)
    return events.select("file_name", "ride_id", "is_start", event_ms, *COORDINATES)


def ride_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count each ride file's accepted lines, and its rejected lines by reason."""
    return audit_lines(read_text_table(spark, tables, "ride_lines"))
