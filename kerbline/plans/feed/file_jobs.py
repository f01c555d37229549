"""Shared helpers for jobs that compute a result directly from ride files."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kerbline.city import City
from kerbline.operators.rides import with_location
from kerbline.operators.windows import WindowConfig
from kerbline.sinks.results import write_or_print
from kerbline.sources.ride_files import read_ride_files, unpack_archive
from kerbline.sources.ride_lines import parse_lines
from kerbline.storage.paths import SharedPath
from kerbline.storage.scratch import (
    checkpoint_to_parquet,
    create_scratch_folder,
    get_checkpoint_folder,
)
from kerbline.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileRunConfig:
    """Input and output paths for one run. `files` is a ride file or a folder of ride files.

    The result overwrites the table at `output`, or is printed if `output` is unset. Invalid lines
    overwrite the table at `quarantine`, which defaults to `<output>/quarantine`. If neither is set,
    they go to a new table in the shared checkpoint folder and its path is logged as a warning.
    """

    files: str
    output: str | None = None
    quarantine: str | None = None


def count_ride_files(
    spark: SparkSession,
    config: FileRunConfig,
    predicate: Column,
    windows: WindowConfig,
    city: City,
) -> DataFrame:
    """Count events matching `predicate` per `cell_id`, `is_start` and `pane_ms`, as `ride_count`.

    Invalid lines are quarantined verbatim with their file name, rejection reason and occurrence
    count. Decompression and parsing dominate the cost, so events and invalid lines share one
    aggregation. The files are read once and only the aggregated counts are materialised.
    """
    is_invalid = col("reason").isNotNull()
    event_key = ["cell_id", "is_start", "pane_ms"]
    line_key = ["file_name", "reason", "refused_line"]
    counts = checkpoint_to_parquet(
        with_location(parse_lines(read_ride_files(spark, config.files)))
        .withColumn("cell_id", city.grid.cell("lon", "lat"))
        .where(is_invalid | predicate)
        .withColumn("pane_ms", windows.pane_of("event_time"))
        .withColumn("file_name", when(is_invalid, col("file_name")))
        .groupBy(*event_key, *line_key)
        .count()
    )
    invalid_lines = counts.where(is_invalid).select(*line_key, "count")
    _quarantine_invalid_lines(
        invalid_lines.toDF("file_name", "reason", "value", "line_count"), config
    )
    return counts.where(~is_invalid).select(
        *event_key, col("count").alias("ride_count")
    )


def _quarantine_invalid_lines(invalid_lines: DataFrame, config: FileRunConfig) -> None:
    if config.quarantine or config.output:
        write_or_print(
            invalid_lines, config.quarantine or f"{config.output}/quarantine"
        )
    elif invalid_count := invalid_lines.agg(F.sum("line_count")).first()[0]:
        spark = invalid_lines.sparkSession
        quarantine_path = SharedPath(spark, get_checkpoint_folder(spark)).new_entry(
            "quarantine-"
        )
        write_or_print(invalid_lines, str(quarantine_path))
        log.warning(
            "%d invalid lines are quarantined in the table %s",
            invalid_count,
            quarantine_path,
        )


def run_on_archive(
    spark: SparkSession, job: Callable[[SparkSession, FileRunConfig], None], tables: str
) -> DataFrame:
    """Run `job` on the ride files archived in the `ride_lines` table and return its output."""
    folder = create_scratch_folder(spark, "ride-files")
    files = folder / "files"
    output = str(folder / "output")
    job(spark, FileRunConfig(unpack_archive(spark, tables, files), output))
    files.discard()
    return Table(spark, output).read()
