"""Checkpointing and caching of intermediate data, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from kerbline.cluster import is_local_mode
from kerbline.storage.paths import OwnedPath, SharedPath


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="kerbline-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedPath:
    """Create an empty temporary folder that is deleted when the application exits."""
    folder = SharedPath(spark, get_checkpoint_folder(spark)).new_entry(f"{prefix}-")
    folder.make_folder()
    folder.discard_at_exit()
    return folder


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the checkpoint folder to truncate their lineage.

    Writing Parquet gives Spark accurate size statistics. `DataFrame.checkpoint` keeps the size
    estimate instead, which repeated joins multiply until planning takes longer than execution.
    """
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, "checkpoint")
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` like `checkpoint_to_parquet`, then delete the files on exit.

    Intended for large DataFrames that are not read after the `with` block.
    """
    folder = create_scratch_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_reload(rows, folder)
    finally:
        folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the `with` block. Lost partitions are recomputed from lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, folder: OwnedPath) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
