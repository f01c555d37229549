"""Replay historical data through a streaming job, to backfill its output or test a change."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbline.cluster import get_core_count
from kerbline.operators.running import BLOCK_COLUMN, with_block
from kerbline.sinks.streams import STATE_CHANGELOG_KEY, StreamTarget
from kerbline.sources.feeds import file_stream
from kerbline.sources.tables import read_events, read_text_table
from kerbline.storage.scratch import create_scratch_folder
from kerbline.storage.table import Table

# The history is split into at least MIN_BATCHES micro-batches, or more if needed to keep each
# to roughly BATCH_ROWS_PER_CORE rows per core.
MIN_BATCHES = 2
BATCH_ROWS_PER_CORE = 1_000_000
# Every task writes one file per batch. Above this many batches, shuffling first is cheaper.
MAX_UNSHUFFLED_BATCHES = 8

QueryStarter = Callable[[StreamTarget], StreamingQuery]


class Replay:
    """Expose the rows of `history`, unchanged, as a `stream` ordered by the `arrival` timestamp.

    The history is partitioned into time ranges, one per micro-batch, so rows that arrived together
    stay in the same batch. The job stops after each batch and restarts from its checkpoint, as it
    would under a scheduler. Each instance runs a single job. Pass an approximate `row_count` to
    avoid an extra scan.
    """

    def __init__(
        self,
        history: DataFrame,
        arrival: Column,
        batches: int | None = None,
        row_count: int | None = None,
    ) -> None:
        self._history = history
        self._row_count = history.count() if row_count is None else row_count
        self._arrival = arrival
        self._min_batches = batches or MIN_BATCHES
        self._spark = history.sparkSession
        self._folder = create_scratch_folder(self._spark, "replay")
        self._inbox, self._output = self._folder / "inbox", self._folder / "output"
        self._inbox.make_folder()
        self._output.make_folder()
        self.stream = (
            file_stream(self._spark).schema(history.schema).parquet(str(self._inbox))
        )

    def appended(self, rows: DataFrame) -> DataFrame:
        """Run `rows`, a transformation of `stream`, over the full history and return its output."""
        self._run(lambda target: target.append(rows))
        return self._spark.read.schema(rows.schema).parquet(str(self._output))

    def batches(self, start: QueryStarter, schema: str | StructType) -> DataFrame:
        """Run a job and return all rows it writes with `append_batch` or `append_analysis`."""
        self._run(start)
        return self._spark.read.schema(schema).parquet(
            str(self._output), recursiveFileLookup=True
        )

    def table(self, start: QueryStarter) -> DataFrame:
        """Run a job and return the final contents of the `Table` it maintains."""
        self._run(start)
        return Table(self._spark, self._output).read()

    def _run(self, start: QueryStarter) -> None:
        row_count = self._row_count
        cores = get_core_count(self._spark)
        full_batches = row_count // (BATCH_ROWS_PER_CORE * cores)
        batch_count = max(self._min_batches, full_batches)
        batched = with_block(
            self._history, [unix_micros(self._arrival)], batch_count, row_count
        )
        if batch_count > MAX_UNSHUFFLED_BATCHES:
            batched = batched.hint("rebalance", BLOCK_COLUMN)
        staging_dir = self._folder / "waiting"
        writer = batched.write.partitionBy(BLOCK_COLUMN).option(
            "parquet.enable.dictionary", False
        )
        writer.parquet(str(staging_dir))

        block_ids = sorted(
            int(name.partition("=")[2]) for name in staging_dir.names()
        ) or [0]
        checkpoint = f"{self._folder}/checkpoint"
        # With changelog checkpointing, each restart replays the changes of all earlier batches.
        # For large batches, saving and loading full state snapshots is cheaper.
        use_changelog = self._spark.conf.get(
            STATE_CHANGELOG_KEY, "false" if full_batches else "true"
        )
        for block_id in block_ids:
            partition_dir = staging_dir / f"{BLOCK_COLUMN}={block_id}"
            if partition_dir.exists():
                partition_dir.move_to(self._inbox / str(block_id))
            # Results a batch finalizes are emitted by the next; only the last needs a no-data batch.
            no_data_batches_enabled = str(block_id == block_ids[-1])
            settings = {
                "spark.sql.streaming.noDataMicroBatches.enabled": no_data_batches_enabled,
                STATE_CHANGELOG_KEY: use_changelog,
            }
            start(
                StreamTarget(str(self._output), checkpoint, settings=settings)
            ).awaitTermination()
        self._inbox.discard()


def replay_events(events: DataFrame, batches: int | None = None) -> Replay:
    """Create a replay of ride events in arrival order.

    On a live feed, later rows eventually advance the clock to a future-dated event's time. A replay
    has no later rows, so it ends with a heartbeat row that has that time and no event type.
    """
    event_us = unix_micros("event_time")
    arrival_us = unix_micros("arrival_time")
    max_future_us, last_us, row_count = events.agg(
        F.max(when(event_us > arrival_us, event_us)),
        F.max(greatest(event_us, arrival_us)),
        count("*"),
    ).first()
    if max_future_us is not None:
        heartbeat = events.sparkSession.range(1, numPartitions=1).select(
            timestamp_micros(lit(max_future_us)).alias("event_time"),
            timestamp_micros(lit(last_us)).alias("arrival_time"),
        )
        events = events.unionByName(heartbeat, allowMissingColumns=True)
    return Replay(events, col("arrival_time"), batches, row_count)


def replay_feed(spark: SparkSession, tables: str, *columns: str) -> Replay:
    """Create a replay of the stored feed with `is_start`, both timestamps and extra `columns`."""
    events = read_events(spark, tables)
    return replay_events(
        events.select("is_start", "event_time", "arrival_time", *columns)
    )


def replay_text(spark: SparkSession, tables: str, *columns: str) -> Replay:
    """Create a replay of the stored text lines with `value`, `arrival_time` and extra `columns`."""
    lines = read_text_table(spark, tables, "text_lines")
    return Replay(lines.select("value", "arrival_time", *columns), col("arrival_time"))
