"""Streaming sinks that append to a folder, upsert into a table or print to the console."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.cluster import get_core_count, is_local_mode
from kerbline.functions.clock import to_interval_string
from kerbline.sinks.results import print_rows
from kerbline.storage.paths import SharedPath
from kerbline.storage.table import Table

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_CHANGELOG_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Applied unless already set on the session. State is stored off-heap so that it can exceed memory,
# and session windows are merged within each partition before the shuffle to reduce hot-key skew.
DEFAULT_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER,
    STATE_CHANGELOG_KEY: "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# A plain rename is atomic on a mounted disk, so avoid the default manager's per-file subprocesses.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_QUERY_START_LOCK = threading.Lock()
log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamTarget:
    """Sink, checkpoint and trigger configuration for a streaming query.

    If `output` is None, rows are printed. `every` is the processing-time trigger interval; if None,
    the query processes the available input and stops. Restarting with the same `checkpoint` and
    `output` neither loses nor duplicates rows. The two are coupled: a new checkpoint requires a new
    output. `settings` are Spark config overrides for this query only.
    """

    output: str | None
    checkpoint: str
    every: timedelta | None = None
    name: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def append(
        self, stream: DataFrame, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append each finalized row exactly once to a folder of Parquet files."""
        if self.output is None:
            return self.each_batch(stream, self.append_batch)
        writer = stream.writeStream.format("parquet").option("path", self.output)
        return self._start(stream, writer.partitionBy(*partition_by))

    def append_analysis(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        mode: str = "append",
    ) -> StreamingQuery:
        """Apply `transform` to each micro-batch of `stream` and append the result."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not self.append_batch(transform(batch), batch_id):
                _materialize_batch(batch)

        return self.each_batch(stream, process_batch, mode=mode)

    def upsert(self, updates: DataFrame, key: Sequence[str]) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation into a `Table`."""
        return self._maintain(
            updates,
            "update",
            lambda table, df, progress: table.upsert(df, key, progress),
        )

    def refresh(
        self, stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> StreamingQuery:
        """Overwrite a `Table` each batch with `transform` applied to a small aggregation's full result."""
        return self._maintain(stream, "complete", Table.replace, transform)

    def state_table(self, spark: SparkSession, name: str) -> Table:
        """Return a table in the checkpoint folder for global state shared across all keys."""
        return Table(spark, f"{self.checkpoint}/{name}")

    def each_batch(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        state: Table | None = None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler(batch, batch_id)` for each micro-batch.

        Spark may replay a batch after a failure. If the handler's last step is to commit `state`
        with the `batch_id` in its progress, it is not called again for a committed batch.
        """

        def process_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
            if state is not None and state.progress.get("batch_id", -1) >= batch_id:
                _materialize_batch(batch)
            else:
                handler(batch, batch_id)

        return self._start(
            stream,
            stream.writeStream.outputMode(mode).foreachBatch(process_if_uncommitted),
        )

    def append_batch(self, batch: DataFrame, batch_id: int) -> bool:
        """Atomically append one batch to the output folder. Return False if it already exists."""
        if self.output is None:
            print_rows(batch)
            return True
        output = SharedPath(batch.sparkSession, self.output)
        final_path = output / f"batch={batch_id}"
        staging_path = output.new_entry("_")
        if final_path.exists():
            return False
        batch.write.parquet(str(staging_path))
        staging_path.move_to(final_path)
        return True

    def _maintain(
        self,
        stream: DataFrame,
        mode: str,
        write: Callable[[Table, DataFrame, Mapping[str, int]], None],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        if self.output is None:
            return self.each_batch(
                stream, lambda batch, _: print_rows(transform(batch)), mode=mode
            )
        table = Table(stream.sparkSession, self.output)
        table.create(transform(stream).schema)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            write(table, transform(batch), {"batch_id": batch_id})

        return self.each_batch(stream, process_batch, table, mode)

    def _check_checkpoint(self, spark: SparkSession) -> None:
        """Reject a new checkpoint for existing output, as batch IDs would restart and be skipped."""
        if self.output is None or SharedPath(spark, self.checkpoint).has_match(
            "offsets/[0-9]*"
        ):
            return
        output = SharedPath(spark, self.output)
        if (
            output.has_match("{batch=*,_spark_metadata/[0-9]*}")
            or Table(spark, output).progress
        ):
            raise FileExistsError(
                f"{output} was written with another checkpoint than this one"
            )

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        spark = stream.sparkSession
        self._check_checkpoint(spark)
        defaults = dict(DEFAULT_SETTINGS)
        if SharedPath(spark, self.checkpoint).is_on_local_disk:
            defaults.update(LOCAL_DISK_SETTINGS)
        if is_local_mode(spark):
            # The query would otherwise keep 200 state stores, regardless of the core count.
            defaults["spark.sql.shuffle.partitions"] = str(get_core_count(spark))
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=to_interval_string(self.every))
        # A query copies the session config when it starts.
        with _QUERY_START_LOCK, _session_settings(spark, defaults, self.settings):
            return writer.start(queryName=self.name, checkpointLocation=self.checkpoint)


def await_stream(query: StreamingQuery) -> None:
    """Wait for a query to terminate, warning for each batch with rows dropped by the watermark.

    Dropped rows mean that the feed's files arrived further out of order than the job allows for.
    """
    last_warned_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(5)
        for progress in query.recentProgress:
            dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped and progress.batchId > last_warned_batch_id:
                last_warned_batch_id = progress.batchId
                log.warning(
                    "batch %d left out %d rows behind the watermark",
                    last_warned_batch_id,
                    dropped,
                )


def _materialize_batch(batch: DataFrame) -> None:
    """Force evaluation of a batch, which Spark requires to commit its state, even on replay."""
    batch.write.format("noop").mode("append").save()


@contextmanager
def _session_settings(
    spark: SparkSession, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in (*defaults, *overrides)}
    try:
        for key, value in original_conf.items():
            spark.conf.set(key, overrides.get(key) or value or defaults[key])
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
