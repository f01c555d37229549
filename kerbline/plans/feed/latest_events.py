"""Upsert the feed and depot files into one table holding the latest version of each ride event.

File lines take precedence over feed messages, and later lines over earlier ones. Among messages,
the latest arrival wins. The precedence columns are stored with each row, so merges are
order-independent and idempotent. Rows are sorted by `ride_id`, so a merge reads only the row groups
that overlap its ride ID ranges.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    unix_millis,
    when,
)

from kerbline.operators.rides import filter_valid_events
from kerbline.sources.ride_lines import (
    COORDINATES,
    select_valid_events,
    parse_lines,
    select_invalid_lines,
)
from kerbline.sources.tables import read_events, read_text_table
from kerbline.storage.scratch import cached, create_scratch_folder, staged
from kerbline.storage.table import Table

EVENT_KEY = ["ride_id", "is_start"]
# Versions are compared by these columns in order; null sorts lowest and NaN highest.
PRECEDENCE_COLUMNS = ("line_id", "arrival_time", "event_time", *COORDINATES)
# Approximate number of ride ID ranges that a merge pushes down to the scan.
ID_RANGES = 32


def merge_feed(events: DataFrame, table: Table) -> None:
    """Merge feed events with the `ride_events` schema into `table`."""
    versions = filter_valid_events(events).withColumn(
        "line_id", lit(None).cast("bigint")
    )
    _merge_latest_versions(versions, table, from_files=False)


def merge_lines(lines: DataFrame, table: Table, quarantine: Table) -> None:
    """Merge file lines (`line_id`, `file_name`, `value`) into `table`; quarantine invalid ones."""
    with cached(parse_lines(lines)) as parsed:
        invalid_lines = select_invalid_lines(parsed)
        if quarantine.version:
            invalid_lines = invalid_lines.join(
                quarantine.read(), "line_id", "left_anti"
            )
        quarantine.upsert(invalid_lines, ["line_id"])
        versions = select_valid_events(parsed).withColumn(
            "arrival_time", lit(None).cast("timestamp_ltz")
        )
        _merge_latest_versions(versions, table, from_files=True)


def _merge_latest_versions(versions: DataFrame, table: Table, from_files: bool) -> None:
    """Upsert each event's latest version, unless the stored one has equal or higher precedence."""
    latest = versions.groupBy(*EVENT_KEY).agg(
        F.max(struct(*PRECEDENCE_COLUMNS)).alias("version")
    )
    if not table.version:
        # With no existing rows to compare against, staging would cost more than it saves.
        _upsert_versions(latest, table)
        return
    id_stats = Observation()
    with staged(latest.observe(id_stats, *_id_bounds())) as latest:
        existing = table.read().where(
            _ride_id_pruning_filter(latest, (id_stats.get["low"], id_stats.get["high"]))
        )
        # File lines always override feed messages, so compare them only with stored file lines.
        existing = (
            existing.where(col("line_id").isNotNull()) if from_files else existing
        )
        existing = existing.select(
            *EVENT_KEY, struct(*PRECEDENCE_COLUMNS).alias("stored")
        )
        stale_conditions = [latest[name] == existing[name] for name in EVENT_KEY] + [
            existing.stored >= latest.version
        ]
        _upsert_versions(latest.join(existing, stale_conditions, "left_anti"), table)


def _upsert_versions(updates: DataFrame, table: Table) -> None:
    table.upsert(updates.select(*EVENT_KEY, "version.*").orderBy(*EVENT_KEY), EVENT_KEY)


def _id_bounds() -> list[Column]:
    """Return the min (`low`) and max (`high`) aggregates of `ride_id`, both defaulting to 0."""
    return [
        coalesce(F.min("ride_id"), lit(0)).alias("low"),
        coalesce(F.max("ride_id"), lit(0)).alias("high"),
    ]


def _ride_id_pruning_filter(
    df: DataFrame, bounds: tuple[int, int] | None = None
) -> Column:
    """Build a `ride_id` predicate that matches all of `df` and lets Parquet skip row groups.

    Passing the min and max ride ID as `bounds` avoids an extra pass over `df`.
    """
    ride_id = col("ride_id")
    min_id, max_id = bounds or df.agg(*_id_bounds()).first()
    bucket = shiftright(ride_id, ((max_id - min_id) // ID_RANGES).bit_length())
    ranges = df.groupBy(bucket).agg(F.min(ride_id), F.max(ride_id)).collect()
    predicates = [ride_id.between(first, last) for _, first, last in ranges]
    return functools.reduce(operator.or_, predicates, lit(False))


def latest_events(table: Table) -> DataFrame:
    """Read the merged events, each with its `origin`: `file` or `feed`."""
    return table.read().select(
        *EVENT_KEY,
        unix_millis("event_time").alias("event_ms"),
        *COORDINATES,
        when(col("line_id").isNull(), "feed").otherwise("file").alias("origin"),
    )


def ride_event_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Load the feed, upsert the ride files and return the latest version of each event."""
    folder = create_scratch_folder(spark, "latest-events")
    table = Table(spark, folder / "events")
    merge_feed(read_events(spark, tables), table)
    lines = read_text_table(spark, tables, "ride_lines")
    merge_lines(lines, table, Table(spark, folder / "quarantine"))
    return latest_events(table)
