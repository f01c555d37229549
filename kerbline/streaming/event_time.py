"""Event-time and watermark handling for the streaming jobs.

Two rules make their output independent of micro-batch boundaries:

* A window is emitted once the feed's clock reaches the window end plus the delay. The clock is the
  maximum event time seen, with each row's event time capped at its `arrival_time`.
* A row is late for a window if its `arrival_time` is at or after the window end plus the delay.

A future-dated row from a meter with clock skew is therefore buffered in its window and does not
close other windows early. With Spark's watermark alone it would close them all, and whether a late
row was accepted would depend on which batch it arrived in.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    unix_micros,
    unix_millis,
    when,
)

from kerbline.functions.clock import to_interval_string, to_millis
from kerbline.operators.lateness import arrived_before
from kerbline.operators.windows import WindowConfig

# Column metadata key that Spark uses to mark watermarked columns.
_WATERMARK_KEY = "spark.watermarkDelayMs"


def with_global_watermark(
    feed: DataFrame, delay: timedelta, time_col: str = "event_time"
) -> DataFrame:
    """Add a watermark that every row advances, including rows filtered out downstream.

    The optimizer pushes filters below a watermark, so a job filtered to a quiet airport would delay
    emitting a completed hour. `observe` blocks that predicate pushdown, and also adds the row count
    and the clock to the stream's progress reports.
    """
    is_future = col(time_col) > col("arrival_time")
    return (
        feed.withColumn(
            "clock", when(is_future, col("arrival_time")).otherwise(col(time_col))
        )
        .withWatermark("clock", to_interval_string(delay))
        .observe(
            "feed",
            count("*").alias("rows"),
            F.max(unix_millis("clock")).alias("now_ms"),
        )
        .select(
            *[
                event_time_column(col(c), c, delay) if c == time_col else c
                for c in feed.columns
            ]
        )
    )


def event_time_column(time_col: Column, name: str, delay: timedelta) -> Column:
    """Mark `time_col` as the event-time column for state eviction on a watermarked stream."""
    return time_col.alias(name, metadata={_WATERMARK_KEY: to_millis(delay)})


def assign_open_windows(
    events: DataFrame, windows: WindowConfig, delay: timedelta
) -> DataFrame:
    """Expand each event into one row per `window` that contains it and was open when it arrived."""
    return events.withColumn("window", windows.of("event_time")).where(
        arrived_before(col("window.end"), delay)
    )


def batch_timestamp() -> Column:
    """Return a timestamp that increases with each micro-batch and is stable across batch retries.

    Stored in aggregation state, it distinguishes the current batch's values from earlier ones.
    """
    return unix_micros(current_timestamp())
