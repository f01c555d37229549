"""Event-time windows and windowed counts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
    window,
)

from kerbline.functions.clock import (
    floor_to_multiple,
    to_interval_string,
    to_millis,
    next_multiple,
)


@dataclass(frozen=True)
class WindowConfig:
    """Epoch-aligned, end-exclusive windows of length `size` that start every `slide`."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError(
                "windows need a slide of at least 1 ms and at most their size"
            )

    @property
    def size_ms(self) -> int:
        return to_millis(self.size)

    @property
    def slide_ms(self) -> int:
        return to_millis(self.slide)

    @property
    def pane_ms(self) -> int:
        """The length of a pane, a time slice that never crosses a window boundary."""
        return math.gcd(self.size_ms, self.slide_ms)

    def pane_of(self, time_col: Column | str) -> Column:
        """Return the start of the pane containing `time_col`, in epoch milliseconds."""
        return floor_to_multiple(unix_millis(time_col), self.pane_ms)

    def of(self, time_col: Column | str) -> Column:
        """Return the `window` struct; selecting it emits a row per window containing `time_col`."""
        return window(
            time_col, to_interval_string(self.size), to_interval_string(self.slide)
        )


HOURLY = WindowConfig(timedelta(hours=1), timedelta(hours=1))
SLIDING_QUARTER_HOUR = WindowConfig(timedelta(minutes=15), timedelta(minutes=5))


def with_window_end(
    df: DataFrame, windows: WindowConfig, time_col: Column | str = "event_time"
) -> DataFrame:
    """Emit each row once per window that contains it, adding `window_end_ms`.

    Unlike selecting `WindowConfig.of`, which streaming requires, this preserves partitioning.
    """
    time_ms = unix_millis(time_col)
    size = windows.size_ms
    slide = windows.slide_ms
    first_end = next_multiple(time_ms - size, slide) + size
    last_end = floor_to_multiple(time_ms, slide) + size
    window_ends = (
        last_end
        if size == slide
        else explode(sequence(first_end, last_end, lit(slide)))
    )
    return df.where(time_ms.isNotNull()).withColumn("window_end_ms", window_ends)


def count_in_panes(
    events: DataFrame, keys: Sequence[str], windows: WindowConfig
) -> DataFrame:
    """Return the `ride_count` per key and pane, with the pane's start in `pane_ms`."""
    pane = windows.pane_of("event_time").alias("pane_ms")
    return events.groupBy(*keys, pane).agg(count("*").alias("ride_count"))


def count_in_windows(
    events: DataFrame,
    keys: Sequence[str],
    windows: WindowConfig,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the `ride_count` per key and `window_end_ms` for non-empty windows.

    Events are pre-aggregated by pane, so even a hot key is reduced to one row per pane. Only those
    rows are replicated across overlapping windows.
    """
    return sum_panes(
        count_in_panes(events, keys, windows), keys, windows, partition_cols
    )


def sum_panes(
    panes: DataFrame,
    keys: Sequence[str],
    windows: WindowConfig,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Roll up one `ride_count` per key and pane into one per key and `window_end_ms`.

    Sliding-window counts are partitioned by `partition_cols` (the keys by default), so a downstream
    aggregation on the same columns avoids a shuffle.
    """
    if windows.size == windows.slide:
        window_end = (col("pane_ms") + windows.size_ms).alias("window_end_ms")
        return panes.select(*keys, window_end, "ride_count")
    partition_cols = partition_cols or keys or ["window_end_ms"]
    pane_start = timestamp_millis("pane_ms")
    if "window_end_ms" in partition_cols:
        windowed_panes = with_window_end(panes, windows, pane_start).repartition(
            *partition_cols
        )
    else:
        windowed_panes = with_window_end(
            panes.repartition(*partition_cols), windows, pane_start
        )
    return windowed_panes.groupBy(*keys, "window_end_ms").agg(
        F.sum("ride_count").alias("ride_count")
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, step: int, output_col: str
) -> DataFrame:
    """Explode each row over the inclusive range `first` to `last` by `step`, into `output_col`.

    Values are generated in chunks, so an outlier date centuries away cannot create a huge array.
    """
    chunk_span = 4096 * step
    chunk_start = col("_stretch")
    chunk_values = sequence(
        chunk_start, least(chunk_start + (chunk_span - step), last), lit(step)
    )
    return (
        df.where(first <= last)
        .withColumn("_stretch", explode(sequence(first, last, lit(chunk_span))))
        .withColumn(output_col, explode(chunk_values))
        .drop("_stretch")
    )
