"""Time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    unix_millis,
    weekday,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_millis(duration)} milliseconds"


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round `value` down to a multiple of `step`, towards negative infinity."""
    return value - pmod(value, lit(step))


def next_multiple(value: Column, step: int) -> Column:
    """Return the smallest multiple of `step` strictly greater than `value`."""
    return floor_to_multiple(value, step) + step


def hour_end_ms(timestamp: Column | str) -> Column:
    """Return the exclusive end of the UTC hour containing `timestamp`, in epoch milliseconds."""
    return next_multiple(unix_millis(timestamp), HOUR_MS)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_millis(timestamp) / DAY_MS).cast("int"))


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def local_hour(timestamp: Column | str, time_zone: str) -> Column:
    """Return the hour of day (0 to 23) in `time_zone`."""
    wall_clock_ms = unix_millis(from_utc_timestamp(timestamp, time_zone))
    return (pmod(wall_clock_ms, lit(DAY_MS)) / HOUR_MS).cast("int")


def is_weekend(timestamp: Column | str, time_zone: str) -> Column:
    return weekday(local_date(timestamp, time_zone)) >= 5
