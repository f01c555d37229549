"""Lateness checks on `arrival_time`, shared by the streaming jobs and their reports."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import unix_micros

from kerbline.functions.clock import to_micros

# How long the streaming jobs wait for out-of-order events.
MAX_DELAY = timedelta(seconds=60)
# Jobs that match individual events ignore messages delayed by at least this long.
DEDUPLICATION_WINDOW = timedelta(hours=1)
# By default, those jobs retain state this much longer in case input files arrive out of order.
FILE_MAX_OUT_OF_ORDERNESS = timedelta(minutes=15)


def arrived_before(timestamp: Column, delay: timedelta) -> Column:
    """Check whether the row arrived less than `delay` after `timestamp`."""
    return unix_micros("arrival_time") < unix_micros(timestamp) + to_micros(delay)
