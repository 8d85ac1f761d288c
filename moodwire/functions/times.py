"""UTC time bucketing, computed from the epoch so that it is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    timestamp_micros,
    unix_micros,
)

from moodwire.functions.numbers import floor_divide

# Durations in microseconds, the resolution of Spark's timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_bucket(timestamp: Column | str, width: int) -> Column:
    """Return the index, counted from the epoch, of the ``width``-microsecond bucket containing ``timestamp``."""
    return floor_divide(unix_micros(timestamp), width)


def time_bucket_start(bucket: Column | int, width: int) -> Column:
    """Return the start timestamp of a bucket produced by :func:`time_bucket`."""
    return timestamp_micros(lit(bucket).cast("bigint") * width)


def utc_hour(timestamp: Column | str) -> Column:
    return time_bucket_start(time_bucket(timestamp, HOUR), HOUR)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def epoch_day_to_date(epoch_day: int) -> date:
    """Convert days since the Unix epoch to a calendar date."""
    return date(1970, 1, 1) + timedelta(days=epoch_day)
