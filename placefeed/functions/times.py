"""Timestamp parsing and UTC calendar expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    rlike,
    substr,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Feed timestamps look like "Mon Mar 04 05:00:07 +0200 2024". Spark cannot parse the weekday,
# so the datetime pattern omits it.
_FEED_TIME_SHAPE = r"\A[A-Za-z]{3} [A-Za-z]{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}\z"
_FEED_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def post_time(created_at: Column | str = "created_at") -> Column:
    """Parse a feed timestamp, returning null if it is invalid or in any other format."""
    without_weekday = substr(created_at, lit(5))
    return when(
        rlike(created_at, lit(_FEED_TIME_SHAPE)),
        try_to_timestamp(without_weekday, lit(_FEED_TIME_PATTERN)),
    )


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and `timestamp`."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return timestamp_seconds(period_index(timestamp, HOUR) * HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference from `start` to `end` in whole seconds."""
    return unix_seconds(end) - unix_seconds(start)
