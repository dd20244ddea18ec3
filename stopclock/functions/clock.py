"""Conversions between UTC epoch seconds, local timestamps and timetable seconds.

Local (wall-clock) timestamps are always ``timestamp_ntz``, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

DEFAULT_TIMEZONE = "America/New_York"
DAY_SECONDS = 86400
# Loggers write 0 for "unknown" and sometimes use milliseconds; both fall outside this range.
_EPOCH_RANGE = (1, 2**31 - 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add whole or fractional seconds to a local timestamp, using wall-clock arithmetic."""
    return timestamp + seconds * expr("INTERVAL 1 SECOND")


def is_plausible_epoch(epoch_seconds: Column) -> Column:
    """Return whether a logged timestamp is in the valid range for UTC epoch seconds."""
    return epoch_seconds.between(*_EPOCH_RANGE)


def local_datetime(epoch_seconds: Column, timezone: str = DEFAULT_TIMEZONE) -> Column:
    """Convert epoch seconds to a DST-aware local timestamp, or null if the epoch is out of range."""
    instant = timestamp_seconds(when(is_plausible_epoch(epoch_seconds), epoch_seconds))
    return add_seconds(
        timestamp_ntz_literal(datetime(1970, 1, 1)),
        unix_seconds(from_utc_timestamp(instant, timezone)),
    )


def seconds_of_day(timestamp: Column) -> Column:
    """Return the wall-clock seconds since midnight, from 0 to 86399."""
    return seconds_between(start_of_day(timestamp), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def wall_clock_seconds(timestamp: Column) -> Column:
    """Return the whole wall-clock seconds since 1970, for sorting and bucketing local timestamps numerically."""
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def start_of_day(timestamp: Column) -> Column:
    """Return midnight at the start of the day for a date or local timestamp."""
    return timestamp.cast("date").cast("timestamp_ntz")


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC calendar date."""
    return date_from_unix_date(floor(epoch_seconds / DAY_SECONDS).cast("int"))
