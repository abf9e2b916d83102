"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, make_dt_interval, unix_micros

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal. Plain `lit` would interpret the value in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def earliest_sort_key(timestamp: Column) -> Column:
    """Return a sort key that is largest for the earliest timestamp."""
    return timestamp_ntz_lit(_EPOCH) - timestamp


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours from `start` to `end`. Dates are treated as midnight."""
    elapsed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return elapsed.cast("decimal(20, 6)").cast("double") / 3600


def epoch_hours(timestamp: Column) -> Column:
    """Return fractional hours since the Unix epoch."""
    return hours_between(timestamp_ntz_lit(_EPOCH), timestamp)


def as_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to `timestamp_ntz` in UTC."""
    return timestamp_ntz_lit(_EPOCH) + unix_micros(timestamp) * expr(
        "INTERVAL 1 MICROSECOND"
    )
