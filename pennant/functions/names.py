"""Build snapshot table names and parse their date suffixes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    lit,
    substr,
    substring_index,
    when,
)


def snapshot_name(snapshot_date: Column, prefix: str) -> Column:
    """Return the snapshot table name: `prefix` followed by the date as yyyyMMdd."""
    return concat(lit(prefix), date_format(snapshot_date, "yyyyMMdd"))


def parse_name_date(name: Column, prefix: str) -> Column:
    """Parse the date from a name that is exactly `prefix` plus a valid yyyyMMdd date; otherwise return null."""
    return when(
        name.startswith(prefix), _parse_compact_date(substr(name, lit(len(prefix) + 1)))
    )


def trailing_date(name: Column) -> Column:
    """Parse the date after the last underscore, ignoring the prefix. Return null if there is no valid date."""
    return _parse_compact_date(substring_index(name, "_", -1))


def _parse_compact_date(text: Column) -> Column:
    # Unlike parsing with a date pattern, a cast is independent of the session time zone and parser policy.
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))
