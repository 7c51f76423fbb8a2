"""Column expressions for dates and timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``unix_timestamp`` convert ``timestamp_ntz`` values using the
session time zone, which shifts times in a daylight saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    floor,
    hour,
    lit,
    make_dt_interval,
    replace,
    substring,
    substring_index,
)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal.

    Comparing a column to this literal allows predicate pushdown, unlike ``to_date(column)``.
    """
    return timestamp_ntz_lit(datetime.combine(day, time.min))


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def format_compact_date(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyyMMdd``."""
    return replace(timestamp.cast("date").cast("string"), lit("-"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def parse_compact_day(digits: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` string as a date. Returns null for an invalid date."""
    parts = substring(digits, 1, 4), substring(digits, 5, 2), substring(digits, 7, 2)
    return concat_ws("-", *parts).try_cast("date")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds as an exact decimal, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, rounded down."""
    return floor(seconds_between(start, end)).cast("bigint")
