"""Arithmetic on `timestamp_ntz` columns, independent of the session and system time zones.

Spark's `date_trunc`, `date_format`, `unix_timestamp` and the cast to `timestamp` convert through the
session time zone, where some local times don't exist. These expressions avoid that conversion.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    substring_index,
    timestamp_micros,
    translate,
    trunc,
    unix_micros,
    window,
)

MICROS_PER_SECOND = 1_000_000


def timestamp_ntz_literal(text: str) -> Column:
    """Return a `timestamp_ntz` literal from a string such as '2024-03-01' or '2024-03-14 23:00:00'."""
    return lit(text).cast("timestamp_ntz")


def seconds(amount: float) -> Column:
    """Return an interval literal of `amount` seconds."""
    return expr(f"INTERVAL '{amount:.6f}' SECOND")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return call_function(
        "div", _to_column(end) - _to_column(start), seconds(1 / MICROS_PER_SECOND)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in fractional seconds, as a double."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp: Column | str) -> Column:
    return micros_between(timestamp_ntz_literal("1970-01-01"), timestamp)


def ntz_to_utc_timestamp(timestamp: Column | str) -> Column:
    """Convert a `timestamp_ntz` to a `timestamp`, interpreting it as UTC."""
    return timestamp_micros(epoch_micros(timestamp))


def as_timestamp_ntz(value: Column | str, data_type: str) -> Column:
    """Convert a `data_type` column to `timestamp_ntz`. Instants use UTC; unparseable text becomes null."""
    if data_type == "timestamp":
        return timestamp_ntz_literal("1970-01-01") + seconds(
            1 / MICROS_PER_SECOND
        ) * unix_micros(value)
    return _to_column(value).try_cast("timestamp_ntz")


def window_start(timestamp: Column | str, width_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `timestamp`, which must not be null."""
    return window(_to_column(timestamp), f"{width_seconds} seconds")["start"]


def date_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def is_in_dates(date_col: Column | str, dates: Collection[date | None]) -> Column:
    """Build a date filter that supports scan pruning. None in `dates` matches null dates."""
    is_listed = _to_column(date_col).isin(
        [lit(str(day)).cast("date") for day in dates if day]
    )
    return is_listed | _to_column(date_col).isNull() if None in dates else is_listed


def month_start(timestamp: Column | str) -> Column:
    return trunc(date_of(timestamp), "month")


def format_compact_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` as yyyyMMdd_HHmmss, for file and directory names."""
    whole_seconds = substring_index(_to_column(timestamp).cast("string"), ".", 1)
    return translate(whole_seconds, " -:", "_")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
