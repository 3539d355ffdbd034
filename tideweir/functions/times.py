"""Strict timestamp parsing, formatting and epoch arithmetic. Strings without a time zone are treated as UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    get_json_object,
    lit,
    struct,
    substring,
    timestamp_micros,
    to_json,
    try_to_timestamp,
    unix_micros,
    when,
)

from tideweir.functions.columns import ColumnOrName, to_column
from tideweir.functions.numbers import floor_to_multiple, floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Datetime patterns for spreadsheet exports, column-oriented messages and published timestamps.
US_DATETIME_FORMAT = "M/d/yyyy H:mm"
SQL_DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_MILLISECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

_ISO_SECONDS_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_MICROS_PER_UNIT = {"us": 1, "ms": 1_000, "s": 1_000_000}


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_nanos(duration: timedelta) -> int:
    return to_micros(duration) * 1_000


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a timezone-aware UTC datetime. Naive values are assumed to be UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def floor_to_interval(dt: datetime, every: timedelta) -> datetime:
    """Round ``dt`` down to the nearest epoch-aligned multiple of ``every``."""
    return EPOCH + (to_utc(dt) - EPOCH) // every * every


def parse_iso(
    text: ColumnOrName, *, needs_fraction: bool = False, digits: int = 6
) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits, truncated to ``digits`` places.

    Return null for any other format or for an invalid date or time.
    """
    pattern = _ISO_SECONDS_PATTERN + (
        r"\.\d{1,6}\z" if needs_fraction else r"(?:\.\d{1,6})?\z"
    )
    truncated = substring(text, 1, len("yyyy-MM-ddTHH:mm:ss.") + digits)
    return when(
        to_column(text).rlike(pattern),
        concat(truncated, lit("Z")).try_cast("timestamp"),
    )


def parse_time(text: ColumnOrName, fmt: str) -> Column:
    """Parse ``text`` with the Spark datetime pattern ``fmt``. Return null for malformed or invalid timestamps."""
    return try_to_timestamp(concat(text, lit("Z")), lit(f"{fmt}X"))


def format_time(timestamp: ColumnOrName, fmt: str = ISO_MILLISECONDS_FORMAT) -> Column:
    """Format a timestamp in UTC. ``date_format`` would use the session time zone instead."""
    json_str = to_json(
        struct(to_column(timestamp).alias("time")),
        {"timestampFormat": fmt, "timeZone": "UTC"},
    )
    return get_json_object(json_str, "$.time")


def from_epoch(value: ColumnOrName, unit: str) -> Column:
    """Convert epoch ``s``, ``ms``, ``us`` or ``ns`` to a timestamp. Nanoseconds are floored to microseconds."""
    value = to_column(value).cast("long")
    return timestamp_micros(
        floor_div(value, 1_000) if unit == "ns" else value * _MICROS_PER_UNIT[unit]
    )


def to_epoch(timestamp: ColumnOrName, unit: str) -> Column:
    """Convert a timestamp to integer epoch ``s``, ``ms``, ``us`` or ``ns``."""
    micros = unix_micros(timestamp)
    return micros * 1_000 if unit == "ns" else floor_div(micros, _MICROS_PER_UNIT[unit])


def window_start(timestamp: ColumnOrName, every: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window ``[start, start + every)`` containing ``timestamp``."""
    return timestamp_micros(floor_to_multiple(unix_micros(timestamp), to_micros(every)))


def window_end(timestamp: ColumnOrName, every: timedelta) -> Column:
    """Return the end of the epoch-aligned tumbling window ``[end - every, end)`` containing ``timestamp``."""
    return timestamp_micros(
        floor_to_multiple(unix_micros(timestamp), to_micros(every)) + to_micros(every)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), to_micros(DAY)).cast("int")
    )


def processing_time(fixed_time: datetime | None = None) -> Column:
    """Return the current query timestamp, or ``fixed_time`` if given, for reproducible runs."""
    return current_timestamp() if fixed_time is None else lit(to_utc(fixed_time))
