"""Time-range scans of stored measurements whose ``time_recorded`` is an ISO 8601 string."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tideweir.functions.times import EPOCH, SECOND, to_utc, floor_to_interval
from tideweir.operators.downsampling import with_event_time

DEFAULT_LOOKBACK = timedelta(minutes=5)


def scan_between(
    readings: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return readings with an ``event_time`` in ``[start, end)``, or all before ``end`` if ``start`` is ``None``.

    ISO 8601 strings sort chronologically, so the raw strings are filtered first, at second precision. That
    predicate is pushed down to the Parquet scan, which skips files and row groups outside the range.
    """
    time_recorded = col("time_recorded")
    event_time = col("event_time")
    pushdown_filter = time_recorded < _format_iso_seconds(end + SECOND)
    exact_filter = event_time < to_utc(end)
    if start is not None:
        pushdown_filter = pushdown_filter & (
            time_recorded >= _format_iso_seconds(start)
        )
        exact_filter = exact_filter & (event_time >= to_utc(start))
    return with_event_time(readings.where(pushdown_filter)).where(exact_filter)


def scan_recent(
    readings: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return readings in ``[as_of - lookback, as_of)``, by default the polling window with the latest reading."""
    as_of = as_of or get_history_end(readings, lookback)
    return scan_between(readings, as_of - lookback, as_of)


def get_history_end(readings: DataFrame, every: timedelta) -> datetime:
    """Return the first epoch-aligned multiple of ``every`` after the latest reading."""
    max_micros = (
        with_event_time(readings.select("time_recorded"))
        .agg(unix_micros(F.max("event_time")))
        .first()[0]
    )
    return (
        floor_to_interval(EPOCH + timedelta(microseconds=max_micros or 0), every)
        + every
    )


def _format_iso_seconds(timestamp: datetime) -> str:
    return to_utc(timestamp).replace(tzinfo=None).isoformat(timespec="seconds")
