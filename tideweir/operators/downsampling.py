"""Tumbling-window averages of sensor readings. A window ``[start, end)`` is labeled by its end time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, window

from tideweir.functions.columns import Names, to_name_list, evaluate_once
from tideweir.functions.times import (
    EPOCH,
    MINUTE,
    to_micros,
    parse_iso,
    to_epoch,
    window_end,
)
from tideweir.operators.timeline import Timeline, running_max


def with_event_time(readings: DataFrame, time_col: str = "time_recorded") -> DataFrame:
    """Replace the ISO string ``time_col`` with ``event_time``, truncated to milliseconds. Drop unparseable rows."""
    event_time = parse_iso(time_col, needs_fraction=True, digits=3)
    return (
        readings.withColumn("event_time", evaluate_once(event_time))
        .where("event_time IS NOT NULL")
        .drop(time_col)
    )


def downsample(
    readings: DataFrame,
    key: Names,
    fields: Names,
    every: timedelta = MINUTE,
    watermark_delay: timedelta = timedelta(0),
) -> DataFrame:
    """Return one row per key and window, with the window end ``time``, ``readings`` count and mean of each field.

    In a streaming query, a window closes when the latest event time is ``watermark_delay`` past its end.
    Append mode emits the window once, when it closes. Update mode emits it on every change until then.
    """
    key, fields = to_name_list(key), to_name_list(fields)
    group_cols = [*key, window_end("event_time", every).alias("time")]
    if readings.isStreaming:
        # Clamp to the epoch: Spark's watermark starts there, so earlier readings would always be treated as late.
        clamped = readings.withColumn("_clock", greatest("event_time", lit(EPOCH)))
        readings = clamped.withWatermark(
            "_clock", f"{to_micros(watermark_delay)} microseconds"
        )
        group_cols.append(window("_clock", f"{to_micros(every)} microseconds"))
    return (
        readings.groupBy(*group_cols)
        .agg(
            count("*").alias("readings"), *[avg(field).alias(field) for field in fields]
        )
        .select(*key, "time", "readings", *fields)
    )


def window_totals(
    readings: DataFrame, key: Names, field: str, every: timedelta
) -> DataFrame:
    """Return the count (``readings``) and sum (``total``) of non-null ``field`` values per key and window."""
    return (
        readings.where(col(field).isNotNull())
        .groupBy(*to_name_list(key), window_end("event_time", every).alias("time"))
        .agg(
            count("*").alias("readings"),
            F.sum(col(field).cast("double")).alias("total"),
        )
    )


def window_progress(
    readings: DataFrame, key: Names, field: str, every: timedelta
) -> DataFrame:
    """Return `window_totals` plus each window's latest event time (``newest``), including rows with null ``field``."""
    return readings.groupBy(
        *to_name_list(key), window_end("event_time", every).alias("time")
    ).agg(
        count(field).alias("readings"),
        F.sum(col(field).cast("double")).alias("total"),
        F.max("event_time").alias("newest"),
    )


def coarsen_totals(totals: DataFrame, key: Names, every: timedelta) -> DataFrame:
    """Roll up `window_totals` into longer windows. Keeping sums and counts avoids averaging averages."""
    time_in_window = col("time") - lit(timedelta(microseconds=1))
    return totals.groupBy(
        *to_name_list(key), window_end(time_in_window, every).alias("time")
    ).agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))


def late_readings(
    readings: DataFrame, key: Names, arrival_order: Names, every: timedelta = MINUTE
) -> DataFrame:
    """Return the readings that arrive after their key's maximum event time has reached their ``window_end``.

    ``late_by_ms`` is the difference between the two. Any longer grace period would have accepted the reading.
    """
    return (
        Timeline.of(readings, key, arrival_order)
        .scan(_clock=running_max("event_time"))
        .rows.withColumn("window_end", window_end("event_time", every))
        .withColumn(
            "late_by_ms", to_epoch("_clock", "ms") - to_epoch("window_end", "ms")
        )
        .where(col("_clock") >= col("window_end"))
        .drop("_clock")
    )
