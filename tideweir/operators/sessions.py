"""Gap-based sessionisation with nanosecond precision.

Spark's ``session_window`` has microsecond precision, cannot be closed by a stop event, and sorts all rows
of a key in one task. Input rows must have ``ts_ns`` and ``seq`` and are ordered by those columns.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tideweir.functions.columns import Names
from tideweir.functions.times import to_nanos
from tideweir.operators.timeline import (
    Timeline,
    lead_value,
    nearest_non_null,
    lag_value,
    running_sum,
)


def to_single_row_runs(df: DataFrame, is_stop: Column | bool = False) -> DataFrame:
    """Convert each row to its own run, with ``first_seq``, ``start_ns`` and a ``length`` of 1.

    A row matching ``is_stop`` is a stop event: it closes the preceding session and is not part of any session.
    """
    run_columns = {
        "first_seq": col("seq"),
        "start_ns": col("ts_ns"),
        "length": lit(1).cast("long"),
    }
    return df.withColumns({**run_columns, "stops": lit(is_stop)})


def merge_runs(runs: DataFrame, key: Names, gap: timedelta) -> DataFrame:
    """Merge each key's runs that are at most ``gap`` apart into sessions.

    Each session is represented by its last row, with the ``first_seq`` and ``start_ns`` of its first row and its
    row count in ``length``. A session is itself a run, so an open session can be merged with later rows.
    ``stopped_ns`` is the time of the stop event that closed it within the gap, or null if there was none.
    """
    prev_run = col("_before")
    next_run = col("_after")
    gap_ns = to_nanos(gap)
    continues_session = coalesce(
        ~prev_run["stops"] & (col("start_ns") - prev_run["ts_ns"] <= gap_ns), lit(False)
    )
    has_next_within_gap = coalesce(
        next_run["start_ns"] - col("ts_ns") <= gap_ns, lit(False)
    )
    session_start = struct(
        "first_seq", "start_ns", (col("_rows") - col("length")).alias("rows_before")
    )
    session_columns = {
        "first_seq": col("_head.first_seq"),
        "start_ns": col("_head.start_ns"),
        "length": col("_rows") - col("_head.rows_before"),
        "stopped_ns": when(has_next_within_gap, next_run["start_ns"]),
    }
    return (
        Timeline.of(runs, key, ["ts_ns", "seq"])
        .scan(
            _before=lag_value(struct("ts_ns", "stops")),
            _after=lead_value(struct("start_ns", "stops")),
            _rows=running_sum("length"),
        )
        .where(~col("stops"))
        .scan(_head=nearest_non_null(when(~continues_session, session_start)))
        .rows.where(~has_next_within_gap | next_run["stops"])
        .withColumns(session_columns)
        .drop("_before", "_after", "_rows", "_head")
    )
