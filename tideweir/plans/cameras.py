"""Queries over vehicle counts from traffic cameras."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideweir.functions.times import from_epoch, utc_date
from tideweir.jobs import cameras
from tideweir.operators.keyed_functions import KeyedFunction, State, apply_per_key
from tideweir.operators.maxima import (
    VEHICLE_CLASSES,
    fleet_totals,
    high_water_marks,
    running_fleet_totals,
    trailing_max,
)
from tideweir.operators.ordering import filter_value_changes
from tideweir.plans.catalog import load, get_table_path
from tideweir.session import new_work_dir

_FRAMES_TABLE = "camera_counts"
_COUNT_COLUMNS = ("vehicles", *VEHICLE_CLASSES)


def camera_trailing_max(spark: SparkSession, tables: str) -> DataFrame:
    """Return each frame with its camera's maximum counts over the trailing 24 hours."""
    max_df = trailing_max(
        load(spark, tables, _FRAMES_TABLE), "stream_id", _COUNT_COLUMNS
    )
    return max_df.select(
        "seq", "stream_id", "ts_ns", *[f"max_{column}" for column in _COUNT_COLUMNS]
    )


def camera_max_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the times at which a camera's trailing 24-hour maximum vehicle count changes."""
    frames = load(spark, tables, _FRAMES_TABLE).select(
        "seq", "stream_id", "ts_ns", "vehicles"
    )
    max_df = trailing_max(frames, "stream_id", "vehicles")
    changes = filter_value_changes(
        max_df, "stream_id", ["ts_ns", "seq"], "max_vehicles", like=frames
    )
    return changes.select(
        "stream_id",
        "ts_ns",
        "max_vehicles",
        col("previous_value").alias("previous_max"),
    )


def camera_high_water_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the all-time maximum counts for each camera."""
    max_df = high_water_marks(
        load(spark, tables, _FRAMES_TABLE), "stream_id", _COUNT_COLUMNS
    )
    return max_df.withColumnsRenamed(
        {column: f"max_{column}" for column in _COUNT_COLUMNS}
    )


def camera_fleet_daily_peaks(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the per-camera peak counts across the fleet for each UTC day."""
    frames = load(spark, tables, _FRAMES_TABLE).withColumn(
        "day", utc_date(from_epoch("ts_ns", "ns"))
    )
    return fleet_totals(high_water_marks(frames, ["day", "stream_id"]), by="day")


def camera_fleet_totals_running(spark: SparkSession, tables: str) -> DataFrame:
    """Return the running fleet totals after each frame, accumulated in arrival order."""
    return running_fleet_totals(load(spark, tables, _FRAMES_TABLE), "stream_id", "seq")


def camera_fleet_totals_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all frames and return the final fleet totals."""
    return cameras.keep_fleet_totals(
        spark,
        get_table_path(tables, _FRAMES_TABLE),
        new_work_dir(spark, "fleet-totals"),
    )


def traffic_camera_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return the incoming frames at which a camera's trailing 24-hour maximum changes."""
    return cameras.watch_traffic(
        spark, get_table_path(tables, _FRAMES_TABLE), new_work_dir(spark, "traffic")
    )


def _emit_first_occurrences(frames: pa.RecordBatch, state: State) -> pa.RecordBatch:
    counts = frames["vehicles"].to_numpy(zero_copy_only=False)
    seen = state["seen"]
    first_indices = np.sort(np.unique(counts, return_index=True)[1])
    new_indices = first_indices[
        [np.isfinite(count) and count not in seen for count in counts[first_indices]]
    ]
    first_occurrences = frames.take(new_indices).append_column(
        "rows_seen", state["rows_seen"] + new_indices + 1
    )
    first_occurrences = first_occurrences.append_column(
        "distinct_values", len(seen) + np.arange(len(new_indices)) + 1
    )
    seen.update(dict.fromkeys(counts[new_indices].tolist(), True))
    state["rows_seen"] += len(frames)
    return first_occurrences


FIRST_OCCURRENCES = KeyedFunction(
    _emit_first_occurrences,
    result_schema="seq bigint, stream_id string, vehicles double, rows_seen bigint, distinct_values bigint",
    state_schema="rows_seen bigint, seen map<double, boolean>",
    initial={"rows_seen": 0, "seen": {}},
    merge=lambda earlier_state, later_state: {
        "rows_seen": earlier_state["rows_seen"] + later_state["rows_seen"],
        "seen": earlier_state["seen"] | later_state["seen"],
    },
)


def user_keyed_function_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Find the first occurrence of each vehicle count per camera by streaming frames through a keyed function."""
    output_dir = new_work_dir(spark, "first-sightings")
    return cameras.apply_per_camera(
        spark,
        get_table_path(tables, _FRAMES_TABLE),
        output_dir,
        function=FIRST_OCCURRENCES,
    )


def user_keyed_function_table(spark: SparkSession, tables: str) -> DataFrame:
    """Find the same first occurrences as `user_keyed_function_stream`, as a batch backfill over stored frames."""
    frames = load(spark, tables, _FRAMES_TABLE).select("seq", "stream_id", "vehicles")
    return apply_per_key(frames, "stream_id", "seq", FIRST_OCCURRENCES)


def camera_state_export_job(spark: SparkSession, tables: str) -> DataFrame:
    """Export each camera's trailing 24-hour state from the state store of a stopped streaming query."""
    return cameras.export_peak_state(
        spark,
        get_table_path(tables, _FRAMES_TABLE),
        new_work_dir(spark, "camera-state"),
    )
