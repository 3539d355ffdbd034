"""Queries on GPS tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideweir.functions.columns import evaluate_once
from tideweir.functions.geo import KM_PER_UNIT, sphere_km
from tideweir.functions.times import US_DATETIME_FORMAT, parse_time
from tideweir.jobs import tracks
from tideweir.operators.distance import (
    cumulative_distance,
    step_distances,
    track_lengths,
)
from tideweir.plans.catalog import load, get_table_path
from tideweir.session import new_work_dir

_POINTS_TABLE = "track_points"
_RECORDED_ORDER = ["point_time", "point_id"]


def _load_timestamped_points(spark: SparkSession, tables: str) -> DataFrame:
    points = load(spark, tables, _POINTS_TABLE).withColumn(
        "point_time", evaluate_once(parse_time("time_text", US_DATETIME_FORMAT))
    )
    return points.where("point_time IS NOT NULL").drop("time_text")


def track_step_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Pair each point with the previous one on its track and compute the ellipsoidal distance between them."""
    steps = step_distances(
        _load_timestamped_points(spark, tables), "track_id", _RECORDED_ORDER
    )
    return steps.select(
        "point_id",
        "track_id",
        "previous_point_id",
        "previous_latitude",
        "previous_longitude",
        "step_km",
        (col("step_km") / KM_PER_UNIT["miles"]).alias("step_miles"),
    )


def track_cumulative_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the cumulative distance in km in event-time order, omitting each track's first point."""
    distances = cumulative_distance(
        _load_timestamped_points(spark, tables), "track_id", _RECORDED_ORDER
    )
    non_null_distances = distances.where("distance IS NOT NULL")
    return non_null_distances.select(
        "point_id", "track_id", "point_time", col("distance").alias("distance_km")
    )


def track_distance_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each track's length on a sphere, to within 0.6% of its ellipsoidal length."""
    return track_lengths(
        load(spark, tables, _POINTS_TABLE), "track_id", "point_id", sphere_km
    )


def track_cumulative_distance_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the cumulative distance in km at each incoming point in a streaming job."""
    output_dir = new_work_dir(spark, "distances")
    return tracks.running_distances(
        spark, get_table_path(tables, _POINTS_TABLE), output_dir, file_format="parquet"
    )


def track_count_frames_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Group each device's points into frames of five, emitting only complete frames."""
    return tracks.buffer_points(
        spark,
        get_table_path(tables, _POINTS_TABLE),
        new_work_dir(spark, "frames"),
        file_format="parquet",
    )


def track_replay_miles_job(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the points to recompute each track's total in miles, alongside its previous total in km."""
    return tracks.replay_distances(
        spark,
        get_table_path(tables, _POINTS_TABLE),
        new_work_dir(spark, "replay"),
        file_format="parquet",
    )
