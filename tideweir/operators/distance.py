"""Distances along GPS tracks. Points have ``latitude`` and ``longitude`` in degrees."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tideweir.functions.columns import Names, to_name_list
from tideweir.functions.geo import KM_PER_UNIT, ellipsoid_km, is_valid_position
from tideweir.operators.ordering import IS_NEW, union_with_carried, with_previous_values
from tideweir.operators.timeline import Timeline, lag_value, running_sum

DistanceFn = Callable[[Column, Column, Column, Column], Column]

POSITION = ("latitude", "longitude")

# Decimal addition is associative, so the cumulative distance never decreases at the
# boundaries between a track's slices or batches.
_EXACT_DISTANCE = "decimal(28, 12)"


def filter_valid_points(points: DataFrame, key: Names) -> DataFrame:
    """Return the points with a non-null track key and both coordinates in range."""
    valid_points = points.where(is_valid_position(col("latitude"), col("longitude")))
    return valid_points.dropna(subset=to_name_list(key))


def step_distances(
    points: DataFrame, key: Names, order: Names, distance_fn: DistanceFn = ellipsoid_km
) -> DataFrame:
    """Add ``step_km``, the distance between consecutive valid points, dropping each track's first point.

    The previous point's position and order columns are added as ``previous_<column>``.
    """
    paired = with_previous_values(
        filter_valid_points(points, key), key, order, [*to_name_list(order), *POSITION]
    )
    coordinates = [
        col(name) for name in ("previous_latitude", "previous_longitude", *POSITION)
    ]
    return paired.where("previous_latitude IS NOT NULL").withColumn(
        "step_km", distance_fn(*coordinates)
    )


def cumulative_distance(
    points: DataFrame,
    key: Names,
    order: Names,
    unit: str = "km",
    distance_fn: DistanceFn = ellipsoid_km,
    *,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Return each valid point with its cumulative ``distance``, which is null for a track's first point.

    ``carried`` holds the state from previous batches: each track's last position and ``distance``.
    """
    if unit not in KM_PER_UNIT:
        raise ValueError(f"unit must be one of {sorted(KM_PER_UNIT)}, not {unit!r}")
    new_points = filter_valid_points(points, key).withColumn(
        "distance", lit(None).cast("double")
    )
    coordinates = [
        col(name) for name in ("_before.latitude", "_before.longitude", *POSITION)
    ]
    step_distance = coalesce("distance", distance_fn(*coordinates) / KM_PER_UNIT[unit])
    return (
        Timeline.of(
            union_with_carried(carried, new_points), key, [IS_NEW, *to_name_list(order)]
        )
        .scan(_before=lag_value(struct(*POSITION)))
        .with_columns(distance=step_distance.cast(_EXACT_DISTANCE))
        .scan(distance=running_sum("distance"))
        .rows.where(IS_NEW)
        .withColumn("distance", col("distance").cast("double"))
        .drop(IS_NEW, "_before")
    )


def track_lengths(
    points: DataFrame, key: Names, order: Names, distance_fn: DistanceFn = ellipsoid_km
) -> DataFrame:
    """Return the count of valid ``points`` and total ``distance_km`` for tracks with at least two valid points."""
    steps_by_track = step_distances(points, key, order, distance_fn).groupBy(
        *to_name_list(key)
    )
    return steps_by_track.agg(
        (count("*") + 1).alias("points"), F.sum("step_km").alias("distance_km")
    )
