"""Peak vehicle counts per camera, and their totals over a fleet of cameras.

Null, non-finite and negative counts are treated as 0, as are missing vehicle class columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    when,
)

from tideweir.functions.columns import Names, to_name_list
from tideweir.functions.numbers import sanitize_count, floor_div
from tideweir.functions.times import DAY, to_nanos
from tideweir.operators.ordering import IS_NEW, union_with_carried
from tideweir.operators.shaping import with_defaults
from tideweir.operators.timeline import Timeline, running_max, running_sum
from tideweir.session import truncate_lineage

VEHICLE_CLASSES = ("bus", "car", "truck", "motorcycle")


def clean_counts(frames: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Fill missing count columns with 0, and replace null, non-finite and negative counts with 0."""
    return with_defaults(frames, dict.fromkeys(count_cols, 0.0)).withColumns(
        {name: sanitize_count(name) for name in count_cols}
    )


def trailing_max(
    frames: DataFrame,
    key: Names,
    count_cols: Names,
    duration: timedelta = DAY,
    *,
    time_col: str = "ts_ns",
    seq_col: str = "seq",
) -> DataFrame:
    """Add ``max_<count>``, the rolling maximum per key over the window of length ``duration`` ending at each row.

    Both bounds are inclusive, at nanosecond precision, so rows with equal timestamps share a window.

    A sliding window frame would be rescanned in full for every row. Instead, time is divided into blocks
    of length ``duration`` (van Herk, 1992). A row's window is a prefix of its own block plus a suffix of
    the previous one. Each row is therefore copied into the next block at the same offset, and the
    result takes two linear scans over a single shuffle.
    """
    key = to_name_list(key)
    count_cols = to_name_list(count_cols)
    width_ns = to_nanos(duration)
    is_copy = col("_echo") == 1
    offset = col("_offset")
    blocks = (
        clean_counts(frames, count_cols)
        .withColumn("_echo", explode(lit([0, 1])))
        .withColumns(
            {
                "_block": floor_div(time_col, width_ns) + col("_echo"),
                "_offset": pmod(time_col, lit(width_ns)),
            }
        )
    )
    scans, max_cols = {}, {}
    for name in count_cols:
        count = col(name)
        scans[f"_start_{name}"] = running_max(when(~is_copy, count))
        scans[f"_end_{name}"] = running_max(when(is_copy, count), ahead=True)
        # The smallest offset ahead is the row's own, so this finds the max count of later rows with the same timestamp.
        tie_key = struct((-offset).alias("nearness"), count.alias("count"))
        scans[f"_tied_{name}"] = running_max(when(~is_copy, tie_key), ahead=True)
        max_cols[f"max_{name}"] = greatest(
            f"_start_{name}", f"_end_{name}", f"_tied_{name}.count"
        )
    scanned = (
        Timeline.of(blocks, [*key, "_block"], ["_offset", "_echo", seq_col])
        .scan(**scans)
        .rows
    )
    return (
        scanned.where(~is_copy)
        .withColumns(max_cols)
        .drop("_echo", "_block", "_offset", *scans)
    )


def high_water_marks(
    frames: DataFrame, key: Names, count_cols: Names = VEHICLE_CLASSES
) -> DataFrame:
    """Return the maximum of each count column per key, keeping the original column names."""
    count_cols = to_name_list(count_cols)
    return (
        clean_counts(frames, count_cols)
        .groupBy(*to_name_list(key))
        .agg(*[F.max(name).alias(name) for name in count_cols])
    )


def fleet_totals(
    max_counts: DataFrame, by: Names = (), classes: Sequence[str] = VEHICLE_CLASSES
) -> DataFrame:
    """Sum `high_water_marks` into ``total_<class>`` and ``total_vehicles``, and count the ``cameras``.

    ``total_vehicles`` is the sum of the class totals, whose peaks may have occurred at different times.
    """
    by = to_name_list(by)
    sums = [coalesce(F.sum(name), lit(0.0)).alias(name) for name in classes]
    return (
        max_counts.groupBy(*by)
        .agg(F.count("*").alias("cameras"), *sums)
        .select(*by, "cameras", *_total_columns(classes))
    )


def running_fleet_totals(
    frames: DataFrame,
    key: Names,
    arrival_col: str,
    classes: Sequence[str] = VEHICLE_CLASSES,
) -> DataFrame:
    """Return the fleet totals as of each frame, with the frame's unique sequence number ``arrival_col``.

    A frame changes a total only when it raises its camera's maximum, so the totals are running sums of
    these sparse increments. For all other frames, only the sequence number is shuffled.
    """
    increments = _running_max_increments(
        frames, to_name_list(key), arrival_col, classes
    )
    arrivals = frames.select(arrival_col)
    sums = {
        name: running_sum(when(col("class") == name, col("gain")).otherwise(0.0))
        for name in classes
    }
    timeline = Timeline.of(
        union_with_carried(increments, arrivals),
        (),
        [arrival_col, IS_NEW],
        like=union_with_carried(None, arrivals),
    )
    return (
        timeline.scan(**sums)
        .rows.where(IS_NEW)
        .select(arrival_col, *_total_columns(classes))
    )


def _running_max_increments(
    frames: DataFrame, key: list[str], arrival_col: str, classes: Sequence[str]
) -> DataFrame:
    """Return the arrivals that raise a key's running maximum for a ``class``, with the increment as ``gain``.

    Only the first occurrence of a count value can raise the maximum.
    """
    counts = clean_counts(frames, classes).unpivot(
        [*key, arrival_col], list(classes), "class", "count"
    )
    first_occurrences = truncate_lineage(
        counts.where("count > 0")
        .groupBy(*key, "class", "count")
        .agg(F.min(arrival_col).alias(arrival_col))
    )
    with_prev_max = Timeline.of(first_occurrences, [*key, "class"], arrival_col).scan(
        record=running_max("count", inclusive=False)
    )
    return with_prev_max.rows.select(
        arrival_col, "class", (col("count") - sanitize_count("record")).alias("gain")
    ).where("gain > 0")


def _total_columns(classes: Sequence[str]) -> list[Column]:
    total_vehicles = sum((col(name) for name in classes), lit(0.0))
    return [
        total_vehicles.alias("total_vehicles"),
        *[col(name).alias(f"total_{name}") for name in classes],
    ]
