"""Detect episodes in which a signal exceeds a threshold.

Every key starts inactive. A value above the threshold switches it ON, and the next value at or below
the threshold switches it OFF. Null and non-finite values are skipped and do not end an episode.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count_if, lit, when

from tideweir.functions.columns import Names, to_name_list
from tideweir.functions.numbers import finite_or_null
from tideweir.functions.times import window_start
from tideweir.operators.ordering import IS_NEW, union_with_carried
from tideweir.operators.timeline import (
    Timeline,
    first_row_value,
    lag_value,
    running_sum,
)


def _with_transitions(samples: DataFrame, key: Names, order: Names) -> Timeline:
    """Derive the previous state ``_was_active`` and transition ``_switch`` ('ON', 'OFF' or null) from ``_active``."""
    is_active = col("_active")
    was_active = coalesce("_was_active", lit(False))
    transition = when(is_active & ~was_active, "ON").when(
        ~is_active & was_active, "OFF"
    )
    lagged = Timeline.of(samples, key, order).scan(_was_active=lag_value(is_active))
    return lagged.with_columns(_was_active=was_active, _switch=transition)


def _with_active_flag(
    samples: DataFrame, value_col: str, threshold: float
) -> DataFrame:
    return samples.where(finite_or_null(value_col).isNotNull()).withColumn(
        "_active", col(value_col) > threshold
    )


def threshold_events(
    samples: DataFrame, key: Names, order: Names, value_col: str, threshold: float = 0.0
) -> DataFrame:
    """Return the rows where a key's signal crosses the threshold, with ``event_value`` 'ON' or 'OFF'."""
    transitions = _with_transitions(
        _with_active_flag(samples, value_col, threshold), key, order
    ).rows
    return transitions.where("_switch IS NOT NULL").select(
        *samples.columns, col("_switch").alias("event_value")
    )


def find_episodes(
    samples: DataFrame,
    key: Names,
    order: Names,
    value_col: str,
    threshold: float = 0.0,
    *,
    marks: Names | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Return one row per episode, including open episodes.

    * ``episode_no`` starts at 1 for each key, and ``is_open`` is true if there is no OFF row yet.
    * ``on_<mark>`` and ``off_<mark>`` copy the ``marks`` columns (by default the order columns) from
      the ON and OFF rows.
    * ``readings`` and ``total`` are the count and sum of values after the ON row, up to and including the OFF row.
    * ``spikes`` and ``peak`` are the count and maximum of values above the threshold.

    ``carried`` holds the ``readings`` and ``total`` of episodes still open from earlier batches.
    These episodes continue in this batch, with null ``on_`` columns.
    """
    key = to_name_list(key)
    order = to_name_list(order)
    marks = order if marks is None else to_name_list(marks)
    new_samples = _with_active_flag(samples, value_col, threshold).withColumns(
        {"readings": lit(1).cast("long"), "total": col(value_col).cast("double")}
    )
    if carried is not None:
        carried = carried.select(*key, "readings", "total", lit(True).alias("_active"))

    def build_transition_aggs(transition: str) -> list[Column]:
        at_transition = col("_switch") == transition
        return [
            F.max(when(at_transition, col(name))).alias(f"{transition.lower()}_{name}")
            for name in marks
        ]

    is_counted = col("_was_active") | ~col(IS_NEW)
    return (
        _with_transitions(
            union_with_carried(carried, new_samples), key, [IS_NEW, *order]
        )
        .where(col("_active") | col("_was_active"))
        .scan(episode_no=running_sum((~col("_was_active")).cast("int")))
        .rows.groupBy(*key, "episode_no")
        .agg(
            bool_and("_active").alias("is_open"),
            *build_transition_aggs("ON"),
            *build_transition_aggs("OFF"),
            *[
                F.sum(when(is_counted, col(name)).otherwise(0)).alias(name)
                for name in ("readings", "total")
            ],
            count_if("_active").alias("spikes"),
            F.max(value_col).alias("peak"),
        )
    )


def episode_stats(
    samples: DataFrame, key: Names, order: Names, value_col: str, threshold: float = 0.0
) -> DataFrame:
    """Return the closed episodes from `find_episodes`, with the ``mean`` of their readings."""
    closed_episodes = find_episodes(samples, key, order, value_col, threshold).where(
        ~col("is_open")
    )
    return closed_episodes.withColumn("mean", col("total") / col("readings")).drop(
        "is_open"
    )


def spike_frames(
    samples: DataFrame,
    key: Names,
    order: Names,
    value_col: str,
    duration: timedelta,
    threshold: float = 50.0,
) -> DataFrame:
    """Return all rows of the frames whose ``first_value`` exceeds the threshold.

    Frames are epoch-aligned tumbling windows over the first order column (a timestamp), labeled by ``frame_start``.
    """
    order = to_name_list(order)
    windowed = samples.where(finite_or_null(value_col).isNotNull()).withColumn(
        "frame_start", window_start(order[0], duration)
    )
    timeline = Timeline.of(windowed, [*to_name_list(key), "frame_start"], order)
    return timeline.scan(first_value=first_row_value(value_col)).rows.where(
        col("first_value") > threshold
    )
