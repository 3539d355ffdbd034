"""Row-level transformations that work on both batch and streaming DataFrames without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
)

from tideweir.functions.columns import ColumnOrName, to_column
from tideweir.functions.numbers import finite_or_null
from tideweir.functions.times import processing_time


def project(
    df: DataFrame,
    keep: Sequence[str] = ("*",),
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Select, drop and then rename columns, as specified in a job's configuration."""
    return df.select(*keep).drop(*drop).withColumnsRenamed(dict(rename or {}))


def with_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls in the given columns with their defaults, adding any columns missing from ``df``."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: (
                coalesce(name, lit(default))
                if name in existing_columns
                else lit(default)
            )
            for name, default in defaults.items()
        }
    )


def with_processing_time(
    df: DataFrame,
    column: str,
    clock: datetime | None = None,
    *,
    only_if_missing: bool = False,
) -> DataFrame:
    """Set ``column`` to the processing time. With ``only_if_missing``, keep existing non-null values."""
    now = processing_time(clock)
    return (
        with_defaults(df, {column: now})
        if only_if_missing
        else df.withColumn(column, now)
    )


def key_by(df: DataFrame, field: ColumnOrName, prefix: str = "") -> DataFrame:
    """Set ``stream_id`` to ``prefix`` plus ``field``. Pass a column to split a stream, or a literal to merge streams."""
    return df.withColumn(
        "stream_id", concat(lit(prefix), to_column(field).cast("string"))
    )


def with_lineage(
    df: DataFrame, stream_id: ColumnOrName, parent: ColumnOrName
) -> DataFrame:
    """Set ``stream_id`` on derived rows and append their source stream to ``parents``."""
    keyed_df = with_defaults(
        key_by(df, stream_id), {"parents": array().cast("array<string>")}
    )
    return keyed_df.withColumn("parents", array_append("parents", to_column(parent)))


def threshold_filter(
    df: DataFrame, value: ColumnOrName, threshold: float = 50.0
) -> DataFrame:
    """Keep rows whose value is finite and strictly above the threshold."""
    return df.where((to_column(value) > threshold) & finite_or_null(value).isNotNull())


def route_events(
    events: DataFrame, routes: Mapping[str, str], value_column: str = "event_value"
) -> DataFrame:
    """Set each event's ``action`` by exact match of its value in ``routes``, dropping unmatched events."""
    action_map = map_from_arrays(lit(list(routes)), lit(list(routes.values()))).cast(
        "map<string,string>"
    )
    return events.where(col(value_column).isin(list(routes))).withColumn(
        "action", action_map[col(value_column)]
    )


def merge_topics(topics: Mapping[str, DataFrame], marker: str = "topic") -> DataFrame:
    """Union topics with different schemas, recording each row's source topic in the ``marker`` column."""
    tagged_dfs = [
        df.select(lit(name).alias(marker), "*") for name, df in topics.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
