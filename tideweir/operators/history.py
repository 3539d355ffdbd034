"""Filter and downsample stored time series with timestamps in epoch nanoseconds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, struct

from tideweir.functions.columns import Names, to_name_list
from tideweir.functions.numbers import floor_to_multiple
from tideweir.functions.times import to_nanos
from tideweir.operators.keyed import lookup

# This bucket width gives about 39 buckets per five-minute chart.
CHART_BUCKET_NS = 7_791_291_230
CHART_SPAN = timedelta(minutes=5)


def select_history(
    df: DataFrame,
    key: str,
    *,
    streams: Sequence[str] | None = None,
    since_ns: int | None = None,
    lookback: timedelta | None = None,
    tags: Mapping[str, str] | None = None,
    time_col: str = "ts_ns",
) -> DataFrame:
    """Filter rows by stream, start time and tag values. A row must match every filter and tag.

    ``since_ns`` is an absolute lower bound. ``lookback`` is relative to each stream's latest row,
    regardless of that row's tags. Both bounds are inclusive, and omitted filters match all rows.
    """
    if streams is not None:
        df = df.where(col(key).isin(list(streams)))
    if since_ns is not None:
        df = df.where(col(time_col) >= since_ns)
    if lookback is not None:
        cutoffs = df.groupBy(key).agg(
            (F.max(time_col) - to_nanos(lookback)).alias("_since")
        )
        df = (
            lookup(df, cutoffs, key, "inner")
            .where(col(time_col) >= col("_since"))
            .drop("_since")
        )
    for tag, tag_value in (tags or {}).items():
        df = df.where(col(tag) == tag_value)
    return df


def bucket_mean(
    df: DataFrame,
    key: Names,
    value_col: str,
    width_ns: int = CHART_BUCKET_NS,
    time_col: str = "ts_ns",
) -> DataFrame:
    """Return the ``row_count`` and mean of ``value_col`` per key and non-empty, epoch-aligned time bucket."""
    bucket = floor_to_multiple(time_col, width_ns).alias("bucket_start_ns")
    return df.groupBy(*to_name_list(key), bucket).agg(
        count("*").alias("row_count"), avg(value_col).alias(value_col)
    )


def bucket_first(
    df: DataFrame,
    key: Names,
    order: Names,
    keep: Names,
    width_ns: int = CHART_BUCKET_NS,
    time_col: str = "ts_ns",
) -> DataFrame:
    """Return the ``keep`` columns of the first row, by ``order``, per key and epoch-aligned time bucket."""
    key = to_name_list(key)
    bucket = floor_to_multiple(time_col, width_ns).alias("bucket_start_ns")
    first_row = min_by(struct(*to_name_list(keep)), struct(*to_name_list(order))).alias(
        "_first"
    )
    return (
        df.groupBy(*key, bucket)
        .agg(first_row)
        .select(*key, "bucket_start_ns", "_first.*")
    )
