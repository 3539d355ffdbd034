"""Operators that depend on row order within a key.

Spark does not preserve arrival order, so each operator takes ``order``: columns that uniquely order the rows
of a key, typically an event time followed by an offset.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when, xxhash64

from tideweir.functions.columns import Names, to_name_list
from tideweir.functions.numbers import floor_div
from tideweir.operators.timeline import Timeline, lag_value, running_count, running_sum

IS_NEW = "_fresh"


def union_with_carried(carried: DataFrame | None, df: DataFrame) -> DataFrame:
    """Union ``df`` with the ``carried`` state rows that summarise earlier batches.

    `IS_NEW` is false for the carried rows, so they come first when it is the leading sort column.
    """
    new_df = df.withColumn(IS_NEW, lit(True))
    if carried is None:
        return new_df
    return new_df.unionByName(
        carried.withColumn(IS_NEW, lit(False)), allowMissingColumns=True
    )


def with_sequence(
    df: DataFrame,
    order: Names,
    key: Names = (),
    *,
    into: str = "row_no",
    chunk_size: int | None = None,
    carried: DataFrame | None = None,
    task_rows: int | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers per key, or across the whole DataFrame if no key is given.

    If ``chunk_size`` is set, ``chunk_no`` numbers each chunk of that many consecutive rows. ``carried``
    holds the ``rows_before`` count for keys whose numbering began in earlier batches. For ``task_rows``,
    see `Timeline.of`.
    """
    if carried is None:
        counted = Timeline.of(df, key, order, task_rows=task_rows).scan(
            _count=running_count()
        )
    else:
        timeline = Timeline.of(
            union_with_carried(carried, df),
            key,
            [IS_NEW, *to_name_list(order)],
            task_rows=task_rows,
        )
        counted = timeline.scan(
            _count=running_sum(coalesce("rows_before", lit(1)))
        ).where(col(IS_NEW))
    numbered_df = counted.rows.select(*df.columns, (col("_count") - 1).alias(into))
    return (
        numbered_df
        if chunk_size is None
        else numbered_df.withColumn("chunk_no", floor_div(into, chunk_size))
    )


def with_previous_values(
    df: DataFrame, key: Names, order: Names, columns: Names
) -> DataFrame:
    """Add ``previous_<column>`` from the previous row of the same key. It is null for each key's first row."""
    columns = to_name_list(columns)
    lagged_df = (
        Timeline.of(df, key, order).scan(_before=lag_value(struct(*columns))).rows
    )
    return lagged_df.withColumns(
        {f"previous_{name}": col("_before")[name] for name in columns}
    ).drop("_before")


def filter_value_changes(
    df: DataFrame,
    key: Names,
    order: Names,
    column: str,
    initial: Any = 0,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the rows where ``column`` differs from the key's previous row, adding its ``previous_value``.

    Every key starts at ``initial``, so leading rows with that value are dropped.
    """
    lagged_df = (
        Timeline.of(df, key, order, like=like)
        .scan(_before=lag_value(struct(column)))
        .rows
    )
    previous = when(col("_before").isNull(), lit(initial)).otherwise(
        col("_before")[column]
    )
    changes = lagged_df.withColumn("previous_value", previous).where(
        ~col(column).eqNullSafe(col("previous_value"))
    )
    return changes.drop("_before")


def running_mean(
    df: DataFrame,
    key: Names,
    order: Names,
    column: str,
    *,
    into: str,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative mean of ``column`` per key, along with its ``running_total`` and ``running_count``.

    Nulls are ignored. ``carried`` holds each key's total and count from earlier batches.
    """
    increments_df = df.withColumns(
        {
            "running_total": col(column).cast("double"),
            "running_count": col(column).isNotNull().cast("long"),
        }
    )
    return (
        Timeline.of(
            union_with_carried(carried, increments_df),
            key,
            [IS_NEW, *to_name_list(order)],
        )
        .scan(
            running_total=running_sum("running_total"),
            running_count=running_sum("running_count"),
        )
        .rows.where(IS_NEW)
        .withColumn(into, try_divide("running_total", "running_count"))
        .drop(IS_NEW)
    )


def sort_by_key_and_order(df: DataFrame, key: Names, order: Names) -> DataFrame:
    """Sort by ``key`` and then ``order``. Range partitioning spreads a hot key over several tasks."""
    return df.orderBy(*to_name_list(key), *to_name_list(order))


def take_first_rows(
    df: DataFrame, order: Names, limit: int, key: Names = ()
) -> DataFrame:
    """Return the first ``limit`` rows per key, or of the whole DataFrame if no key is given."""
    key = to_name_list(key)
    order = to_name_list(order)
    if not key:
        return df.orderBy(*order).limit(limit)
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return (
            with_sequence(df, order, key, into="_place")
            .where(col("_place") < limit)
            .drop("_place")
        )
    # Up to that threshold Spark also applies the limit before the shuffle, which mitigates skew from hot keys.
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_place", row_number).where(col("_place") <= limit).drop("_place")
    )


def sample_by_hash(
    df: DataFrame, key: str, limit: int, row_count: int | None = None
) -> DataFrame:
    """Return a deterministic sample of the ``limit`` rows with the smallest hash of the unique ``key``.

    ``row_count`` is the size of ``df``, if known. A hash threshold prefilters the input to about twice ``limit``
    rows; otherwise every task would send ``limit`` rows to a single task.
    """
    fraction = (2 * limit + 100) / max(
        df.count() if row_count is None else row_count, 1
    )
    return (
        df.where(xxhash64(key) / 2.0**64 + 0.5 <= fraction)
        .orderBy(xxhash64(key), key)
        .limit(limit)
    )
