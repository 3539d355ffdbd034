"""Skew-resistant ordered scans per key that spread hot keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. A `Timeline` first uses a
small sample to detect keys that are too large for that, and splits each of them into *slices* of
consecutive rows. A scan then

1. runs as an ordinary window function within every (key, slice),
2. aggregates each slice of a split key into one summary row, and
3. merges the summaries of the key's other slices into each slice's rows.

There are at most `MAX_CUTS` slice boundaries regardless of input size, so the summaries can be broadcast
and consecutive scans share one shuffle. The summaries are computed from the output of that shuffle, so
apart from sampling the source is read and parsed once; pass only the columns that are needed.
Sampling affects only partitioning, never results, and the boundaries are literals in the plan,
so a recomputed task sees the same slices. Without hot keys the plan is a plain window.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType, TimestampType

from tideweir.functions.columns import ColumnOrName, Names, to_column, to_name_list
from tideweir.operators.keyed import lookup
from tideweir.session import (
    cached,
    estimate_size_bytes,
    get_shuffle_partitions,
    shuffled,
)

SLICE = "_slice"
SLICE_ROWS_SETTING = "spark.tideweir.minSliceRows"
DEFAULT_SLICE_ROWS = 30_000
MAX_CUTS = 65_536

_BYTES_PER_POSITION = 24
_SAMPLES_PER_SLICE = 24
_SLICES_PER_TASK = 4
_KEY_HASH = "key_hash"
_POSITION = "_timeline_place"


class _WindowFrames:
    """Window specs for a partitioning and order. Look-ahead frames sort descending to run in linear time."""

    def __init__(self, partition_by: list[str], order: list[str]):
        self.whole = Window.partitionBy(*partition_by)
        self.forward = self.whole.orderBy(*order)
        self._order = order

    @cached_property
    def backward(self) -> WindowSpec:
        return self.whole.orderBy(*[desc(name) for name in self._order])

    def reaching(self, ahead: bool, inclusive: bool) -> WindowSpec:
        window = self.backward if ahead else self.forward
        return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over a timeline, defined in four steps so it can be computed across slices."""

    within: Callable[[_WindowFrames], Column]
    """Compute the partial result within the row's own slice."""
    summary: Callable[[Column], Column]
    """Aggregate a whole slice into one summary value, given each row's position."""
    across: Callable[[Column, _WindowFrames], Column]
    """Aggregate the summaries of the key's other slices into a carry value."""
    combine: Callable[[Column, Column], Column]
    """Merge the results of ``within`` and ``across`` into the final value."""


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Compute the cumulative sum up to and including each row."""
    return RunningAggregate(
        lambda frames: F.sum(value).over(frames.reaching(ahead=False, inclusive=True)),
        lambda _: F.sum(value),
        lambda summary, slice_frames: F.sum(summary).over(
            slice_frames.reaching(ahead=False, inclusive=False)
        ),
        lambda partial, carry: coalesce(partial + carry, partial, carry),
    )


def running_count() -> RunningAggregate:
    """Count the rows up to and including each row."""
    return replace(
        running_sum(lit(1)),
        within=lambda frames: row_number().over(frames.forward).cast("long"),
    )


def running_max(
    value: ColumnOrName, *, ahead: bool = False, inclusive: bool = True
) -> RunningAggregate:
    """Compute the maximum over preceding rows, or following rows if ``ahead``; ``inclusive`` adds the current row."""
    return RunningAggregate(
        lambda frames: F.max(value).over(frames.reaching(ahead, inclusive)),
        lambda _: F.max(value),
        lambda summary, slice_frames: F.max(summary).over(
            slice_frames.reaching(ahead, inclusive=False)
        ),
        greatest,
    )


def overall_max(value: ColumnOrName) -> RunningAggregate:
    """Compute the maximum over all rows of the key."""
    return RunningAggregate(
        lambda frames: F.max(value).over(frames.whole),
        lambda _: F.max(value),
        lambda summary, slice_frames: F.max(summary).over(slice_frames.whole),
        greatest,
    )


def nearest_non_null(
    value: ColumnOrName, *, ahead: bool = False, inclusive: bool = True
) -> RunningAggregate:
    """Return the nearest preceding non-null value (forward fill), or the nearest following one if ``ahead``."""
    edge_agg = min_by if ahead else max_by
    return RunningAggregate(
        lambda frames: last(value, ignorenulls=True).over(
            frames.reaching(ahead, inclusive)
        ),
        lambda position: edge_agg(value, when(to_column(value).isNotNull(), position)),
        lambda summary, slice_frames: last(summary, ignorenulls=True).over(
            slice_frames.reaching(ahead, inclusive=False)
        ),
        coalesce,
    )


def lag_value(value: ColumnOrName) -> RunningAggregate:
    """Return the previous row's value, or null for a key's first row. Wrap nullable values in a struct."""
    return replace(
        nearest_non_null(value, inclusive=False),
        within=lambda frames: lag(value).over(frames.forward),
    )


def lead_value(value: ColumnOrName) -> RunningAggregate:
    """Return the next row's value, or null for a key's last row. Wrap nullable values in a struct."""
    next_non_null = nearest_non_null(value, ahead=True, inclusive=False)
    return replace(
        next_non_null, within=lambda frames: lead(value).over(frames.forward)
    )


def first_row_value(value: ColumnOrName) -> RunningAggregate:
    """Return the value of the key's first row. Wrap nullable values in a struct."""
    return RunningAggregate(
        lambda frames: first(value).over(frames.reaching(ahead=False, inclusive=True)),
        lambda position: min_by(value, position),
        lambda summary, slice_frames: first(summary).over(
            slice_frames.reaching(ahead=False, inclusive=True)
        ),
        lambda partial, carry: coalesce(carry, partial),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered per key, with hot keys split into slices. Build one with `Timeline.of`."""

    sliced: DataFrame
    key: list[str]
    order: list[str]
    is_cut: Column | None
    """True for the rows of keys that span several slices; ``None`` if there are no such keys."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Names,
        order: Names,
        *,
        like: DataFrame | None = None,
        task_rows: int | None = None,
    ) -> Timeline:
        """Plan the slices of ``df`` in one sampling pass over its key and order columns, skipped for small inputs.

        ``key`` may be empty, for a global ordering, and may contain nulls. The ``order``
        columns should uniquely identify a row within its key. If ``df`` is expensive to compute, pass
        a cheaper DataFrame with similar keys and order values as ``like`` to sample instead.

        Slices use the session's shuffle partitions or, if ``task_rows`` is set, about that many rows per task.
        """
        if df.isStreaming:
            raise ValueError(
                "a timeline needs a table; tideweir.streaming carries ordered operators across batches"
            )
        key, order = to_name_list(key), to_name_list(order)
        key_hash = xxhash64(*key) if key else lit(0)
        position_columns = [key_hash.alias(_KEY_HASH)]
        position_columns += [
            _json_safe_order_column(df, name).alias(f"order_{index}")
            for index, name in enumerate(order)
        ]
        positions = (df if like is None else like).select(*position_columns)
        boundaries, num_tasks = _choose_slice_boundaries(positions, task_rows)
        if key and not boundaries:
            return cls(df.withColumn(SLICE, lit(0)), key, order, None)
        is_hot_key = (
            key_hash.isin(sorted({boundary[_KEY_HASH] for boundary in boundaries}))
            if key
            else lit(True)
        )
        assigned_df = _assign_slices(
            df.withColumn(_POSITION, struct(*position_columns)),
            boundaries,
            positions.schema,
        )
        sliced_df = assigned_df.withColumn(
            SLICE, when(is_hot_key, col(SLICE)).otherwise(0)
        ).drop(_POSITION)
        if not boundaries:
            return cls(sliced_df, key, order, None)
        return cls(
            _repartition_for_reuse(sliced_df, [*key, SLICE], num_tasks),
            key,
            order,
            is_hot_key,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal slice column."""
        return self.sliced.drop(SLICE)

    def where(self, condition: Column) -> Timeline:
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns between scans. The key and order columns must not be modified."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def scan(self, **values: RunningAggregate) -> Timeline:
        """Add one column per running aggregate."""
        slice_key = [*self.key, SLICE]
        frames = _WindowFrames(slice_key, self.order)
        partial_df = self.sliced.withColumns(
            {name: agg.within(frames) for name, agg in values.items()}
        )
        if self.is_cut is None:
            return replace(self, sliced=partial_df)

        carry_names = {name: f"_carry_{name}" for name in values}
        slice_frames = _WindowFrames(self.key, [SLICE])
        carry_df = (
            self.sliced.where(self.is_cut)
            .groupBy(*slice_key)
            .agg(
                *[
                    agg.summary(struct(*self.order)).alias(carry_names[name])
                    for name, agg in values.items()
                ]
            )
            .withColumns(
                {
                    carry_names[name]: agg.across(col(carry_names[name]), slice_frames)
                    for name, agg in values.items()
                }
            )
        )
        combined_columns = {
            name: agg.combine(col(name), col(carry_names[name]))
            for name, agg in values.items()
        }
        # Each split key has one more slice than boundaries, so at most 2 * MAX_CUTS rows are broadcast.
        joined_df = lookup(partial_df, broadcast(carry_df), slice_key)
        return replace(
            self,
            sliced=joined_df.withColumns(combined_columns).drop(*carry_names.values()),
        )


def _repartition_for_reuse(
    df: DataFrame, partition_by: list[str], num_tasks: int
) -> DataFrame:
    """Repartition ``df`` by ``partition_by`` so that all its consumers in a query reuse one shuffle.

    Spark reuses a shuffle only among identical plans, and would otherwise push each consumer's predicates and
    column pruning below it. The barrier filter blocks both: it is always true, but Spark treats it as
    non-deterministic, and it references every column.
    """
    barrier = (spark_partition_id() >= 0) | (struct("*").cast("string") == "")
    return shuffled(df, num_tasks, *partition_by).where(barrier)


def _json_safe_order_column(df: DataFrame, name: str) -> Column:
    """Return an order column in a form that round-trips through JSON without loss."""
    return (
        unix_micros(name)
        if isinstance(df.schema[name].dataType, TimestampType)
        else col(name)
    )


def _choose_slice_boundaries(
    positions: DataFrame, task_rows: int | None
) -> tuple[list[Row], int]:
    """Return the sorted slice boundaries and the number of tasks needed at ``task_rows`` rows per task.

    A key is split if its row count exceeds both the average rows per task and the minimum slice size. It
    then gets a boundary after every `_SAMPLES_PER_SLICE` of its sampled rows.
    """
    spark = positions.sparkSession
    min_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    if estimate_size_bytes(positions) <= min_slice_rows * _BYTES_PER_POSITION:
        return [], 1
    samples_per_slice = min(_SAMPLES_PER_SLICE, min_slice_rows)
    # Unlike ``sample``, hash-based sampling is a filter, which Spark pushes down below expensive parsing.
    uniform_hash = xxhash64(*positions.drop(_KEY_HASH).columns) / 2.0**64 + 0.5
    with cached(
        positions.where(uniform_hash <= samples_per_slice / min_slice_rows)
    ) as sample_df:
        sample_size = sample_df.count()
        if sample_size <= samples_per_slice:
            return [], 1
        required_tasks = (
            math.ceil(sample_size / samples_per_slice * min_slice_rows / task_rows)
            if task_rows
            else 1
        )
        num_tasks = max(get_shuffle_partitions(spark), required_tasks)
        subsample_size = min(
            sample_size,
            samples_per_slice * min(_SLICES_PER_TASK * num_tasks, MAX_CUTS // 2),
        )
        key_window = Window.partitionBy(_KEY_HASH)
        row_index = row_number().over(key_window.orderBy(*positions.columns)) - 1
        is_hot_key = count("*").over(key_window) > subsample_size / num_tasks
        boundaries = (
            sample_df.sample(subsample_size / sample_size, seed=0)
            .withColumn(
                "starts_slice",
                is_hot_key & (row_index > 0) & (row_index % samples_per_slice == 0),
            )
            .where("starts_slice")
            .drop("starts_slice")
            .orderBy(*positions.columns)
            .take(MAX_CUTS)
        )
    return boundaries, required_tasks


def _assign_slices(
    df: DataFrame, boundaries: list[Row], schema: StructType
) -> DataFrame:
    """Set `SLICE` to the number of sorted ``boundaries`` at or before each row's position.

    This is a binary search unrolled into one projection per tree level, each of which determines one more bit
    of that number. Unlike a loop in a lambda, it supports whole-stage code generation.
    """
    # A table too small to split is one slice. A sentinel boundary before all rows avoids Spark's warning about
    # unpartitioned windows.
    boundary_dicts = [boundary.asDict() for boundary in boundaries] or [{_KEY_HASH: -1}]
    df = df.withColumn(SLICE, lit(0))
    for bit in reversed(range(len(boundary_dicts).bit_length())):
        level_pivots = boundary_dicts[2**bit - 1 :: 2 ** (bit + 1)]
        pivot = get(
            from_json(lit(json.dumps(level_pivots, default=str)), ArrayType(schema)),
            SLICE,
        )
        df = df.withColumn(
            SLICE, 2 * col(SLICE) + when(pivot <= col(_POSITION), 1).otherwise(0)
        )
    return df
