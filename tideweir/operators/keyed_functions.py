"""Apply a user-defined stateful function to each key's rows in order."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from copy import deepcopy
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideweir.functions.columns import Names, Schema, to_name_list, to_schema
from tideweir.operators.keyed import latest_by_key
from tideweir.operators.ordering import IS_NEW, union_with_carried
from tideweir.operators.timeline import SLICE, Timeline

State = dict[str, Any]
Columns = Mapping[str, Any] | pa.RecordBatch | pd.DataFrame


@dataclass(frozen=True)
class KeyedFunction:
    """A user-defined function that processes the rows of one key and maintains per-key state.

    ``process(rows, state)`` is called with consecutive Arrow record batches of a key's rows. It mutates
    ``state``, a dict matching ``state_schema`` that starts as a copy of ``initial``. It returns any number
    of rows matching ``result_schema``, as a dict of arrays, a record batch or a pandas DataFrame. Its
    results must not depend on batch boundaries.

    Without ``merge``, a single task processes all rows of a key. ``merge(earlier, later)`` combines the
    states of two consecutive row ranges, each processed from ``initial``. If it is provided, a hot key's
    slices are processed in two parallel passes: the first computes each slice's partial state, and the
    second processes each slice starting from the merged state of the preceding slices.
    """

    process: Callable[[pa.RecordBatch, State], Columns]
    result_schema: Schema
    state_schema: Schema
    initial: State
    merge: Callable[[State, State], State] | None = None


def apply_per_key(
    df: DataFrame, key: Names, order: Names, function: KeyedFunction
) -> DataFrame:
    """Apply ``function`` to a batch DataFrame. For streaming input, use `tideweir.streaming.stateful.apply_per_key`."""
    if df.isStreaming:
        raise ValueError(
            "this needs a table; tideweir.streaming.stateful.apply_per_key carries state across batches"
        )
    return emitted_rows(fold_per_key(df, key, order, function))


def fold_per_key(
    df: DataFrame,
    key: Names,
    order: Names,
    function: KeyedFunction,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Run ``function`` over a batch DataFrame. Read the result with `emitted_rows` and `final_states`.

    ``carried`` holds the `final_states` of earlier batches.
    """
    key = to_name_list(key)
    order = to_name_list(order)
    timeline = Timeline.of(df, key, order) if function.merge else None
    if timeline is None or timeline.is_cut is None:
        initial_states = None if carried is None else carried.withColumn(SLICE, lit(0))
        return _fold_slices(
            df.withColumn(SLICE, lit(0)), initial_states, key, order, function
        )

    first_pass = _fold_slices(
        timeline.sliced.where(timeline.is_cut), None, key, order, function
    )
    partial_states = _slice_states(first_pass)
    if carried is None:
        initial_states = _prefix_states(partial_states, key, function)
    else:
        partial_states = partial_states.unionByName(
            carried.where(timeline.is_cut).withColumn(SLICE, lit(-1))
        )
        unsliced_states = carried.where(~timeline.is_cut).withColumn(SLICE, lit(0))
        initial_states = _prefix_states(partial_states, key, function).unionByName(
            unsliced_states
        )
    return _fold_slices(timeline.sliced, initial_states, key, order, function)


def emitted_rows(folded: DataFrame) -> DataFrame:
    return folded.where("result IS NOT NULL").select("result.*")


def final_states(folded: DataFrame, key: Names) -> DataFrame:
    """Return the key columns and the ``_state`` after each key's last row."""
    return latest_by_key(_slice_states(folded), key, SLICE).drop(SLICE)


def _slice_states(folded: DataFrame) -> DataFrame:
    return folded.where("_state IS NOT NULL").select("_group.*", "_state")


def _fold_slices(
    sliced: DataFrame,
    initial_states: DataFrame | None,
    key: list[str],
    order: list[str],
    function: KeyedFunction,
) -> DataFrame:
    """Process each (key, slice) from its initial state. Spark sorts, so a task holds one Arrow batch at a time."""
    group_cols = [*key, SLICE]
    input_cols = [name for name in sliced.columns if name != SLICE]
    result_type = to_schema(function.result_schema)
    state_type = to_schema(function.state_schema)
    schema = (
        StructType()
        .add("result", result_type)
        .add("_group", sliced.select(*group_cols).schema.toNullable())
    )
    schema = schema.add("_state", state_type)
    arrow_schema = to_arrow_schema(schema)
    arrow_result_schema = to_arrow_schema(result_type)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_split_into_runs(batches, "_group"), key=itemgetter(0)):
            state = deepcopy(function.initial)
            for _, run in runs:
                group_key = run["_group"][:1]
                if initial_state := run["_seed"][0].as_py(maps_as_pydicts="strict"):
                    state, run = initial_state[0], run[1:]
                if len(run) and len(
                    results := _to_record_batch(
                        function.process(run.select(input_cols), state),
                        arrow_result_schema,
                    )
                ):
                    null_arrays = [
                        pa.nulls(len(results), field.type)
                        for field in list(arrow_schema)[1:]
                    ]
                    yield pa.record_batch(
                        [results.to_struct_array(), *null_arrays], arrow_schema
                    )
            state_row = {"_group": group_key[0].as_py(), "_state": state}
            yield pa.RecordBatch.from_pylist([state_row], arrow_schema)

    # Use an empty array for "no initial state": Arrow takes quadratic time to write consecutive null lists or maps.
    initial_state_col = (
        when(col(IS_NEW), array()).otherwise(array("_state")).alias("_seed")
    )
    return (
        union_with_carried(
            initial_states, sliced.withColumn("_state", lit(None).cast(state_type))
        )
        .repartition(*group_cols)
        .sortWithinPartitions(*group_cols, IS_NEW, *order)
        .select(*input_cols, initial_state_col, struct(*group_cols).alias("_group"))
        .mapInArrow(fold_partition, schema)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def _split_into_runs(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches where the struct ``column`` changes. Yield each run with a group ID that increments on a change."""
    group_id, prev_value = 0, None
    for batch in filter(len, batches):
        values = batch[column]
        is_boundary = _differs(
            values,
            pa.concat_arrays(
                [values[:1] if prev_value is None else prev_value, values[:-1]]
            ),
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(is_boundary[1:]) + 1, len(batch)]
        ):
            group_id += is_boundary[start]
            yield group_id, batch[start:end]
        prev_value = values[-1:]


def _differs(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return a mask of unequal scalars or structs. As in Spark's grouping, null equals null and NaN equals NaN."""
    if pa.types.is_struct(left.type):
        return np.any(
            [
                _differs(*pair)
                for pair in zip(left.flatten(), right.flatten(), strict=True)
            ],
            axis=0,
        )
    unequal = pc.and_(
        pc.not_equal(left, right), pc.or_(pc.equal(left, left), pc.equal(right, right))
    )
    return pc.coalesce(unequal, pc.xor(left.is_null(), right.is_null())).to_numpy(
        zero_copy_only=False
    )


def _prefix_states(
    partial_states: DataFrame, key: list[str], function: KeyedFunction
) -> DataFrame:
    """Merge the preceding states for each slice except a key's first. The number of slices per key is bounded."""

    def accumulate_states(slices: pa.Table) -> pa.Table:
        first, *rest = slices.sort_by(SLICE).to_pylist(maps_as_pydicts="strict")
        initial_states, state = [], first["_state"]
        for row in rest:
            initial_states.append({**row, "_state": state})
            state = function.merge(deepcopy(state), row["_state"])
        return pa.Table.from_pylist(initial_states, slices.schema)

    return partial_states.groupBy(*key).applyInArrow(
        accumulate_states, partial_states.schema
    )
