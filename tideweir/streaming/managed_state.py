"""Apply a user-defined function to each key's rows, with named state variables in Spark's state store.

State is checkpointed together with the stream's progress, so the two are always consistent, and `saved_state`
reads it from the checkpoint as a table. A batch reads and writes only the entries that the function accesses.

Such a function is inherently sequential, so one task processes all of a key's rows in a batch. Those rows are
sorted with spills to Spark's scratch space, so they need not fit in memory. For functions with mergeable
state, `tideweir.operators.keyed_functions` can also split a hot key across tasks.
"""

from __future__ import annotations

from collections.abc import (
    Callable,
    Iterable,
    Iterator,
    Mapping,
    MutableMapping,
    Sequence,
)
from copy import deepcopy
from dataclasses import dataclass, field
from operator import itemgetter
from typing import Any

from pyspark.shuffle import ExternalSorter, get_used_memory
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming.stateful_processor import (
    MapState,
    StatefulProcessor,
    StatefulProcessorHandle,
)
from pyspark.sql.types import StructType

from tideweir.functions.columns import Names, Schema, to_name_list, to_schema

# Required for streams with state variables. Changelog checkpointing avoids a full snapshot per batch.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SORT_SPILL_THRESHOLD_MB = 256


@dataclass(frozen=True)
class ValueStateSpec:
    """Declares one value of a SQL type per key, initialised to ``default``."""

    value_type: str
    default: Any = None


@dataclass(frozen=True)
class MapStateSpec:
    """Declares one map between SQL types per key, initialised with the entries of ``default``."""

    key_type: str
    value_type: str
    default: Mapping = field(default_factory=dict)


@dataclass(frozen=True)
class StatefulFunction:
    """A per-row function with its result schema and state variables.

    ``process(row, state)`` receives each `Row` of a key in order, and returns or yields any number of result dicts.
    ``state`` has one item per variable in ``states``. Update value state by assignment; use map state like a
    dict, whose values may also be mutated in place. The store returns structs as tuples.
    """

    process: Callable[[Row, dict[str, Any]], Iterable[Mapping[str, Any]] | None]
    result_schema: Schema
    states: Mapping[str, ValueStateSpec | MapStateSpec]


def apply_per_key(
    df: DataFrame,
    key: Names,
    order: Names,
    function: StatefulFunction,
    spill_threshold_mb: int = SORT_SPILL_THRESHOLD_MB,
) -> DataFrame:
    """Apply ``function`` per key to a streaming or batch DataFrame. Streams require `STATE_STORE_SETTINGS`.

    Rows are processed in batch order, and within a batch by ``order``, nulls first. Spark buffers each
    key's output for a batch, so limit the batch size if the function emits many rows.
    """
    processor = _StatefulFunctionProcessor(
        function, to_name_list(order), spill_threshold_mb
    )
    grouped = df.groupBy(*to_name_list(key))
    return grouped.transformWithState(
        processor, to_schema(function.result_schema), "append", "none"
    )


def saved_state(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """Read a state variable from a stream's checkpoint, as of the last committed batch.

    The columns are the grouping key, the map key ``entry`` (map state only), and ``value``.
    """
    state_df = (
        spark.read.format("statestore").option("stateVarName", name).load(checkpoint)
    )
    if "user_map_key" not in state_df.columns:
        return state_df.select("key.*", "value.value")
    return state_df.select(
        "key.*", col("user_map_key.value").alias("entry"), "user_map_value.value"
    )


def external_sort(
    rows: Iterator[Row], order: Sequence[str], megabytes: int
) -> Iterator[Row]:
    """Sort rows within a task, spilling to disk whenever memory use has grown by ``megabytes``.

    This is needed because streaming query plans do not support sorting.
    """
    keyed_rows = (
        ([(row[name] is not None, row[name]) for name in order], row) for row in rows
    )
    return map(
        itemgetter(1),
        ExternalSorter(get_used_memory() + megabytes).sorted(
            keyed_rows, key=itemgetter(0)
        ),
    )


class _StateValueCodec:
    """Adapts single values of a SQL type to the state store, which only holds rows."""

    def __init__(self, type_name: str):
        self.schema = StructType.fromDDL(f"value {type_name}")

    def unwrap(self, state_row: tuple) -> Any:
        return self.schema.fromInternal(tuple(state_row))[0]


class _CachedMapState(MutableMapping):
    """A write-back cache of one key's map state. Entries load on first access, and `save` writes the changed ones."""

    def __init__(
        self,
        store: MapState,
        keys: _StateValueCodec,
        values: _StateValueCodec,
        is_new: bool,
    ):
        self._store = store
        self._keys = keys
        self._values = values
        self._current = {}
        self._fetched = {}
        self._missing = set()
        self._has_all = is_new

    def __getitem__(self, entry: Any) -> Any:
        if not (self._has_all or entry in self._current or entry in self._missing):
            self._remember(entry, self._store.getValue((entry,)))
        return self._current[entry]

    def __setitem__(self, entry: Any, value: Any) -> None:
        self._current[entry] = value

    def __delitem__(self, entry: Any) -> None:
        if entry not in self:
            raise KeyError(entry)
        del self._current[entry]
        self._fetched.pop(entry, None)
        self._missing.add(entry)
        self._store.removeKey((entry,))

    def __iter__(self) -> Iterator:
        return iter(self._everything())

    def __len__(self) -> int:
        return len(self._everything())

    def save(self) -> None:
        for entry, value in self._current.items():
            if entry not in self._fetched or self._fetched[entry] != value:
                self._store.updateValue((entry,), (_rows_to_tuples(value),))

    def _everything(self) -> dict:
        if not self._has_all:
            for key_row, value_row in self._store.iterator():
                if (entry := self._keys.unwrap(key_row)) not in self._current:
                    self._remember(entry, value_row)
            self._has_all = True
        return self._current

    def _remember(self, entry: Any, value_row: tuple | None) -> None:
        if value_row is None:
            self._missing.add(entry)
        else:
            self._current[entry] = self._values.unwrap(value_row)
            self._fetched[entry] = deepcopy(self._current[entry])


def _rows_to_tuples(value: Any) -> Any:
    """Recursively convert each `Row` to a tuple. The store returns structs as `Row` but only accepts plain tuples."""
    if isinstance(value, dict):
        return {name: _rows_to_tuples(item) for name, item in value.items()}
    if isinstance(value, list | tuple):
        return (list if isinstance(value, list) else tuple)(map(_rows_to_tuples, value))
    return value


class _StatefulFunctionProcessor(StatefulProcessor):
    _HAS_STARTED = "has_started"

    def __init__(
        self, function: StatefulFunction, order: list[str], spill_threshold_mb: int
    ):
        if self._HAS_STARTED in function.states:
            raise ValueError(f"the state name {self._HAS_STARTED!r} is reserved")
        self._process = function.process
        self._states = function.states
        self._order = order
        self._sort_megabytes = spill_threshold_mb
        self._result_names = to_schema(function.result_schema).names
        self._values = {
            name: _StateValueCodec(spec.value_type)
            for name, spec in self._states.items()
        }
        self._keys = {
            name: _StateValueCodec(spec.key_type)
            for name, spec in self._states.items()
            if type(spec) is MapStateSpec
        }
        self._flag = _StateValueCodec("boolean")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._started = handle.getValueState(self._HAS_STARTED, self._flag.schema)
        self._stores = {
            name: (
                handle.getMapState(name, self._keys[name].schema, value_codec.schema)
                if name in self._keys
                else handle.getValueState(name, value_codec.schema)
            )
            for name, value_codec in self._values.items()
        }

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: Any
    ) -> Iterator[Row]:
        is_new = not self._started.exists()
        state = {name: self._open(name, is_new) for name in self._states}
        original_state = {
            name: value if name in self._keys else deepcopy(value)
            for name, value in state.items()
        }
        for row in external_sort(rows, self._order, self._sort_megabytes):
            for result in self._process(row, state) or ():
                yield Row(
                    **{name: deepcopy(result[name]) for name in self._result_names}
                )

        for name, original in original_state.items():
            if name in self._keys:
                if state[name] is not original:
                    original.clear()
                    original.update(state[name])
                original.save()
            elif is_new or state[name] != original:
                self._stores[name].update((_rows_to_tuples(state[name]),))
        if is_new:
            self._started.update((True,))

    def _open(self, name: str, is_new: bool) -> Any:
        store = self._stores[name]
        default = self._states[name].default
        if name not in self._keys:
            return (
                deepcopy(default) if is_new else self._values[name].unwrap(store.get())
            )
        map_state = _CachedMapState(store, self._keys[name], self._values[name], is_new)
        map_state.update(deepcopy(default) if is_new else {})
        return map_state
