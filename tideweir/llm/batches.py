"""Apply NumPy and Arrow functions to a DataFrame in bounded-size slices, without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type

from tideweir.functions.columns import to_schema, evaluate_once

SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 512

Values = pa.Array | np.ndarray | list


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    output_schema: str,
    compute: Callable[..., Sequence[Values]],
) -> DataFrame:
    """Add the columns declared in the DDL string ``output_schema``, replacing any with the same names.

    ``compute`` takes one Arrow array per input and returns one array per output. Each call receives about
    `SLICE_BYTES` of the first input, or a single larger value, so its memory usage is independent of the
    session's batch size. Other columns stay in the JVM.
    """
    schema = to_schema(output_schema)
    fields = list(to_arrow_type(schema))

    def compute_slices(batch: pa.Array) -> Iterator[pa.Array]:
        release_memory()
        columns = batch.flatten()
        for row_slice in slices(columns[0]):
            results = compute(*[column[row_slice] for column in columns])
            arrays = [
                _to_arrow(values, field.type)
                for values, field in zip(results, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from chain.from_iterable(map(compute_slices, batches))
        release_memory()

    input_struct = struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    temp_column = f"computed_{uuid.uuid4().hex}"
    computed_df = df.withColumn(
        temp_column, evaluate_once(arrow_udf(compute_batches, schema)(input_struct))
    )
    return computed_df.withColumns(
        {name: col(temp_column)[name] for name in schema.names}
    ).drop(temp_column)


def filter_with_arrow(
    df: DataFrame, inputs: Sequence[Column], predicate: Callable[..., Values]
) -> DataFrame:
    """Filter rows by ``predicate``, leaving all columns unchanged. See `with_arrow_columns` for how it is called."""
    mask_column = f"passes_{uuid.uuid4().hex}"
    flagged_df = with_arrow_columns(
        df, inputs, f"{mask_column} boolean", lambda *columns: [predicate(*columns)]
    )
    return flagged_df.where(col(mask_column)).drop(mask_column)


def release_memory() -> None:
    """Release this process's unused memory to the operating system.

    Spark reuses Python workers across tasks, and the Arrow and libc allocators both retain freed memory.
    Without this, a worker would hold the sum of their peak allocations indefinitely, even while idle.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices(values: pa.Array) -> Iterator[slice]:
    """Split a string, binary or numeric list array into slices of about `SLICE_BYTES`."""
    if pa.types.is_list(values.type):
        sizes = list_lengths(values) * values.type.value_type.byte_width
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return iter_runs(np.cumsum(sizes + _ROW_OVERHEAD_BYTES) // SLICE_BYTES)


def _to_arrow(values: Values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
        )
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each flattened element's index within its own list, given the list lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: Values, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    binaries = values.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binaries) + 1, binaries.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per range of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value, which is much cheaper for Spark to transfer than an array."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack(values: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Unpack binary values into a flat NumPy array of ``dtype``."""
    combined = (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return to_byte_buffer(combined)[0].view(dtype)
