"""Vector arithmetic on array columns, and conversion between Arrow list arrays and NumPy matrices in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    greatest,
    lit,
    size,
    sqrt,
    transform,
    zip_with,
)

from tideweir.functions.columns import ColumnOrName, let
from tideweir.functions.numbers import finite_or_null


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm, or null if any element is null."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def unit_vector(vector: ColumnOrName) -> Column:
    return let(norm(vector), lambda l2_norm: transform(vector, lambda x: x / l2_norm))


def is_valid_vector(vector: ColumnOrName, dimension: int) -> Column:
    """Check that cosine similarity is defined: exactly ``dimension`` finite elements, not all 0. Never null."""
    # array_contains returns null rather than false if an element is null. These checks avoid interpreted lambdas.
    has_no_nan = ~array_contains(vector, lit(float("nan")).cast("float"))
    max_abs = greatest(array_max(vector), -array_min(vector))
    return coalesce(
        (size(vector) == dimension) & has_no_nan & (finite_or_null(max_abs) > 0),
        lit(False),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into parallel arrays of parent list indices and values."""
    parent_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return parent_indices, lists.flatten().to_numpy()


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)
