"""Compute one tile of the product of a sparse binary matrix with its transpose."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideweir.llm.batches import list_lengths, lengths_to_offsets, positions_in_lists

_PANEL_COLUMNS = 1024
# Approximate number of cells a dense matrix multiplication processes in the time of one scatter-add.
_DENSE_SPEED_UP = 512


def overlap_counts(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the lists in ``left`` and ``right``.

    Values must be unique within each list. Counts are accumulated over panels of columns with similar
    frequency. Sparse panels scatter-add each pair of entries in a column; dense panels use matrix multiplication.
    """
    left_values = pc.list_flatten(left).to_numpy()
    right_values = pc.list_flatten(right).to_numpy()
    columns, column_indices = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    indices_by_side = np.split(column_indices, [len(left_values)])
    pair_counts = np.bincount(indices_by_side[0], minlength=len(columns)) * np.bincount(
        indices_by_side[1], minlength=len(columns)
    )
    column_order = np.argsort(-pair_counts)
    column_ranks = np.argsort(column_order)
    left_matrix = _ColumnMajorMatrix(
        list_lengths(left), column_ranks[indices_by_side[0]], len(columns)
    )
    right_matrix = _ColumnMajorMatrix(
        list_lengths(right), column_ranks[indices_by_side[1]], len(columns)
    )

    counts = np.zeros((len(left), len(right)), np.int64)
    num_shared_columns = np.count_nonzero(pair_counts)
    for start in range(0, num_shared_columns, _PANEL_COLUMNS):
        end = min(start + _PANEL_COLUMNS, num_shared_columns)
        if pair_counts[
            column_order[start:end]
        ].sum() * _DENSE_SPEED_UP > counts.size * (end - start):
            counts += (
                left_matrix.dense(start, end) @ right_matrix.dense(start, end).T
            ).astype(np.int64)
        else:
            left_rows, left_columns = left_matrix.entries(start, end)
            match_counts = (
                right_matrix.offsets[left_columns + 1]
                - right_matrix.offsets[left_columns]
            )
            right_rows = right_matrix.rows[
                np.repeat(right_matrix.offsets[left_columns], match_counts)
                + positions_in_lists(match_counts)
            ]
            np.add.at(
                counts.ravel(),
                np.repeat(left_rows, match_counts) * len(right) + right_rows,
                1,
            )
    return counts


class _ColumnMajorMatrix:
    """A sparse binary matrix with its nonzero entries stored in column-major order."""

    def __init__(self, row_lengths: np.ndarray, columns: np.ndarray, num_columns: int):
        order = np.argsort(columns)
        self._height = len(row_lengths)
        self._columns = columns[order]
        self.rows = np.repeat(np.arange(self._height), row_lengths)[order]
        self.offsets = lengths_to_offsets(np.bincount(columns, minlength=num_columns))

    def entries(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        entry_slice = slice(self.offsets[start], self.offsets[end])
        return self.rows[entry_slice], self._columns[entry_slice]

    def dense(self, start: int, end: int) -> np.ndarray:
        rows, columns = self.entries(start, end)
        panel = np.zeros((self._height, end - start), np.float32)
        panel[rows, columns - start] = 1
        return panel
