"""Product quantisation: encode each unit vector as a coarse cell plus one byte per subvector of its residual.

Based on Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tideweir.functions.vectors import normalize_rows

_CODEWORDS = 256
_POINTS_PER_CODEWORD = 32
_K_MEANS_ITERATIONS = 8
_MAX_SCORES_PER_BLOCK = 250_000


class Quantiser(NamedTuple):
    centres: np.ndarray
    codebooks: np.ndarray
    """Indexed by subvector (byte position), codeword (byte value) and dimension within the subvector."""

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_cells: int, entries_per_byte: int
    ) -> Quantiser:
        """Both levels by k-means, on a ``sample`` of unit vectors in random order."""
        centres = _fit_k_means(sample, num_cells)
        sample = sample[-_CODEWORDS * _POINTS_PER_CODEWORD :]
        subvectors = _split_into_subvectors(
            sample - centres[_find_nearest_centroids(sample, centres)], entries_per_byte
        )
        return cls(
            centres,
            np.array([_fit_k_means(points, _CODEWORDS) for points in subvectors]),
        )

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell index and product quantisation code of each vector."""
        cells = _find_nearest_centroids(unit_vectors, self.centres)
        subvectors = _split_into_subvectors(
            unit_vectors - self.centres[cells], self.codebooks.shape[2]
        )
        return cells, np.stack(
            list(map(_find_nearest_centroids, subvectors, self.codebooks)), axis=1
        ).astype(np.uint8)

    def decode(self, cells: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate unit vectors from their cells and codes."""
        num_subvectors, num_codewords, dim = self.codebooks.shape
        residuals = self.codebooks.reshape(-1, dim).take(
            codes + num_codewords * np.arange(num_subvectors), axis=0
        )
        return normalize_rows(
            self.centres[cells]
            + residuals.reshape(len(codes), -1)[:, : self.centres.shape[1]]
        )

    def closeness(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Score each vector against each cell. A higher score means a nearer centroid."""
        return _compute_closeness(unit_vectors, self.centres)


def _split_into_subvectors(matrix: np.ndarray, subvector_dim: int) -> np.ndarray:
    padded = np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % subvector_dim)])
    return np.ascontiguousarray(
        padded.reshape(len(matrix), -1, subvector_dim).swapaxes(0, 1)
    )


def _compute_closeness(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return points @ centres.T - (centres**2).sum(axis=1) / 2


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    blocks = np.array_split(
        points, math.ceil(len(points) * len(centres) / _MAX_SCORES_PER_BLOCK)
    )
    return np.concatenate(
        [_compute_closeness(block, centres).argmax(axis=1) for block in blocks]
    )


def _fit_k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = points[:num_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centres)
        sizes = np.bincount(labels, minlength=len(centres))
        sums = np.stack(
            [
                np.bincount(labels, coordinates, len(centres))
                for coordinates in points.T
            ],
            axis=1,
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
