"""Bit-sliced integer arithmetic, based on Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic" (2001).

A bit-sliced array has one slice per bit position along its first axis, least significant first. Its
last axis is a bitmap over rows, so each word operation processes 64 rows.
"""

from __future__ import annotations

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def to_flags(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack the output of `to_bitmaps` into booleans, including the padding."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_slices(values: np.ndarray) -> np.ndarray:
    """Convert non-negative integers of shape (row, attribute) to slices of shape (bit, attribute, word)."""
    num_bits = max(1, int(values.max(initial=0)).bit_length())
    return np.stack([to_bitmaps(values.T >> bit & 1) for bit in range(num_bits)])


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays using a ripple-carry adder."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    carry[...] = 0
    for bit, left_slice in enumerate(left):
        right_slice = right[bit] if bit < len(right) else np.uint64(0)
        half_sum = left_slice ^ right_slice
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        carry |= left_slice & right_slice
    return total


def weighted_sums(
    slices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the weighted sum of every row's attributes in ``slices``, for each row of integer ``weights``.

    Returns unsigned sums of shape (bit, query, word) and a per-query constant to add to them. Negative
    weights use the bitwise complement of their attribute, and the constant corrects for this modulo 2**64.
    """
    num_bits, num_attributes, num_words = slices.shape
    terms = np.concatenate(
        [slices, ~slices, np.zeros((num_bits, 1, num_words), np.uint64)], axis=1
    )
    term_indices = np.arange(num_attributes) + num_attributes * (weights < 0)
    zero_index = 2 * num_attributes
    magnitudes = np.abs(weights)
    total = zero = np.zeros((1, len(weights), num_words), np.uint64)
    for shift in range(int(magnitudes.max(initial=0)).bit_length()):
        has_bit = (magnitudes >> shift & 1).astype(bool)
        if has_bit.any():
            selected = np.sort(np.where(has_bit, term_indices, zero_index))[
                :, : has_bit.sum(axis=1).max()
            ]
            total = add(
                total,
                np.concatenate(
                    [*[zero] * shift, _sum_terms(terms.take(selected.T, axis=1))]
                ),
            )
    return total, np.minimum(weights, 0).sum(axis=1) * np.uint64(
        (1 << num_bits) - 1
    ).astype(np.int64)


def _sum_terms(terms: np.ndarray) -> np.ndarray:
    """Sum along the second axis by pairwise reduction."""
    unpaired = []
    while terms.shape[1] > 1:
        half, is_odd = divmod(terms.shape[1], 2)
        if is_odd:
            unpaired.append(terms[:, -1])
        terms = add(terms[:, :half], terms[:, half : 2 * half])
    total = terms[:, 0]
    for term in unpaired:
        total = add(total, term)
    return total


def top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's ``k`` largest sums among its ``eligible`` rows.

    Scans from the most significant slice down, tracking which rows are selected and which are still tied
    for the remaining slots. Rows tied after the last slice have equal sums and are selected in row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in sums[::-1]:
        candidates = selected | tied & bit_slice
        within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, candidates, selected)
        tied = tied & np.where(within_k, ~bit_slice, bit_slice)
    remaining_slots = k - np.bitwise_count(selected).sum(
        axis=1, keepdims=True, dtype=np.int32
    )
    is_tied = to_flags(tied)
    return np.nonzero(
        to_flags(selected)
        | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def read_sums(
    sums: np.ndarray, query_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Decode the sums at the given (query, row) indices to integers, modulo 2**64."""
    bits = sums[:64, query_indices, row_indices // 64] >> (row_indices % 64).astype(
        np.uint64
    ) & np.uint64(1)
    return (
        (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
        .sum(axis=0, dtype=np.uint64)
        .view(np.int64)
    )
