"""A Bloom filter that stores counts, based on Talbot and Osborne, "Smoothed Bloom filter language models" (2007).

Counts are quantised to logarithmic levels, and a key at level q is inserted q times, as (key, 1) to
(key, q). A lookup probes those pairs in order until the first miss. Most n-grams are rare, so
most keys cost one entry and two probes. Errors are one-sided: a level is never underestimated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tideweir.llm.words import mix64

_MAX_COUNT = 2**52
_BITS_PER_PROBE = 5
_HALF, _PLACE_BITS, _LAST_PLACE, _ONE = map(np.uint64, (32, 6, 63, 1))


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A blocked Bloom filter: an entry's bits are all in one of the 64-bit ``words``, so a probe is one memory read."""

    words: np.ndarray
    base: float

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, base: float, bits_per_entry: int
    ) -> LogFrequencyFilter:
        """Build a filter sized to fit the distinct 64-bit ``keys`` and their positive ``counts``."""
        levels = quantise(counts, base)
        words = np.zeros(levels.sum() * bits_per_entry // 64 + 1, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(words, *_locate_bits(keys, level, len(words)))
        return cls(words, base)

    def levels(
        self,
        keys: np.ndarray,
        starts: np.ndarray | int = 0,
        sizes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each key's level, i.e. its number of consecutive successful probes.

        If ``words`` holds several concatenated filters, ``starts`` and ``sizes`` locate the filter for each key.
        """
        starts, sizes, _ = np.broadcast_arrays(
            starts, len(self.words) if sizes is None else sizes, keys
        )
        levels = np.zeros(len(keys), np.int16)
        active = np.arange(len(keys))
        for level in range(1, len(_level_lower_bounds(self.base))):
            word_indices, masks = _locate_bits(keys[active], level, sizes[active])
            active = active[self.words[starts[active] + word_indices] & masks == masks]
            if not len(active):
                break
            levels[active] = level
        return levels


def quantise(counts: np.ndarray, base: float) -> np.ndarray:
    """Map counts to logarithmic levels: 0 for a count of 0, then 1, increasing by one per factor of ``base``."""
    return np.searchsorted(_level_lower_bounds(base), counts, "right")


def dequantise(levels: np.ndarray, base: float) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's minimum and maximum count."""
    lower_bounds = _level_lower_bounds(base)
    return np.append(0.0, np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1)))[levels]


def _level_lower_bounds(base: float) -> np.ndarray:
    return np.unique(np.ceil(float(base) ** np.arange(math.log(_MAX_COUNT, base) + 2)))


def _locate_bits(
    keys: np.ndarray, level: int, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index (from the upper 32 hash bits) and bit mask (from the lower 32)."""
    hashes = mix64(keys ^ mix64(np.array([level], np.uint64)))
    word_indices = ((hashes >> _HALF) * np.uint64(num_words) >> _HALF).view(np.int64)
    masks = np.zeros_like(hashes)
    for _ in range(_BITS_PER_PROBE):
        masks |= _ONE << (hashes & _LAST_PLACE)
        hashes >>= _PLACE_BITS
    return word_indices, masks
