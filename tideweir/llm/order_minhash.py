"""Order MinHash fingerprints, which reflect edit distance as well as content overlap.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019).
Each k-mer is tagged with its occurrence number, so repeats are distinct. Each fingerprint slot ranks the k-mers
by its own random permutation, takes the top few, restores their text order and hashes that tuple. Two
texts match in a slot only if they contain those k-mers in the same order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, lit, sequence, substring

from tideweir.functions.columns import ColumnOrName
from tideweir.llm.batches import (
    to_byte_buffer,
    pack_rows,
    is_run_start,
    sanitize_text,
    with_arrow_columns,
)
from tideweir.llm.words import mix64

SLOT_BYTES = 4

# Pack a 32-bit hash and a position into one integer, so that a plain sort orders by hash, then position.
_HASH = np.uint64(0xFFFFFFFF_00000000)
_PLACE = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_KMERS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of ``slots`` hashes, each covering ``tuple_size`` k-mers of ``k`` UTF-8 bytes."""

    k: int = 8
    tuple_size: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.slots) < 1:
            raise ValueError("k, tuple_size and slots must be positive")

    def apply(
        self, docs: DataFrame, text: str = "text", into: str = "fingerprint"
    ) -> DataFrame:
        """Add the binary fingerprint of each full text as the column ``into``, overwriting it if it exists.

        Identical texts get identical fingerprints. Null is treated as empty, and a text shorter than ``k`` is a
        single k-mer. All rows are kept, including duplicates, and there is no shuffle. A very long text needs
        12 bytes of working memory per input byte.
        """

        def compute_fingerprints(texts: pa.Array) -> list:
            data, offsets = to_byte_buffer(texts)
            selected_kmers = np.stack(
                [
                    self._choose(self._kmers(text_bytes))
                    for text_bytes in np.split(data, offsets[1:-1])
                ]
            )
            hashes = np.arange(self.slots, dtype=np.uint64)
            for i in range(self.tuple_size):
                hashes = mix64(hashes + selected_kmers[:, :, i])
            return [pack_rows(hashes.astype(f">u{SLOT_BYTES}"))]

        return with_arrow_columns(
            docs, [sanitize_text(text)], f"`{into}` binary", compute_fingerprints
        )

    def likeness(self, first: ColumnOrName, second: ColumnOrName) -> Column:
        """Return the fraction of matching slots (0 to 1) between two fingerprints, or null if either is null."""

        def count_match(acc: Column, start: Column) -> Column:
            return acc + (
                substring(first, start, SLOT_BYTES)
                == substring(second, start, SLOT_BYTES)
            ).cast("int")

        starts = sequence(lit(1), lit(self.slots * SLOT_BYTES), lit(SLOT_BYTES))
        return aggregate(starts, lit(0), count_match) / self.slots

    def _kmers(self, data: np.ndarray) -> np.ndarray:
        """Return the 32-bit hash of the k-mer at each position."""
        width = min(self.k, len(data))
        kmers = np.empty(len(data) - width + 1, np.uint32)
        for batch in _batch_slices(len(kmers)):
            count = batch.stop - batch.start
            byte_values = data[batch.start : batch.stop + width].astype(np.uint64)
            hashes = np.full(count, width << 8, np.uint64)
            for offset in range(width):
                hashes += byte_values[offset : offset + count]
                hashes *= _ODD
            kmers[batch] = hashes >> _HALF
        return kmers

    def _choose(self, kmers: np.ndarray) -> np.ndarray:
        """Select the top-ranked k-mers for each slot and return them in text order.

        Ranking all k-mers once per slot would take ``slots`` passes. Instead, a single hash partitions them into
        one bucket per slot, and each slot ranks its own bucket first, which is still a uniformly random
        permutation. A slot only falls back to other buckets if its own is underfilled, as in a short text.
        """
        ranked = _ranked(kmers)
        slots = np.arange(self.slots, dtype=np.uint64)
        starts = np.searchsorted(
            ranked, (slots << _HALF) // np.uint64(self.slots) << _HALF
        )
        ends = np.append(starts[1:], len(ranked))
        selected_indices = starts[:, None] + np.arange(self.tuple_size)
        underfilled = np.flatnonzero(ends - starts < self.tuple_size)
        if len(underfilled):
            positions = np.arange(len(ranked))
            ranks = mix64(ranked & _HASH | slots[underfilled, None]) | np.uint64(1)
            ranks[
                (positions >= starts[underfilled, None])
                & (positions < ends[underfilled, None])
            ] = 0
            selected_indices[underfilled] = np.argsort(ranks)[
                :, np.arange(self.tuple_size) % len(ranked)
            ]
        return (
            kmers[np.sort(ranked[selected_indices] & _PLACE)].astype(np.uint64) << _HALF
        )


def _ranked(kmers: np.ndarray) -> np.ndarray:
    """Return sorted, packed (hash, position) entries for the occurrence-numbered k-mers, reusing a single array."""
    entries = np.arange(len(kmers), dtype=np.uint64)
    batches = _batch_slices(len(kmers))
    for batch in batches:
        entries[batch] |= kmers[batch].astype(np.uint64) << _HALF
    entries.sort()
    # Iterate in reverse so earlier entries stay sorted and can be searched for the run start of a batch's first k-mer.
    for batch in reversed(batches):
        hashes = entries[batch] & _HASH
        positions = np.arange(batch.start, batch.stop, dtype=np.uint64)
        run_starts = positions * is_run_start(hashes)
        run_starts[0] = entries[: batch.start].searchsorted(hashes[0])
        occurrences = positions - np.maximum.accumulate(run_starts)
        entries[batch] = mix64(hashes | occurrences) & _HASH | entries[batch] & _PLACE
    entries.sort()
    return entries


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, min(start + _KMERS_AT_ONCE, count))
        for start in range(0, count, _KMERS_AT_ONCE)
    ]
