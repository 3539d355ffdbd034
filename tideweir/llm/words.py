"""Dictionary-encode the words in a batch of texts so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tideweir.llm.batches import (
    to_binary_array,
    list_lengths,
    lengths_to_offsets,
    is_run_start,
)

_MEMO_BYTES = 32 << 20


class Words(NamedTuple):
    """Encoded words: ``codes`` holds ``vocabulary`` indices in text order, and ``counts`` the word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one integer or boolean per vocabulary word) over the words of each text."""
        return np.diff(
            lengths_to_offsets(values[self.codes])[lengths_to_offsets(self.counts)]
        )

    def distinct(self) -> tuple[Words, np.ndarray]:
        """Deduplicate the words within each text and return them with their frequencies in that text."""
        unique_keys, frequencies = np.unique(
            self.owners() << 32 | self.codes, return_counts=True
        )
        counts = np.bincount(unique_keys >> 32, minlength=len(self.counts))
        return Words(self.vocabulary, unique_keys.astype(np.int32), counts), frequencies

    def expand(self, parts: pa.ListArray) -> Words:
        """Replace each word with its corresponding list in ``parts``, dropping empty and null parts."""
        subwords = _from_lists(parts)
        codes = (
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(subwords.counts), subwords.codes
            )
            .take(self.codes)
            .flatten()
        )
        return Words(
            subwords.vocabulary, codes.to_numpy(), self.totals(subwords.counts)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    return _from_lists(pc.ascii_split_whitespace(texts))


def cut_words(
    data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> Words:
    """Split UTF-8 texts before each flagged byte. This is lossless: concatenating a text's words reproduces it."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    counts = np.diff(np.searchsorted(boundaries, offsets))
    return Words(
        encoded.dictionary.cast(pa.large_string()), encoded.indices.to_numpy(), counts
    )


def _from_lists(word_lists: pa.ListArray) -> Words:
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).fill_null(0).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    counts = np.diff(
        lengths_to_offsets(is_nonempty)[lengths_to_offsets(list_lengths(word_lists))]
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hashed_bags(words: Words, buckets: int) -> np.ndarray:
    """Return a hashed bag-of-words vector per text, holding the square root of each bucket's relative frequency.

    Vectors have unit L2 norm, except that a text without words gets a zero vector.
    """
    bucket_ids = (words.hashes() % np.uint64(buckets)).astype(np.int64)
    flat_indices = words.owners() * buckets + bucket_ids[words.codes]
    counts = np.bincount(flat_indices, minlength=len(words.counts) * buckets).reshape(
        -1, buckets
    )
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None], dtype=np.float32)


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct word n-grams, and the count per text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n`` words yields
    a single n-gram containing all of them, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Pad each text with n zeros so that no window spans two texts.
    offsets = lengths_to_offsets(words.counts + n)
    padded = np.zeros(offsets[-1] + n, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners() * n] = words.hashes()[
        words.codes
    ]
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(n):
        window_hashes = mix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(window_hashes[start : start + count])
        for start, count in zip(offsets.tolist(), counts.tolist())
    )
    hash_sets = [hashes[is_run_start(hashes)] for hashes in sorted_hashes]
    return np.concatenate([window_hashes[:0], *hash_sets]), np.array(
        [len(hashes) for hashes in hash_sets], np.int64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ values >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class WordCache:
    """Memory-bounded cache that memoizes a function's per-word results for the lifetime of a task."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._words = self._results = None

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        if (
            self._words is None
            or self._words.nbytes + self._results.nbytes > _MEMO_BYTES
        ):
            self._words, self._results = vocabulary, self._compute(
                vocabulary.to_pylist()
            )
            return self._results
        # index_in builds a hash table from its second argument, so pass the smaller array there.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        new_words = vocabulary.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays(
            [self._results, self._compute(new_words.to_pylist())]
        )
        return self._results.take(cache_indices)
