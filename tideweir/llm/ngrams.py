"""Hash the word n-grams of a batch of texts to 64-bit keys and estimate probabilities from their counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideweir.llm.batches import lengths_to_offsets, positions_in_lists
from tideweir.llm.words import mix64, split_words

# Unigram keys are odd, and higher-order n-gram keys are even.
_IS_TOKEN = _END = np.uint64(1)
_SMOOTHING_PSEUDOCOUNT = 0.5
# A context with count c gives the next lower order a backoff weight of `_NOVELTY * c ** _NOVELTY_GROWTH`.
_NOVELTY, _NOVELTY_GROWTH = 8.0, 0.75


def is_token(keys: np.ndarray) -> np.ndarray:
    return keys & _IS_TOKEN > 0


@dataclass(frozen=True)
class Ngrams:
    """N-gram keys of texts padded with an end token on both sides. The leading one only serves as context."""

    keys: np.ndarray
    """One row per order from 1, holding the n-gram that ends at each position. N-grams never span texts."""
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Ngrams:
        """Build the n-gram keys after lower-casing A-Z and splitting on ASCII whitespace."""
        words = split_words(pc.ascii_lower(texts))
        lengths = words.counts + 2
        keys = np.full((order, lengths.sum()), _END)
        keys[0, np.arange(len(words.codes)) + 2 * words.owners() + 1] = (
            words.hashes() | _IS_TOKEN
        )[words.codes]
        positions = positions_in_lists(lengths)
        for row in range(1, order):
            ngram_keys = mix64(mix64(keys[row - 1, :-1]) + keys[0, 1:]) & ~_IS_TOKEN
            keys[row, 1:] = np.where(positions[1:] >= row, ngram_keys, _END)
        return cls(keys, lengths)

    def events(self) -> np.ndarray:
        """Return one key per n-gram occurrence, excluding the leading padding token."""
        positions = positions_in_lists(self.lengths)
        return np.concatenate(
            [keys[positions >= max(row, 1)] for row, keys in enumerate(self.keys)]
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-position ``values`` for each text, excluding the leading padding token."""
        starts = lengths_to_offsets(self.lengths)[:-1]
        return np.add.reduceat(
            np.delete(values, starts), starts - np.arange(len(starts))
        )

    def interpolated(
        self, counts: np.ndarray, num_tokens: int, vocab_size: int
    ) -> np.ndarray:
        """Return the interpolated probability of the token at each position. ``counts`` is aligned with ``keys``.

        Uses Witten-Bell smoothing, with the number of distinct tokens that follow a context estimated
        from its count as in Heaps' law. An n-gram's count is capped by the counts of its two (n-1)-grams,
        which removes most overestimates caused by false positives.
        """
        positions = positions_in_lists(self.lengths)
        ngram_counts = counts[0]
        probs = unigram_probabilities(ngram_counts, num_tokens, vocab_size)
        for row in range(1, len(counts)):
            context_counts = np.where(positions >= row, np.roll(ngram_counts, 1), 0)
            ngram_counts = np.minimum(
                counts[row], np.minimum(context_counts, ngram_counts)
            )
            backoff_weights = (
                _NOVELTY * np.maximum(context_counts, 1) ** _NOVELTY_GROWTH
            )
            probs = (ngram_counts + backoff_weights * probs) / (
                context_counts + backoff_weights
            )
        return probs


def unigram_probabilities(
    counts: np.ndarray, num_tokens: int, vocab_size: int
) -> np.ndarray:
    """Return unigram probabilities with additive smoothing over the vocabulary plus one out-of-vocabulary token."""
    return (np.minimum(counts, num_tokens) + _SMOOTHING_PSEUDOCOUNT) / (
        num_tokens + _SMOOTHING_PSEUDOCOUNT * (vocab_size + 1)
    )
