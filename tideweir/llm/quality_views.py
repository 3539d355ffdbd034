"""Feature extraction for the quality classifier's two views: text content and page metadata."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tideweir.llm.batches import list_lengths, pack_rows, unpack
from tideweir.llm.learning import SparseRows
from tideweir.llm.words import Words, hashed_bags, mix64, split_words

# Word patterns whose frequencies distinguish prose from all-caps text, menus, tables and noise.
_WORD_PATTERNS = {
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "letterless": r"^\PL+$",
    "with digits": r"[0-9]",
    "with symbols": r"[#$%&*+<=>@\\^_{|}~]",
    "with heaped marks": r"[[:punct:]]{2}",
    "ending a sentence": r"[\pL\pN][.!?]$",
    "ending a clause": r"[,;:]$",
    "short": r"^.{1,3}$",
    "long": r"^.{16}",
}
_NUM_RATIO_FEATURES = len(_WORD_PATTERNS) + 4
_NUM_RAMPS = 8
_WORD_BUCKETS = 64
_METADATA_BUCKETS = 1 << 14


def describe_content(texts: pa.Array) -> pa.Array:
    """Encode each full text as word pattern ratios, repetition ratios and a hashed bag of words, one byte per feature."""
    words = split_words(texts)
    pattern_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_PATTERNS.values()
    )
    counts = [
        words.totals(mask.to_numpy(zero_copy_only=False)) for mask in pattern_masks
    ] + _repetition_counts(words)
    ratios = np.stack(counts, axis=1) / np.maximum(words.counts, 1)[:, None]
    return pack_rows(
        np.rint(
            255 * np.hstack([np.sqrt(ratios), hashed_bags(words, _WORD_BUCKETS)])
        ).astype(np.uint8)
    )


def _repetition_counts(words: Words) -> list[np.ndarray]:
    """Count, per text, repeats of any word, of the most frequent word, of the preceding word, and of trigrams."""
    doc_indices = words.owners()
    num_docs = len(words.counts)
    unique_words, term_counts = words.distinct()
    top_word_repeats = np.zeros(num_docs, np.int64)
    np.maximum.at(top_word_repeats, unique_words.owners(), term_counts - 1)
    adjacent_repeat_docs = doc_indices[1:][
        (words.codes[1:] == words.codes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ]
    codes = words.codes.astype(np.uint64)
    trigram_keys = mix64(
        mix64(codes[:-2] << np.uint64(32) | codes[1:-1]) + codes[2:]
    ) >> np.uint64(16)
    trigram_keys = np.sort(
        (doc_indices[2:] << 48 | trigram_keys.view(np.int64))[
            doc_indices[2:] == doc_indices[:-2]
        ]
    )
    trigram_repeat_docs = trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 48
    return [
        words.counts - unique_words.counts,
        top_word_repeats,
        np.bincount(adjacent_repeat_docs, minlength=num_docs),
        np.bincount(trigram_repeat_docs, minlength=num_docs),
    ]


def content_features(descriptions: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Build the content feature matrix, expanding each ratio into piecewise-linear ramps to allow nonlinear effects."""
    values = (
        unpack(descriptions, np.uint8).reshape(-1, _NUM_RATIO_FEATURES + _WORD_BUCKETS)
        / 255
    )
    ramps = np.clip(
        values[:, :_NUM_RATIO_FEATURES, None] * _NUM_RAMPS - np.arange(_NUM_RAMPS), 0, 1
    ).reshape(-1, _NUM_RATIO_FEATURES * _NUM_RAMPS)
    return np.hstack(
        [ramps, values[:, _NUM_RATIO_FEATURES:], np.ones((len(values), 1))]
    )


def describe_page(docs: DataFrame, metadata: Sequence[str], text: Column) -> Column:
    """Hash the ``metadata`` columns, line count and mean line length into feature indices.

    Numeric values are bucketed on a log scale, and null is its own category. The words of the text are not used.
    """
    line_count = octet_length(text) - octet_length(replace(text, lit("\n"))) + 1
    features = [
        lit("page"),
        _log_bucket(line_count),
        _log_bucket(octet_length(text) / line_count),
    ]
    for name, field in zip(metadata, docs.select(*metadata).schema):
        is_numeric = isinstance(field.dataType, NumericType)
        features.append(
            _log_bucket(col(name)) if is_numeric else col(name).cast("string")
        )
    buckets = (
        pmod(xxhash64(lit(index), feature), lit(_METADATA_BUCKETS))
        for index, feature in enumerate(features)
    )
    return array(*[bucket.cast("short") for bucket in buckets])


def _log_bucket(value: Column) -> Column:
    return signum(value) * rint(2 * log2(F.abs(value.cast("double")) + 1))


def page_features(descriptions: pa.Array | pa.ChunkedArray) -> SparseRows:
    """Build the sparse page feature matrix, with one indicator per hashed feature."""
    return SparseRows(
        list_lengths(descriptions),
        pc.list_flatten(descriptions).to_numpy(),
        _METADATA_BUCKETS,
    )
