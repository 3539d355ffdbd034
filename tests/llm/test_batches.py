"""Tests for the caching and batching helpers that bound Python worker memory."""

import random
from unittest import mock

import pyarrow as pa
import pytest

from tideweir.llm import batches, words


@pytest.mark.parametrize("room", [0, 300, 1 << 20])
def test_word_cache_matches_wrapped_function_at_any_capacity(room):
    rng, cache_misses = random.Random(1), []
    vocabulary = ["", *[f"word{i}" for i in range(60)]]

    def reverse_words(batch):
        cache_misses.extend(batch)
        return pa.array([word[::-1] for word in batch], pa.string())

    cache = words.WordCache(reverse_words)
    with mock.patch.object(words, "_MEMO_BYTES", room):
        for size in [0, 20, 0, 1, 20, 61, 20]:
            batch = rng.sample(vocabulary, size)
            assert cache(pa.array(batch, pa.string())).to_pylist() == [
                word[::-1] for word in batch
            ]
    assert (len(cache_misses) == len(vocabulary)) == (room == 1 << 20)


def test_slices_cover_all_rows_and_exceed_size_limit_by_at_most_one_value():
    texts = [
        None,
        "",
        *["x" * 100_000] * 50,
        "y" * (3 * batches.SLICE_BYTES),
        *["z"] * 10_000,
    ]
    chunks = [texts[row_slice] for row_slice in batches.slices(pa.array(texts))]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        sum(len(text or "") for text in chunk[1:]) < batches.SLICE_BYTES
        for chunk in chunks
    )
