"""Count SentencePiece BPE tokens without materializing them.

A word starts as one symbol per character and each merge removes one symbol, so no token IDs are needed.
The operator is map-only, and each task caches the count for each distinct word.
"""

from __future__ import annotations

from array import array
from collections.abc import Container, Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tideweir.llm.batches import to_byte_buffer, sanitize_text, with_arrow_columns
from tideweir.llm.words import WordCache, cut_words

_SPACE_MARK = "▁"
_MERGED_SENTINEL = -1
_PROBED_PIECES = 2_000
_PART_CHARACTERS = 256


def count_symbols(word: str, ranks: Mapping[str, int]) -> int:
    """Return the token count of ``word``: the number of initial symbols minus the number of merges.

    Symbols form a linked list indexed by start position. A heap holds the adjacent pairs that form a
    vocabulary piece, ordered by rank and then leftmost position. Pairs made stale by a merge are
    skipped when popped. An out-of-vocabulary character counts as one token per UTF-8 byte.
    """
    size, get_rank = len(word), ranks.get
    next_pos = array("i", range(1, size + 2))
    prev_pos = array("i", range(-1, size))
    # Pack each pair into an integer, which is much smaller than a tuple: rank, start (32 bits), length (16 bits).
    heap = [
        rank << 48 | i << 16 | 2
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        pair = heappop(heap)
        start = pair >> 16 & 0xFFFFFFFF
        middle = next_pos[start]
        end = start + (pair & 0xFFFF)
        if middle == _MERGED_SENTINEL or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, _MERGED_SENTINEL, start
        num_merges += 1
        prev_start = prev_pos[start]
        next_end = next_pos[end]
        if start > 0 and (rank := get_rank(word[prev_start:end])) is not None:
            heappush(heap, rank << 48 | prev_start << 16 | end - prev_start)
        if end < size and (rank := get_rank(word[start:next_end])) is not None:
            heappush(heap, rank << 48 | start << 16 | next_end - start)
    return sum(1 if char in ranks else len(char.encode()) for char in word) - num_merges


def split_at_merge_boundaries(
    word: str, piece_bigrams: Container[str]
) -> Iterator[str]:
    """Split a long word where no merge can cross, between two characters whose bigram is not in ``piece_bigrams``."""
    start, pos = 0, _PART_CHARACTERS
    while pos < len(word):
        if word[pos - 1 : pos + 1] in piece_bigrams:
            pos += 1
        else:
            yield word[start:pos]
            start, pos = pos, pos + _PART_CHARACTERS
    yield word[start:]


class PieceCounter:
    """Token counter that uses the merge ranks and text normalization of a SentencePiece ``.model`` file.

    Raises `ValueError` unless the model is BPE with byte fallback and its pieces do not span words.
    """

    def __init__(self, path: str | Path):
        self._model = model = SentencePieceProcessor(model_file=str(path))
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        piece_bigrams = {
            piece[i : i + 2] for piece in ranks for i in range(len(piece) - 1)
        }

        def count_word_tokens(word: str) -> int:
            return sum(
                count_symbols(chunk, ranks)
                for chunk in split_at_merge_boundaries(word, piece_bigrams)
            )

        self._count_words = WordCache(
            lambda words: pa.array(
                [count_word_tokens(word) for word in words], pa.int64()
            )
        )
        pieces = list(ranks)[:_PROBED_PIECES]
        probes = ["\U0010fffd", *map(str.__add__, pieces, reversed(pieces))]
        counts_match = self.count(pa.array(probes)).tolist() == [
            len(ids) for ids in model.encode(probes, num_threads=1)
        ]
        if not counts_match or any(" " in piece.lstrip(" ") for piece in ranks):
            raise ValueError(f"{path} is not a word-level BPE model with byte fallback")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        normalized = pa.array(
            [self._model.normalize(text) for text in texts.to_pylist()],
            pa.large_string(),
        )
        data, offsets = to_byte_buffer(
            pc.replace_substring(normalized, _SPACE_MARK, " ")
        )
        is_space = data == ord(" ")
        words = cut_words(data, offsets, is_space & ~np.roll(is_space, 1))
        return words.totals(self._count_words(words.vocabulary).to_numpy())


def count_tokens(
    docs: DataFrame, counter: PieceCounter, text_column: str = "text", limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each full text.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. Null or empty
    text has zero bytes and tokens. All rows are kept, including duplicates, and existing columns with the
    output names are overwritten. Very long words are processed in chunks; a run that cannot be split,
    such as one repeated letter, uses about 80 bytes of memory per character.
    """

    def compute_counts(texts: pa.Array) -> list:
        return [pc.binary_length(texts), counter.count(texts)]

    counts_df = with_arrow_columns(
        docs,
        [sanitize_text(text_column)],
        "n_bytes long, n_tokens long",
        compute_counts,
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
