"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

Both operations are map-only. Only the vocabulary, a few megabytes, is sent to the tasks.
"""

from __future__ import annotations

import base64
import json
import sys
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, is_valid_utf8, make_valid_utf8
from tokenizers import Encoding, Tokenizer, models, pre_tokenizers

from tideweir.llm.batches import (
    to_binary_array,
    to_list_array,
    to_byte_buffer,
    list_lengths,
    lengths_to_offsets,
    release_memory,
    iter_runs,
    sanitize_text,
    with_arrow_columns,
)
from tideweir.llm.words import WordCache, Words, cut_words

_SPACE = 0x20
_CHARACTERS_PER_CALL = 1 << 15
_TOKEN_FIELDS = ("id", "start", "end")


def byte_characters() -> dict[int, str]:
    """Map each byte to the printable character that represents it in a byte-level vocabulary.

    Visible Latin-1 characters map to themselves; the other bytes map to code points starting at 256.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != _SPACE
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {byte: chr(byte) for byte in visible} | {
        byte: chr(256 + i) for i, byte in enumerate(remapped)
    }


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a tokenizer from a ``.tiktoken`` rank file or a byte-level ``.json`` vocabulary.

    The tokenizer uses the GPT-2 split pattern and treats special token strings as ordinary text.
    """
    if Path(path).suffix == ".json":
        loaded = Tokenizer.from_file(str(path))
        if loaded.normalizer or not isinstance(
            loaded.pre_tokenizer, pre_tokenizers.ByteLevel
        ):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        return _build_byte_level_tokenizer(loaded.model)
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return _build_byte_level_tokenizer(
        _model_from_ranks({base64.b64decode(token): int(rank) for token, rank in lines})
    )


def _build_byte_level_tokenizer(model: models.BPE) -> Tokenizer:
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _model_from_ranks(ranks: Mapping[bytes, int]) -> models.BPE:
    """Build a BPE model with inferred merges: two tokens that concatenate to a third merge at that token's rank."""
    byte_to_char = byte_characters()
    vocab = {
        token.decode("latin-1").translate(byte_to_char): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(vocab, key=vocab.get)
        for split in range(1, len(token))
        if token[:split] in vocab and token[split:] in vocab
    ]
    return models.BPE(vocab, merges, ignore_merges=True)


class _PicklableTokenizer:
    """Wrapper that unpickles as ``tokenizer``, rebuilt from plain lists. Parsing JSON uses over twice the memory."""

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        self._settings = {
            name: value
            for name, value in model.items()
            if name != "type" and value is not None
        }
        self._settings["merges"] = [
            tuple(map(sys.intern, pair)) for pair in model["merges"]
        ]

    def __reduce__(self) -> tuple:
        return _rebuild_tokenizer, (self._settings,)


def _rebuild_tokenizer(settings: Mapping) -> Tokenizer:
    return _build_byte_level_tokenizer(models.BPE(**settings))


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    *,
    offsets: bool = True,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text, without truncation, using a tokenizer from `load_tokenizer`.

    With ``offsets``, ``token_starts`` and ``token_ends`` give each token's span in code points. If a character
    is split across tokens, each spans the whole character, so their spans overlap. With ``packed``,
    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, the format training loaders read.
    With ``decoded``, the same Python worker also computes ``decoded_bytes`` (see `decode`) for round-trip checks.

    Null or empty text produces no tokens. All rows are kept, including duplicates, and existing columns with
    the output names are replaced. Very long text, with or without spaces, is encoded in chunks that yield the
    same tokens, so memory usage is dominated by the output.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        _PicklableTokenizer(tokenizer)
    )
    token_cache = WordCache(lambda words: _tokenize(broadcast_tokenizer.value, words))
    id_to_bytes = _token_bytes(tokenizer) if decoded else None

    def encode_batch(texts: pa.Array) -> list:
        words = _pre_tokenize(texts)
        word_tokens = token_cache(words.vocabulary)
        ids, starts, ends = (
            field.to_numpy()
            for field in word_tokens.take(words.codes).flatten().flatten()
        )
        counts = words.totals(list_lengths(word_tokens))
        results = [to_list_array(ids, counts), counts]
        if offsets:
            word_offsets = np.repeat(
                _word_starts(words), list_lengths(word_tokens)[words.codes]
            )
            results += [
                to_list_array(starts + word_offsets, counts),
                to_list_array(ends + word_offsets, counts),
            ]
        if packed:
            results.append(
                to_binary_array(ids.astype("<u4"), lengths_to_offsets(counts))
            )
        if decoded:
            results.append(_join_tokens(results[0], id_to_bytes))
        return results

    output_schema = "token_ids array<int>, n_tokens long"
    output_schema += (
        ", token_starts array<int>, token_ends array<int>" if offsets else ""
    )
    output_schema += ", packed_ids binary" if packed else ""
    output_schema += ", decoded_bytes binary" if decoded else ""
    return with_arrow_columns(docs, [sanitize_text(text)], output_schema, encode_batch)


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split texts before each space that is adjacent to a visible ASCII character.

    The split pattern always starts a new match there and has no lookbehind. Tokenizing these words
    separately therefore gives the same result, and each distinct word only needs to be tokenized once.
    """
    data, offsets = to_byte_buffer(texts)
    is_visible = (data > _SPACE) & (data < 0x7F)
    precedes_visible = np.append(is_visible, False)
    precedes_visible[offsets] = False
    return cut_words(
        data,
        offsets,
        (data == _SPACE) & (np.roll(is_visible, 1) | precedes_visible[1:]),
    )


def _tokenize(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Return the id, start and end of each word's tokens. Uses small batches because `Encoding` is memory-heavy."""
    chunks = []
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    # A word over the per-call limit gets an odd batch id, which puts it in its own batch.
    batch_ids = np.cumsum(lengths) // _CHARACTERS_PER_CALL * 2 - (
        lengths > _CHARACTERS_PER_CALL
    )
    for batch in [words[batch_slice] for batch_slice in iter_runs(batch_ids)] or [[]]:
        if len(batch) == 1:
            tokens = _tokenize_long(tokenizer, batch[0])
            counts = np.array([tokens.shape[1]])
        else:
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            tokens = _fields(encoding)
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        chunks.append(
            to_list_array(
                pa.StructArray.from_arrays(list(tokens), _TOKEN_FIELDS), counts
            )
        )
    release_memory()
    return pa.concat_arrays(chunks)


def _fields(encoding: Encoding, base_offset: int = 0) -> np.ndarray:
    """Return an array with one row per field in `_TOKEN_FIELDS`, adding ``base_offset`` to the spans."""
    spans = np.fromiter(chain.from_iterable(encoding.offsets), np.int32) + base_offset
    return np.stack([np.array(encoding.ids, np.int32), spans[::2], spans[1::2]])


def _tokenize_long(tokenizer: Tokenizer, word: str) -> np.ndarray:
    """Return a word's `_fields`, doubling the window size until the overlaps match or one window covers the word."""
    width = _CHARACTERS_PER_CALL
    while (tokens := _tokenize_windows(tokenizer, word, width)) is None:
        width *= 2
    return tokens


def _tokenize_windows(tokenizer: Tokenizer, word: str, width: int) -> np.ndarray | None:
    """Return a word's `_fields` using overlapping windows of ``width`` characters, or None if they do not align.

    Each window starts at a token of the previous window and must reproduce its tokens for a sixteenth of ``width``.
    Every pair of adjacent tokens has then been encoded together. This matches tokenizing the whole word, because
    the first merge across a boundary would also occur when encoding just those two adjacent tokens.
    """
    chunks = []
    offset = 0
    expected = np.empty((len(_TOKEN_FIELDS), 0), np.int32)
    while True:
        tokens = _fields(
            tokenizer.encode(word[offset : offset + width], add_special_tokens=False),
            offset,
        )
        if not np.array_equal(tokens[:, : expected.shape[1]], expected):
            return None
        if offset + width >= len(word):
            return np.hstack([*chunks, tokens])
        starts, ends = tokens[1:] - offset
        is_char_boundary = starts >= np.append(0, ends[:-1])
        split_points = np.flatnonzero(
            is_char_boundary & (starts >= width // 2) & (starts <= width * 7 // 8)
        )
        if not len(split_points):
            return None
        split = split_points[-1]
        chunks.append(tokens[:, :split])
        expected = tokens[:, split : np.searchsorted(starts, width * 15 // 16)]
        offset += int(starts[split])


def _word_starts(words: Words) -> np.ndarray:
    """Return each word's start offset within its text, in code points."""
    starts = lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    return (
        starts[:-1]
        - np.repeat(starts[lengths_to_offsets(words.counts)[:-1]], words.counts)
    ).astype(np.int32)


def decode(rows: DataFrame, tokenizer: Tokenizer, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded_bytes``, ``decoded_text`` and ``decoded_whole`` for each array of token ids.

    Token bytes are concatenated before UTF-8 decoding, which restores characters split across tokens.
    If the ids start or end mid-character, the bytes are preserved exactly, the text contains U+FFFD at that
    position and ``decoded_whole`` is false. A null or unknown id decodes to U+FFFD, and a null or empty
    array decodes to an empty string. Existing columns with the output names are replaced.
    """
    id_to_bytes = _token_bytes(tokenizer)
    inputs = [col(ids).try_cast("array<int>")]
    decoded = with_arrow_columns(
        rows,
        inputs,
        "decoded_bytes binary",
        lambda batch: [_join_tokens(batch, id_to_bytes)],
    )
    raw_text = col("decoded_bytes").cast("string")
    return decoded.withColumns(
        {
            "decoded_text": make_valid_utf8(raw_text),
            "decoded_whole": is_valid_utf8(raw_text),
        }
    )


def _join_tokens(id_lists: pa.ListArray, id_to_bytes: pa.Array) -> pa.Array:
    unknown_id = len(id_to_bytes) - 1
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = to_byte_buffer(
        id_to_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    return to_binary_array(data, offsets[lengths_to_offsets(list_lengths(id_lists))])


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup array from token id to bytes, with a final U+FFFD entry for unknown ids."""
    char_to_byte = {
        ord(character): byte for byte, character in byte_characters().items()
    }
    id_to_bytes = {
        i: token.translate(char_to_byte).encode("latin-1")
        for token, i in tokenizer.get_vocab().items()
    }
    return pa.array(
        [id_to_bytes.get(i, "\ufffd".encode()) for i in range(max(id_to_bytes) + 2)],
        pa.large_binary(),
    )
