"""Compare byte-level BPE with tiktoken and token counts with SentencePiece, using synthetic texts."""

import base64
import random
from string import ascii_letters, ascii_lowercase, digits
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support.tables import get_physical_plan, rows_of
from tideweir.llm import byte_bpe, words
from tideweir.llm.queries import BYTE_RANKS, PIECE_MODEL
from tideweir.llm.token_counts import (
    PieceCounter,
    count_symbols,
    count_tokens,
    split_at_merge_boundaries,
)

GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_folder):
    return byte_bpe.load_tokenizer(tokenizer_folder / BYTE_RANKS)


@pytest.fixture(scope="module")
def counter(tokenizer_folder):
    return PieceCounter(tokenizer_folder / PIECE_MODEL)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    alphabet = [*"   \n\t\r''stlleA1.é日🙂▁\u00a0\u2003", "the", "  "]
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randint(0, 20))) for _ in range(3_000)
    ]


def tiktoken_encoding(folder):
    lines = map(bytes.split, (folder / BYTE_RANKS).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(
    spark, tokenizer, tokenizer_folder, texts
):
    docs = documents(spark, texts).withColumns(
        {"token_ids": lit("stale"), "odd.name": lit(1)}
    )
    result = byte_bpe.decode(
        byte_bpe.encode(docs, tokenizer, offsets=False, packed=True), tokenizer
    )
    assert "Exchange" not in get_physical_plan(result)
    assert "odd.name" in result.columns
    rows = rows_of(result)
    encoding = tiktoken_encoding(tokenizer_folder)
    assert collect_by_id(rows, "token_ids") == [
        encoding.encode_ordinary(text or "") for text in texts
    ]
    assert collect_by_id(rows, "decoded_text") == [text or "" for text in texts]
    assert all(
        row["packed_ids"] == np.array(row["token_ids"], "<u4").tobytes() for row in rows
    )
    assert all(
        row["n_tokens"] == len(row["token_ids"]) and row["decoded_whole"]
        for row in rows
    )


def test_offsets_match_whole_text_encoding(spark, tokenizer, texts):
    short_texts = [text for text in texts if len(text or "") < 10_000]
    for row in rows_of(byte_bpe.encode(documents(spark, short_texts), tokenizer)):
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == tokenizer.encode(row["text"] or "").offsets
        )


def test_decode_preserves_partial_character_bytes_and_replaces_unknown_ids(
    spark, tokenizer
):
    emoji_ids = tokenizer.encode("🙂").ids
    assert len(emoji_ids) > 1
    id_lists = [emoji_ids, emoji_ids[:1], emoji_ids[1:], None, [], [-1, None, 10**6]]
    rows = rows_of(
        byte_bpe.decode(
            documents(spark, [None] * len(id_lists), token_ids=id_lists), tokenizer
        )
    )
    full_bytes, head, tail, *_ = collect_by_id(rows, "decoded_bytes")
    assert full_bytes == head + tail == "🙂".encode()
    assert collect_by_id(rows, "decoded_whole")[:3] == [True, False, False]
    assert collect_by_id(rows, "decoded_text")[3:] == ["", "", "\ufffd" * 3]


def test_json_vocabulary_gives_same_ids_and_must_be_byte_level(
    tokenizer, tokenizer_folder
):
    text = "naïve <|endoftext|> tokens"
    json_tokenizer = byte_bpe.load_tokenizer(tokenizer_folder / "byte_bpe_50k.json")
    assert json_tokenizer.encode(text).ids == tokenizer.encode(text).ids
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.load_tokenizer(tokenizer_folder / "word_bpe_49k.json")


def test_token_counts_match_sentencepiece(spark, counter, tokenizer_folder, texts):
    model = SentencePieceProcessor(model_file=str(tokenizer_folder / PIECE_MODEL))
    expected = [len(model.encode(text or "")) for text in texts]
    rows = rows_of(
        count_tokens(
            documents(spark, texts).withColumn("N_TOKENS", lit("stale")),
            counter,
            limit=5,
        )
    )
    assert collect_by_id(rows, "n_tokens") == expected
    assert collect_by_id(rows, "over_limit") == [count > 5 for count in expected]
    assert collect_by_id(rows, "n_bytes") == [
        len((text or "").encode()) for text in texts
    ]


def test_merges_lowest_rank_first_and_breaks_ties_left_to_right():
    letter_ranks = dict.fromkeys("abc", 9)
    assert count_symbols("abc", letter_ranks | {"ab": 1, "bc": 0}) == 2
    assert count_symbols("aaab", letter_ranks | {"aa": 0, "ab": 1}) == 2
    assert count_symbols("abé", letter_ranks | {"ab": 0}) == 3


def test_empty_input_produces_empty_output(spark, tokenizer, counter):
    empty_docs = documents(spark, ["x"]).limit(0)
    assert (
        byte_bpe.decode(byte_bpe.encode(empty_docs, tokenizer), tokenizer).collect()
        == []
    )
    assert count_tokens(empty_docs, counter).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, counter):
    invalid_docs = spark.range(1).select(
        unhex(lit("61ff")).cast("string").alias("text")
    )
    assert count_tokens(invalid_docs, counter).select("n_bytes").first()[0] == 4


@pytest.mark.parametrize(
    ("room", "computed"),
    [(1 << 20, "abc"), (0, "abbc")],
    ids=["remembering", "forgetting"],
)
def test_word_cache_results_are_independent_of_capacity(monkeypatch, room, computed):
    monkeypatch.setattr(words, "_MEMO_BYTES", room)
    misses = []
    cache = words.WordCache(
        lambda batch: misses.extend(batch)
        or pa.array([word.upper() for word in batch], pa.string())
    )
    assert [cache(pa.array(list(letters))).to_pylist() for letters in ("ab", "bc")] == [
        ["A", "B"],
        ["B", "C"],
    ]
    assert "".join(misses) == computed


def generate_unspaced_texts(length):
    """Generate texts with no space adjacent to a visible ASCII character.

    Most are a single match of the pre-tokenization pattern.
    """
    rng = random.Random(2)
    alphabets = [
        "x",
        "acgt",
        ascii_lowercase,
        digits,
        f"{ascii_letters}{digits}+/",
        "'stlrev.\n",
        "-=.",
        "\n\n \u00a0",
    ]
    return [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in [*alphabets, "日本語のテキスト", "é🙂a1\u2003"]
    ]


def test_long_unspaced_texts_match_whole_text_ids_offsets_and_counts(
    spark, tokenizer, counter, tokenizer_folder
):
    texts = [
        text
        for long_text in generate_unspaced_texts(70_000)
        for text in (long_text, f"one {long_text[:40_000]} more")
    ]
    rows = rows_of(byte_bpe.encode(documents(spark, texts), tokenizer))
    assert collect_by_id(rows, "token_ids") == tiktoken_encoding(
        tokenizer_folder
    ).encode_ordinary_batch(texts)
    for row in rows:
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == tokenizer.encode(row["text"]).offsets
        )
    model = SentencePieceProcessor(model_file=str(tokenizer_folder / PIECE_MODEL))
    assert counter.count(pa.array(texts)).tolist() == [
        len(model.encode(text)) for text in texts
    ]


def test_tokenizer_input_length_per_call_is_bounded(tokenizer):
    spy = mock.Mock(wraps=tokenizer)
    byte_bpe._tokenize(
        spy, [*generate_unspaced_texts(150_000), *generate_unspaced_texts(9_000) * 2]
    )
    assert (
        max(len("".join(call.args[0])) for call in spy.encode.call_args_list) <= 1 << 16
    )


def test_window_size_grows_when_word_suffix_determines_leading_tokens(monkeypatch):
    # Each letter pair has a higher merge priority than the previous one, so merges proceed right to left.
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {
        ascii_letters[i : i + 2].encode(): 400 - i
        for i in range(len(ascii_letters) - 1)
    }
    reverse_tokenizer = byte_bpe._build_byte_level_tokenizer(
        byte_bpe._model_from_ranks(ranks)
    )
    monkeypatch.setattr(byte_bpe, "_CHARACTERS_PER_CALL", 32)
    for word in (ascii_letters, ascii_letters[:-1]):
        assert (
            byte_bpe._tokenize_long(reverse_tokenizer, word)[0].tolist()
            == reverse_tokenizer.encode(word).ids
        )
    assert byte_bpe._tokenize_windows(reverse_tokenizer, ascii_letters[:-1], 32) is None


def test_long_words_split_only_at_merge_boundaries():
    assert [
        len(part)
        for part in split_at_merge_boundaries(
            "a" * 300 + "b" * 300 + "ab", {"aa", "bb"}
        )
    ] == [300, 300, 2]
    assert list(split_at_merge_boundaries("", {"aa"})) == [""]
