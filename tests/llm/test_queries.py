"""Validate the built-in corpus queries on stored tables against SQL, tokenizer libraries and labels."""

import hashlib
import html
import random
import re
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import collect_by_id
from tests.llm.test_tokenizers import tiktoken_encoding
from tests.support.tables import (
    Tables,
    assert_same_rows,
    column,
    group_rows,
    select_columns,
    rows_of,
)
from tideweir.llm import __main__ as command_line
from tideweir.llm import queries, queries_sql
from tideweir.llm.quality import co_train
from tideweir.llm.toxicity import train_toxicity


def load_document_texts(tables):
    return [text or "" for text in collect_by_id(tables.rows("documents"), "text")]


def with_labels(result, tables):
    labels = {row["doc_id"]: row for row in tables.rows("labels")}
    return [
        row | labels[row["doc_id"]]
        for row in rows_of(result)
        if row["doc_id"] in labels
    ]


@pytest.mark.parametrize(
    "name",
    [
        "top_inner_products",
        "near_duplicate_components",
        "fill_in_middle_round_trip",
        "source_divergences",
    ],
)
def test_query_matches_reference_sql(spark, corpus, name):
    assert_same_rows(
        getattr(queries, name)(spark, corpus.folder),
        corpus.sql(getattr(queries_sql, name.upper())),
    )


def test_language_model_baseline_matches_unigram_sql(spark, corpus):
    rows = rows_of(queries.language_model_scores(spark, corpus.folder))
    expected = corpus.sql(queries_sql.UNIGRAM_BASELINE)
    assert_same_rows(
        select_columns(rows, " ".join(expected[0])), expected, tolerance=1e-7
    )
    assert all(-np.inf < row["score"] < 0 for row in rows)


def test_token_round_trip(spark, corpus, tokenizer_folder):
    rows = rows_of(queries.token_round_trip(spark, corpus.folder))
    texts = load_document_texts(corpus)
    packed = [
        np.array(ids, "<u4").tobytes()
        for ids in map(tiktoken_encoding(tokenizer_folder).encode_ordinary, texts)
    ]
    assert collect_by_id(rows, "ids_sha256") == [
        hashlib.sha256(data).hexdigest() for data in packed
    ]
    assert collect_by_id(rows, "decoded_sha256") == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]
    assert collect_by_id(rows, "chars_covered") == [len(text) for text in texts]


def test_document_token_counts(spark, corpus, tokenizer_folder):
    model = SentencePieceProcessor(
        model_file=str(tokenizer_folder / queries.PIECE_MODEL)
    )
    counts = collect_by_id(
        queries.document_token_counts(spark, corpus.folder), "n_tokens"
    )
    assert counts == [len(ids) for ids in model.encode(load_document_texts(corpus))]


def test_page_main_texts_from_the_command_line(spark, corpus, tmp_path, monkeypatch):
    def extract_article_text(source):
        blocks = re.split(
            r"<[^>]*>", source.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        extract_article_text(source)
        for source in collect_by_id(corpus.rows("pages"), "html", "page_id")
    ]
    monkeypatch.setattr(command_line, "build_session", lambda *_: spark)
    command_line.main(["page_main_texts", corpus.folder, f"{tmp_path}/texts"])
    assert (
        collect_by_id(spark.read.parquet(f"{tmp_path}/texts"), "text", "page_id")
        == expected
    )


def test_quality_scores_cover_all_documents_and_predict_held_out_labels(spark, corpus):
    docs, labels = (
        queries.load(spark, corpus.folder, name) for name in ("documents", "labels")
    )
    assert sorted(
        column(queries.quality_scores(spark, corpus.folder), "doc_id")
    ) == sorted(column(docs, "doc_id"))
    held_out = co_train(docs, labels.where("doc_id % 2 = 0")).score(
        docs.where("doc_id % 2 = 1")
    )
    assert (
        mean(
            (row["quality_score"] >= 0.5) == row["quality"]
            for row in with_labels(held_out, corpus)
        )
        > 0.97
    )


def test_toxicity_scores_predict_held_out_labels(spark, corpus):
    rows = rows_of(queries.toxicity_scores(spark, corpus.folder))
    assert len(rows) == len(load_document_texts(corpus))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        mean(
            row["predicted"] == row["toxic"]
            for row in with_labels(rows, corpus)
            if row["held_out"]
        )
        > 0.93
    )


def test_toxicity_predictions_are_robust_to_text_length(spark, data_folder):
    tables = Tables(data_folder / "sf0.1")
    rng = random.Random(1)
    docs, labels = (
        queries.load(spark, tables.folder, name) for name in ("documents", "labels")
    )
    model = train_toxicity(docs, labels.where("doc_id % 4 != 2"))
    held_out = group_rows(with_labels(docs.where("doc_id % 4 = 2"), tables), "toxic")
    probabilities = {
        label: model.chances(pa.array(column(rows, "text")))
        for label, rows in held_out.items()
    }
    assert (
        (probabilities[0] >= 0.3).mean()
        < 0.01
        < 0.88
        < (probabilities[1] >= 0.3).mean()
    )
    toxic_text = held_out[1][np.argsort(probabilities[1])[len(probabilities[1]) // 2]][
        "text"
    ]
    for length in (20_000, 100_000):
        texts = [
            " ".join(
                " ".join(rng.sample(column(held_out[0], "text"), 600)).split()[:length]
            )
            for _ in range(20)
        ]
        assert (model.chances(pa.array(texts)) >= 0.3).sum() <= 1
        assert model.chances(pa.array([f"{texts[0]} {toxic_text} {texts[1]}"]))[0] > 0.9
    assert (
        model.chances(
            pa.array(["An idiom is worthwhile; a pathogen is pathological."])
        )[0]
        < 0.3
    )


def test_mixing_rates_match_target_weights(spark, corpus):
    rows = sorted(
        rows_of(queries.mixing_rates(spark, corpus.folder)),
        key=lambda row: row["doc_id"],
    )
    languages = collect_by_id(corpus.rows("documents"), "lang")
    assert (
        mean(
            row["domain"] == language
            for row, language in zip(rows, languages, strict=True)
        )
        > 0.98
    )
    tokens = np.array([row["n_words"] * np.array(row["posterior"]) for row in rows])
    weights = np.array(
        [weight for _, weight in sorted(queries.LANGUAGE_WEIGHTS.items())]
    )
    for group in group_rows(rows, "source").values():
        mixed_words = sum(row["copies"] * row["n_words"] for row in group)
        assert (group[0]["source_words"], group[0]["source_words_mixed"]) == (
            sum(column(group, "n_words")),
            mixed_words,
        )
    assert column(rows, "rate") @ tokens == pytest.approx(
        tokens.sum() * weights / weights.sum(), rel=1e-3
    )
