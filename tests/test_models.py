"""Tests for trained and user-supplied models. All texts are synthetic."""

import math
import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.support import tiny_onnx
from tests.support.tables import column, create_df, rows_of
from tideweir.models.encoders import embed
from tideweir.models.latent_semantics import LatentSemanticModel
from tideweir.models.pretrained import OnnxTextModel, batch_scorer
from tideweir.models.sentiment import classify_sentiment, training_examples
from tideweir.models.spam import cross_validate, predict_spam
from tideweir.models.word_evidence import WordEvidenceModel


def create_texts_df(spark, *texts):
    return create_df(spark, [{"text": text} for text in texts])


def test_lexicon_classifies_by_balance_of_positive_and_negative_words(spark):
    predictions = classify_sentiment(
        create_texts_df(spark, "GREAT, thanks", "good but slow and broken", "", None),
        "text",
    )
    assert column(predictions, "label") == ["POSITIVE", "NEGATIVE", "POSITIVE"]


def test_word_evidence_model_save_load_round_trip(spark, tmp_path):
    examples = create_texts_df(spark, *["cash prize"] * 9, *["team lunch"] * 9)
    model = WordEvidenceModel.fit(examples, "text", col("text").contains("cash"))
    model.save(spark, tmp_path)
    loaded = WordEvidenceModel.load(spark, tmp_path)
    assert np.array_equal(loaded.weights, model.weights)
    spam_score, ham_score, null_score = column(
        create_texts_df(spark, "hm " * 50_000 + "Prize", "lunch", None).select(
            loaded("text").alias("p")
        ),
        "p",
    )
    assert spam_score > null_score == 0.5 > ham_score


def test_duplicate_spam_does_not_bias_common_word_weights(spark):
    emails = [
        f"{subject} letter{i}"
        for subject in ("hello team", "lunch", "cash")
        for i in range(40)
    ]
    model = WordEvidenceModel.fit(
        create_texts_df(spark, *emails, *["hello cash"] * 2_000),
        "text",
        expr("text LIKE '%cash%'"),
    )
    ham_score, spam_score = column(
        create_texts_df(spark, "hello", "hello cash").select(model("text").alias("p")),
        "p",
    )
    assert ham_score < 0.5 < spam_score


def test_cross_validation_does_not_leak_duplicates_across_folds(spark):
    rng = random.Random(6)
    examples = [(f"word{i}", rng.randint(0, 1)) for i in range(200)]
    emails = [
        {"email_id": i, "message": body, "spam_label": label}
        for i, (body, label) in enumerate(examples * 10)
    ]
    held_out = rows_of(cross_validate(create_df(spark, emails)))
    assert mean(row["spam_flag"] == row["spam_label"] for row in held_out) < 0.6


def test_training_examples_exclude_draft_labels(spark):
    join_keys = {"room": "lobby", "ts_ns": 1, "user_name": "ann"}
    chat = create_df(
        spark,
        [
            {**join_keys, "topic": topic, "chat_message": topic}
            for topic in ("drafts", "external")
        ],
    )
    labels = [
        ("messages", "NEGATIVE"),
        ("messages", "POSITIVE"),
        ("messages", "NEUTRAL"),
        ("drafts", "NEGATIVE"),
    ]
    scores = create_df(
        spark,
        [
            {**join_keys, "seq": seq, "topic": topic, "model_label": label}
            for seq, (topic, label) in enumerate(labels)
        ],
    )
    assert rows_of(training_examples(chat, scores)) == [
        {"chat_message": "external", "verdict": "POSITIVE"}
    ]


def test_latent_semantic_encoder_matches_related_texts_without_shared_words(spark):
    rng = random.Random(7)
    vocabularies = [[f"{topic}{i}" for i in range(8)] for topic in ("space", "crime")]
    boilerplate = ["no description yet"] * 500
    corpus = create_texts_df(
        spark,
        *boilerplate,
        *[" ".join(rng.sample(words, 4)) for words in vocabularies * 50],
    )
    encoder = LatentSemanticModel.fit(corpus, "text", dimension=2).encoder()
    vectors = np.array(
        column(
            embed(
                create_texts_df(spark, "space1", "SPACE2", "crime1", "unseen"),
                "text",
                encoder,
            ),
            "embeddings",
        )
    )
    assert vectors @ vectors[0] == pytest.approx([1, 1, 0, 0], abs=0.01)


def test_custom_spam_model_scores_in_batches(spark):
    model = batch_scorer(
        lambda: lambda texts: np.array([len(text) / 10 for text in texts])
    )
    emails = create_df(
        spark, [{"email_id": 1, "message": "123456"}, {"email_id": 2, "message": None}]
    )
    assert column(predict_spam(emails, model), "spam_flag") == [1, 0]


@pytest.fixture
def onnx_model(tmp_path):
    pytest.importorskip("onnxruntime")
    pytest.importorskip("tokenizers")
    return lambda pooled: OnnxTextModel(
        tiny_onnx.write_model(tmp_path, pooled=pooled), window_tokens=4
    )


def test_onnx_classifier_does_not_truncate_long_text(spark, onnx_model):
    texts = create_texts_df(
        spark, "good", "good " + "hm " * 300 + "bad " * 9, ""
    ).coalesce(1)
    predictions = rows_of(
        classify_sentiment(texts, "text", onnx_model(pooled=True).as_sentiment_model())
    )
    assert column(predictions, "label") == ["POSITIVE", "NEGATIVE", "POSITIVE"]
    assert predictions[0]["score"] == pytest.approx(1 / (1 + math.exp(-1)))


def test_onnx_encoder_mean_pools_tokens_across_windows(spark, onnx_model):
    texts = create_texts_df(spark, "good", "bad bad bad good").coalesce(1)
    vectors = column(
        embed(texts, "text", onnx_model(pooled=False).as_encoder(2)), "embeddings"
    )
    assert np.array(vectors) == pytest.approx(np.array([[0, 1 / 2], [3 / 6, 1 / 6]]))
