"""Test the quality and toxicity classifiers on held-out rows. All texts, including insults, are synthetic."""

import re
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.samples import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, documents
from tests.support.tables import assert_same_rows, column, get_physical_plan, rows_of
from tideweir.llm import quality
from tideweir.llm.counterfactuals import generate_counterfactuals
from tideweir.llm.learning import fit_logistic, labelled_sample, sigmoid
from tideweir.llm.quality import co_train, co_training
from tideweir.llm.toxicity import ToxicityModel, train_toxicity


def create_labels_df(spark, labels):
    rows = [(doc_id, label, label) for doc_id, label in labels]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def crawl(spark):
    """High- and low-quality documents, separable by host. The first 150 (labelled) cover only some of the hosts."""
    generator = TextGenerator(1)
    y_true = [int(i % 3 > 0) for i in range(1_500)]
    texts = [generator.text() if is_good else generator.junk() for is_good in y_true]
    hosts = [
        f"{is_good}-{i % 2 if i < 150 else i % 8}.example"
        for i, is_good in enumerate(y_true)
    ]
    docs = documents(spark, [text.replace("\n", " ") for text in texts], host=hosts)
    labels = create_labels_df(
        spark,
        [*enumerate(y_true[:150]), (0, y_true[0]), (151, None), (None, 1), (10**9, 0)],
    )
    return docs, labels, y_true


@pytest.fixture(scope="module")
def quality_model(crawl):
    return co_train(*crawl[:2], metadata=["host"])


def accuracy(scores, y_true):
    return mean(
        (score >= 0.5) == is_good
        for score, is_good in zip(scores[150:], y_true[150:], strict=True)
    )


def test_page_view_learns_unlabelled_hosts_from_content_view(crawl, quality_model):
    docs, labels, y_true = crawl
    baseline_model = co_train(docs, labels, metadata=["host"], exchanges=0)
    scored = rows_of(quality_model.score(docs))
    assert quality_model.page.pseudo_labels > 0
    assert quality_model.content.pseudo_labels > 0
    assert (
        accuracy(collect_by_id(baseline_model.score(docs), "page_score"), y_true) < 0.9
    )
    assert accuracy(collect_by_id(scored, "page_score"), y_true) > 0.98
    assert accuracy(collect_by_id(scored, "quality_score"), y_true) > 0.99
    assert mean(column(scored, "quality_score")) == pytest.approx(
        mean(y_true), abs=0.02
    )


def test_co_training_matches_model_scoring_and_extracts_features_once(
    spark, crawl, monkeypatch
):
    generator = TextGenerator(9)
    text_count = spark.sparkContext.accumulator(0)
    extract_features = quality.describe_content
    texts = [
        generator.text().replace("\n", " "),
        generator.junk().replace("\n", " "),
        None,
        "",
    ] * 3
    duplicate_id_docs = documents(
        spark,
        texts,
        [2_000] * 8 + [None] * 4,
        host=["1-1.example", "0-1.example", None, ""] * 3,
    )
    docs = (
        crawl[0]
        .union(duplicate_id_docs)
        .withColumns(
            {name: lit("mine") for name in ("id", "digest", "page", "content")}
        )
    )

    def count_and_extract_features(texts):
        text_count.add(len(texts))
        return extract_features(texts)

    monkeypatch.setattr(quality, "describe_content", count_and_extract_features)
    with co_training(docs, crawl[1], metadata=["host"]) as corpus:
        scores, broadcast_result = corpus.scores(), corpus.keep()
        monkeypatch.setattr(quality, "MAX_BROADCAST_REJECTS", 0)
        shuffle_result = corpus.keep()
    scores, broadcast_result, shuffle_result = map(
        rows_of, (scores, broadcast_result, shuffle_result)
    )
    assert text_count.value == docs.count()

    expected = corpus.model.score(docs).select(*scores[0])
    assert Counter(tuple(row.values()) for row in scores) == Counter(
        map(tuple, expected.collect())
    )
    assert_same_rows(broadcast_result, corpus.model.keep(docs))
    assert_same_rows(shuffle_result, broadcast_result)
    assert [column(shuffle_result, "text").count(text) for text in texts[:2]] == [3, 0]


def test_quality_model_handles_edge_case_rows(spark, quality_model):
    hosts = pa.nulls(len(EDGE_CASE_TEXTS), pa.string())
    docs = documents(spark, EDGE_CASE_TEXTS, host=hosts).withColumn(
        "quality_score", lit("mine")
    )
    scores = collect_by_id(quality_model.score(docs).drop("text"), "quality_score")
    assert all(0 <= score <= 1 for score in scores)
    assert (scores[0], scores[5]) == (scores[1], scores[6])
    filtered_docs = quality_model.keep(docs)
    assert "Exchange" not in get_physical_plan(filtered_docs)
    assert column(filtered_docs.drop("text"), "quality_score") == ["mine"] * sum(
        score >= 0.5 for score in scores
    )


@pytest.mark.parametrize("rows", [0, 7], ids=["no documents", "no labels"])
def test_classifiers_reject_nothing_without_labels(spark, rows):
    docs = documents(spark, EDGE_CASE_TEXTS[:7]).limit(rows)
    labels = create_labels_df(spark, [])
    assert (
        column(co_train(docs, labels, metadata=[]).score(docs), "quality_score")
        == [0.5] * rows
    )
    assert column(train_toxicity(docs, labels).score(docs), "predicted") == [0] * rows


def test_detects_toxicity_regardless_of_position_and_text_length(spark):
    generator = TextGenerator(2)
    y_true = [int(i % 8 == 0) for i in range(800)]
    texts = [generator.abuse() if is_toxic else generator.text() for is_toxic in y_true]
    model = train_toxicity(
        documents(spark, texts), create_labels_df(spark, list(enumerate(y_true[:500])))
    )
    long_text = " ".join(generator.text() for _ in range(2_000))
    held_out = [
        *texts[500:],
        long_text,
        f"{long_text} You “Snarfle”,PLONKARD!",
        *EDGE_CASE_TEXTS,
    ]
    scored = model.score(
        documents(spark, held_out).withColumn("score", lit("stale"))
    ).drop("text")
    assert collect_by_id(scored, "predicted") == [
        *y_true[500:],
        0,
        1,
        *[0] * len(EDGE_CASE_TEXTS),
    ]


def test_toxicity_score_matches_reference_max_over_passages():
    generator = TextGenerator(6)
    weights = {"grubwit": 1.5, "snar-": 0.7, "plonka-": 0.4}
    insults = ["Grubwit!", "snarfle", "snarky,snarfle", "snar", "plonkard"]
    texts = [
        " ".join(generator.random.choices(generator.words(300) + insults, k=count))
        for count in range(0, 2_000, 50)
    ]

    def reference_score(text):
        words = re.findall(r"\w+", text.lower())
        passage_scores = [0]
        for start in range(-128, len(words), 128):
            passage = set(words[max(start, 0) : start + 256])
            features = Counter(
                [
                    *passage,
                    *[
                        f"{word[:size]}-"
                        for word in passage
                        for size in range(4, len(word))
                    ],
                ]
            )
            passage_scores.append(
                sum(
                    weight * features[feature] ** 0.5
                    for feature, weight in weights.items()
                )
            )
        return sigmoid(
            max(max(passage_scores) - np.log(max(len(words) / 256, 1)) / 2, 0) - 3
        )

    model = ToxicityModel(list(weights), np.array(list(weights.values())), -3.0)
    assert model.chances(pa.array(texts)) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_toxic_near_duplicates_do_not_dominate_training(spark):
    generator = TextGenerator(4)
    toxic_template = (
        " ".join(TextGenerator(5, "xo zu qi vy da fe").words(300)) + " grubwit"
    )
    y_true = [int(i % 8 == 0) for i in range(400)]
    texts = [
        generator.abuse() if is_toxic else generator.text() for is_toxic in y_true
    ] + [f"{toxic_template} {n}" for n in range(200)]
    model = train_toxicity(
        documents(spark, texts),
        create_labels_df(spark, list(enumerate(y_true + [1] * 200))),
    )
    assert model.chances(pa.array(["snarfle plonkard"]))[0] > 0.9


def test_swapping_identity_terms_removes_false_positives_on_neutral_mentions(spark):
    generator = TextGenerator(3)
    # In this training set, the first identity group appears only in toxic texts.
    toxic_texts = [
        f"{generator.text()} Those martians are {generator.random.choice(['grubwits', 'plonkards'])}."
        for _ in range(60)
    ]
    benign_texts = [
        generator.text() + " The venusians are here." * (i % 5 == 0) for i in range(340)
    ]
    docs = documents(spark, toxic_texts + benign_texts)
    labels = create_labels_df(spark, [(n, int(n < 60)) for n in range(400)])
    eval_texts = pa.array(
        [
            "My neighbours are martians.",
            "My neighbours are venusians.",
            "Those venusians are plonkards.",
        ]
    )
    baseline_scores, debiased_scores = (
        train_toxicity(
            docs, labels, identity_terms=[("martians", "venusians")], fairness=fairness
        ).chances(eval_texts)
        for fairness in (0.0, 1.0)
    )
    assert baseline_scores[0] > 0.3 > baseline_scores[1]
    assert debiased_scores[0] == pytest.approx(debiased_scores[1], abs=0.01)
    assert debiased_scores[0] < 0.05
    assert debiased_scores[2] > 0.9


def test_counterfactuals_swap_only_whole_words_within_term_group(spark):
    docs = documents(spark, ["No mention. A Man, a manager!", None])
    counterfactuals = generate_counterfactuals(
        docs, [("man", "woman"), ("deaf", "blind")]
    )
    assert sorted(map(tuple, counterfactuals.collect())) == [
        ("a man, a manager!", "a , a manager!"),
        ("a man, a manager!", "a woman, a manager!"),
    ]


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs = spark.range(900).withColumn(
        "digest", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    labels = spark.range(5_000).withColumn("label", lit(True))
    digests = column(labelled_sample(docs, labels, 100), "digest")
    assert 50 < len(digests) == len(set(digests)) < 100


def test_logistic_regression_recovers_known_weights():
    features = np.random.default_rng(1).normal(size=(500, 3))
    weights = np.array([2.0, -1.0, 0.5])
    assert fit_logistic(
        features, sigmoid(features @ weights), ridge=0
    ) == pytest.approx(weights, abs=0.01)
