"""Compare each co-training step with a pure Python reference, using synthetic clean and low-quality texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash

from tests.llm.samples import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, documents
from tideweir.llm import quality
from tideweir.llm.batches import sanitize_text
from tideweir.llm.quality_views import _WORD_PATTERNS, describe_content, describe_page

PRIOR = 0.4
WORD_PATTERNS = [
    regex.compile(pattern.replace("[:punct:]", r"!-/:-@\[-`{-~"))
    for pattern in _WORD_PATTERNS.values()
]


def reference_features(text):
    words = [word.decode() for word in text.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    word_counts = Counter(words)
    buckets = Counter(xxhash.xxh3_64_intdigest(word.encode()) % 64 for word in words)
    counts = [
        *(
            sum(1 for word in words if pattern.search(word))
            for pattern in WORD_PATTERNS
        ),
        len(words) - len(word_counts),
        max(word_counts.values(), default=1) - 1,
        sum(map(str.__eq__, words, words[1:])),
        len(trigrams) - len(set(trigrams)),
        *(buckets[bucket] for bucket in range(64)),
    ]
    return [255 * math.sqrt(count / max(len(words), 1)) for count in counts]


def reference_log_odds(view, row):
    if view.name == "page":
        return view.offset + sum(view.weights[feature] for feature in row["page"])
    values = [byte / 255 for byte in row["content"]]
    ramps = [
        min(max(8 * value - step, 0), 1) for value in values[:-64] for step in range(8)
    ]
    features = [*ramps, *values[-64:], 1]
    return view.offset + sum(
        weight * feature for weight, feature in zip(view.weights, features, strict=True)
    )


@pytest.fixture(scope="module")
def described(spark):
    """Return documents with content and page features, their rows, and the views fitted on the first half."""
    generator = TextGenerator(7)
    labels = [i % 3 > 0 for i in range(400)]
    texts = [
        generator.text() if is_high_quality else generator.junk()
        for is_high_quality in labels
    ]
    columns = {
        "id": range(400),
        "digest": [i * 7 - 900 for i in range(400)],
        "label": labels,
    }
    docs = documents(
        spark,
        texts,
        content=describe_content(pa.array(texts)).cast(pa.binary()),
        **columns
    )
    docs = docs.withColumn("page", describe_page(docs, [], sanitize_text("text")))
    table = docs.toArrow().sort_by("id")
    views = {
        name: quality._fit_view(name, table[:200], table[:0], PRIOR)
        for name in ("content", "page")
    }
    return docs, table.to_pylist(), views


def test_content_features_match_reference():
    generator = TextGenerator(8)
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        *(generator.text() for _ in range(30)),
        *(generator.junk() for _ in range(30)),
    ]
    for text, features in zip(
        texts, describe_content(pa.array(texts)).to_pylist(), strict=True
    ):
        assert list(features) == pytest.approx(reference_features(text), abs=0.501)


def test_scores_combine_log_odds_from_both_views(described):
    docs, rows, views = described
    scored = quality.QualityModel(views["content"], views["page"], PRIOR, ()).score(
        docs.select("doc_id", "text")
    )
    log_odds = [
        sum(reference_log_odds(view, row) for view in views.values()) - PRIOR
        for row in rows
    ]
    assert collect_by_id(scored, "quality_score") == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in log_odds], abs=1e-8
    )


def test_each_view_pseudo_labels_most_confident_unused_document_per_bucket(described):
    docs, rows, views = described
    most_confident = {}
    for name, view in views.items():
        predictions = [
            (round(reference_log_odds(view, row), 6), row["digest"])
            for row in rows[200:]
        ]
        for logit, digest in sorted(
            predictions, key=lambda prediction: (abs(prediction[0]), prediction[1])
        ):
            if abs(logit) >= math.log(9):
                most_confident[name, logit > 0, digest % (6 if logit > 0 else 4)] = (
                    digest
                )
    pseudo_labels = quality._select_pseudo_labels(
        docs, views, np.array([row["digest"] for row in rows[:200]]), 0.9, 10, 0.6
    ).to_pylist()
    assert len(most_confident) > 10
    assert sorted(
        (record["view"], record["label"], record["digest"]) for record in pseudo_labels
    ) == sorted(
        (name, label, digest) for (name, label, _), digest in most_confident.items()
    )
