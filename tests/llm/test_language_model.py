"""Compare the Bloom filter language model with a dictionary-based reference, using synthetic texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support.tables import assert_same_rows, column, get_physical_plan, rows_of
from tideweir.llm import language_model
from tideweir.llm.language_model import LanguageModel, train_language_model
from tideweir.llm.log_frequency import LogFrequencyFilter, quantise, dequantise


def generate_markov_texts(seed, count):
    """Generate texts in which each of 500 words has only three possible successors."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [rng.randrange(500)]
        while rng.random() > 0.03:
            words.append((7 * words[-1] + rng.randrange(3)) % 500)
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


def tokens_of(text):
    return [None, *(text or "").encode().lower().split(), None]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for tokens in map(tokens_of, texts):
            self.counts.update(zip(tokens[1:]))
            for length in range(2, order + 1):
                self.counts.update(
                    zip(*[tokens[shift:] for shift in range(length)], strict=False)
                )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def stored(self, ngram):
        lower_bound = 1 << self.counts[ngram].bit_length() >> 1
        return math.sqrt(lower_bound * (2 * lower_bound - 1)) if lower_bound else 0

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.stored(ngram) + 0.5) / self.total
        context_count = self.stored(ngram[:-1])
        backoff_weight = 8 * max(context_count, 1) ** 0.75
        return (self.stored(ngram) + backoff_weight * self.chance(ngram[1:])) / (
            context_count + backoff_weight
        )

    def scores(self, text):
        tokens = tokens_of(text)
        ngrams = Counter(
            tuple(tokens[max(0, end - self.order) : end])
            for end in range(2, len(tokens) + 1)
        )
        exact_counts = [
            (self.counts[ngram[-1:]], freq) for ngram, freq in ngrams.items()
        ]
        return {
            "n_tokens": len(tokens) - 1,
            "n_known": sum(freq for count, freq in exact_counts if count),
            "base_score": sum(
                freq * math.log10((count + 0.5) / self.total)
                for count, freq in exact_counts
            ),
            "score": sum(
                freq * math.log10(self.chance(ngram)) for ngram, freq in ngrams.items()
            ),
        }


@pytest.mark.parametrize("order", [1, 2, 4])
def test_large_filter_scores_match_quantised_reference(spark, order):
    train_texts = [*EDGE_CASE_TEXTS, *generate_markov_texts(1, 300)]
    unseen_texts = [*generate_markov_texts(2, 50), "never seen", "SAME text"]
    model = train_language_model(
        documents(spark, train_texts), order=order, bits_per_entry=4_096
    )
    reference = ReferenceLanguageModel(train_texts, order)
    scored = model.score(
        documents(spark, train_texts + unseen_texts).withColumn("score", lit("stale"))
    )
    assert "Exchange" not in get_physical_plan(scored)
    assert model.facts.shards > 1
    assert model.facts.train_tokens == reference.tokens
    expected = [
        {"doc_id": doc_id, **reference.scores(text)}
        for doc_id, text in enumerate(train_texts + unseen_texts)
    ]
    assert_same_rows(scored.drop("text", "perplexity"), expected, tolerance=1e-7)


def test_shuffle_scoring_matches_broadcast_scoring(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "_LEAST_SHARD_TEXT", 2_000)
    monkeypatch.setattr(language_model, "_BLOCK_TEXT", 5_000)
    monkeypatch.setattr(language_model, "_EVENTS_AT_ONCE", 10)
    train_language_model(
        documents(spark, generate_markov_texts(1, 100)), f"{tmp_path}/model", order=3
    )
    model = LanguageModel(spark, f"{tmp_path}/model")
    texts = [*generate_markov_texts(2, 200), *EDGE_CASE_TEXTS[:-1], *["W1 W7"] * 100]
    ids = [None, *range(len(texts) - 2), 0]
    docs = documents(spark, texts, ids).withColumns({"digest": lit(1), "score": lit(2)})
    shuffle_scores = model.score(docs, max_broadcast_bytes=model.facts.model_bytes - 1)
    assert "CoGroups" in get_physical_plan(shuffle_scores)
    assert_same_rows(shuffle_scores, model.score(docs), tolerance=0)
    assert model.score(docs.limit(0), max_broadcast_bytes=0).collect() == []


def test_model_beats_unigram_baseline_on_held_out_but_not_shuffled_texts(spark):
    model = train_language_model(documents(spark, generate_markov_texts(1, 1_000)))
    held_out = generate_markov_texts(2, 100)
    shuffled = [
        " ".join(random.Random(3).sample(text.split(), len(text.split())))
        for text in held_out
    ]
    held_out_rows, shuffled_rows = (
        rows_of(model.score(documents(spark, texts))) for texts in (held_out, shuffled)
    )
    assert sum(column(shuffled_rows, "base_score")) == pytest.approx(
        sum(column(held_out_rows, "base_score"))
    )
    assert (
        0.5 * sum(column(held_out_rows, "base_score"))
        < sum(column(held_out_rows, "score"))
        < 0
    )
    assert sum(column(shuffled_rows, "score")) < sum(
        column(shuffled_rows, "base_score")
    )


@pytest.mark.parametrize("limit", [0, -1], ids=["broadcast", "exchange"])
def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, limit):
    docs = documents(spark, [None, "two words"])
    scored = rows_of(
        train_language_model(docs.limit(0)).score(docs, max_broadcast_bytes=limit)
    )
    assert [
        collect_by_id(scored, name) for name in ("n_tokens", "n_known", "score")
    ] == [[1, 3], [0, 0], [0, 0]]


@pytest.mark.parametrize(("bits", "errors"), [(10, 1 / 45), (16, 1 / 200)])
@pytest.mark.parametrize("base", [1.3, 2])
def test_filter_never_underestimates_and_rarely_overestimates_levels(
    base, bits, errors
):
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 100_000), np.uint64)
    counts = np.minimum(rng.zipf(1.7, len(keys)), 10**12)
    bloom_filter = LogFrequencyFilter.of(keys, counts, base, bits)
    levels = quantise(counts, base)
    assert (bloom_filter.levels(keys) >= levels).all()
    assert 0 < (bloom_filter.levels(keys) > levels).mean() < errors
    assert 0 < (bloom_filter.levels(absent_keys) > 0).mean() < errors
    assert np.abs(np.log(dequantise(levels, base) / counts)).max() < math.log(base)
