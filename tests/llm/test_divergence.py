"""Test the source audit against a reference that sums over every term. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support.tables import assert_same_rows, rows_of
from tideweir.llm import term_counts
from tideweir.llm.count_levels import level_bitsets
from tideweir.llm.divergence import SourceAudit

AUDIT = SourceAudit(min_documents=2, top_terms=4)
ASYMMETRIC_AUDIT = replace(
    AUDIT,
    block_terms=70,
    panel_sources=3,
    smoothing=1,
    measure=lambda p, q: np.maximum(p - 2 * q, 0),
)
COLUMNS = ("lang", "source", "part", "item", "value", "rank")


def reference_audit(audit, docs):
    doc_freqs = defaultdict(Counter)
    counts = defaultdict(lambda: defaultdict(Counter))
    for doc in docs:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
            (doc["text"] or "").encode().lower().decode(),
        )
        doc_freqs[doc["lang"] or ""].update(set(terms))
        counts[doc["lang"] or ""][doc["source"] or ""].update(terms)

    def compute_frequencies(counter, vocabulary):
        total = sum(counter[term] + audit.smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (counter[term] + audit.smoothing) // total
            for term in vocabulary
        }

    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, count in doc_freqs[lang].items()
            if count >= audit.min_documents
        ]
        lang_freqs = compute_frequencies(sum(sources.values(), Counter()), vocabulary)
        source_freqs = {
            source: compute_frequencies(counter, vocabulary)
            for source, counter in sources.items()
        }
        for source, p in source_freqs.items():
            divergences = {
                other: sum(audit.measure(p[term], q[term]) for term in vocabulary)
                for other, q in source_freqs.items()
            }
            del divergences[source]
            source_terms = [term for term in vocabulary if sources[source][term]]
            terms = {
                term: p[term] - lang_freqs[term]
                for term in source_terms
                if p[term] > lang_freqs[term]
            }
            for part, values, limit in (
                ("pair", divergences, None),
                ("term", terms, audit.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )
                for rank, (item, value) in enumerate(ranked[:limit], 1):
                    yield dict(
                        zip(
                            COLUMNS,
                            (lang, source, part, item, int(value), rank),
                            strict=True,
                        )
                    )


@pytest.fixture(scope="module")
def crawl(spark):
    """Documents covering source skew, tied sources, a source with no terms, an empty vocabulary and null keys."""
    rng = random.Random(1)
    generators = [TextGenerator(seed) for seed in range(3)]
    sources = [
        rng.choice(["hot"] * 6 + ["a", "b", "B", "é", "𠮷", "～", "", None])
        for _ in range(400)
    ]
    rows = [
        (generators[len(source or "") % 3].text(), rng.choice(["ba", "ne"]), source)
        for source in sources
    ]
    rows += [
        (rows[0][0], "ba", "twin 1"),
        (rows[0][0], "ba", "twin 2"),
        ("1, 2", "ba", "mute"),
    ]
    rows += [
        ("only once", "rare", "a"),
        (None, "rare", "b"),
        ("all alone", "solo", "a"),
    ]
    rows += [
        (text, rng.choice(["", None]), rng.choice("xyz"))
        for text in EDGE_CASE_TEXTS * 2
    ]
    texts, langs, source_names = map(list, zip(*rows, strict=True))
    return documents(spark, texts, lang=langs, source=source_names).withColumns(
        dict.fromkeys(["term", "count"], lit(1))
    )


@pytest.mark.parametrize(
    "audit",
    [AUDIT, ASYMMETRIC_AUDIT],
    ids=["one tile", "many tiles and a lopsided measure"],
)
def test_report_matches_reference(crawl, audit, monkeypatch):
    monkeypatch.setattr(term_counts, "_TALLIES_AT_ONCE", 10)
    report = audit.report(crawl)
    assert report.dtypes == list(
        zip(COLUMNS, ["string"] * 4 + ["bigint", "int"], strict=True)
    )
    assert_same_rows(report, reference_audit(audit, rows_of(crawl)))


def test_empty_input_returns_empty_report(crawl):
    assert AUDIT.report(crawl.limit(0)).collect() == []


def test_level_bitsets_group_term_ids_by_count(spark):
    rows = [("ba", 0, "a", f"term{i:03}", 1 + i % 2) for i in range(66)] + [
        ("ba", 0, "b", "term063", 9)
    ]
    counts = spark.createDataFrame(
        rows, "lang string, block long, source string, term string, count long"
    )
    levels = {
        (row.source, row["count"]): row.bitset
        for row in level_bitsets(counts).collect()
    }
    even_bits = int("01" * 32, 2)
    assert levels == {
        ("a", 1): {0: even_bits, 1: 1},
        ("a", 2): {0: ~even_bits, 1: 2},
        ("b", 9): {0: -(2**63)},
    }


def test_frequencies_stay_exact_beyond_64_bits(spark):
    count = 7 * 10**12 + 1
    total = 9 * 10**13 + 7
    vocab_size = 10**8
    counts = spark.createDataFrame(
        [(count, total, vocab_size)], "count long, total long, terms long"
    )
    assert counts.select(AUDIT.frequency()).first()[0] == 1 + 10**9 * (count + 5) // (
        total + 5 * vocab_size
    )
