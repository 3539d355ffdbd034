"""Test the sensitivity of Order MinHash fingerprints to edits, ordering and repetition, using synthetic texts."""

import tracemalloc
from collections import Counter
from statistics import mean
from string import ascii_lowercase, digits

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, documents
from tideweir.llm import order_minhash
from tideweir.llm.order_minhash import OrderMinHash
from tideweir.session import overridden


def compute_similarities(spark, sketch, pairs):
    left_texts, right_texts = zip(*pairs)
    fingerprinted = sketch.apply(
        sketch.apply(documents(spark, left_texts, other=list(right_texts))),
        "other",
        "other_fingerprint",
    )
    similarity = sketch.likeness("fingerprint", "other_fingerprint")
    return collect_by_id(
        fingerprinted.select("doc_id", similarity.alias("likeness")), "likeness"
    )


def test_fingerprints_match_only_for_equal_texts_regardless_of_batch_size(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn("fingerprint", lit("stale"))
    fingerprints = collect_by_id(OrderMinHash().apply(docs), "fingerprint")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        texts.index(text) for text in texts
    ]
    assert {len(fingerprint) for fingerprint in fingerprints} == {256}
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert collect_by_id(OrderMinHash().apply(docs), "fingerprint") == fingerprints
    assert OrderMinHash().apply(docs.limit(0)).collect() == []


def test_similarity_decreases_with_edit_count(spark):
    generator = TextGenerator(1)
    words = generator.words(1_000)

    def apply_edits(count):
        positions = set(generator.random.sample(range(len(words)), count))
        return " ".join(
            "zzz" if position in positions else word
            for position, word in enumerate(words)
        )

    pairs = [(apply_edits(0), apply_edits(count)) for count in (0, 10, 50, 200, 1_000)]
    similarities = compute_similarities(spark, OrderMinHash(slots=512), pairs)
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_order_and_repetition_affect_similarity_for_same_kmer_set(spark):
    head, tail = (
        " ".join(TextGenerator(seed, syllables).words(800))
        for seed, syllables in ((1, "ba ne ti"), (2, "xo zu qi"))
    )
    pairs = [(head + tail, tail + head), (head, head * 4)]
    assert compute_similarities(
        spark, OrderMinHash(tuple_size=1, slots=512), pairs
    ) == pytest.approx([1, 0.25], abs=0.07)
    assert compute_similarities(
        spark, OrderMinHash(tuple_size=2, slots=512), pairs[:1]
    ) == pytest.approx([0.5], abs=0.07)


@pytest.mark.parametrize("length", [6, 60, 600])
def test_slot_collision_rate_matches_theoretical_probability(spark, length):
    rng, k = TextGenerator(3).random, 4
    parts = [
        ["".join(rng.choices(ascii_lowercase + digits, k=length)) for _ in range(3)]
        for _ in range(150)
    ]
    similarities = compute_similarities(
        spark,
        OrderMinHash(k=k),
        [(f"{prefix}A{left}", f"{prefix}B{right}") for prefix, left, right in parts],
    )
    intersection = length - k + 1
    union = intersection + 2 * (length + 1)
    assert mean(similarities) == pytest.approx(
        intersection / union * (intersection - 1) / (union - 1), rel=0.2
    )


def splitmix64(value):
    """Apply the output function of the SplitMix64 generator."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def reference_fingerprint(text, sketch):
    """Compute a fingerprint by brute force, sorting all k-mer occurrences for every slot.

    Occurrences that hash to the slot come first, followed by the rest in a slot-specific order.
    """
    data = (text or "").encode()
    kmer_counts = Counter()
    occurrences = []
    width = min(sketch.k, len(data))
    for position in range(len(data) - width + 1):
        kmer = width << 8
        for byte in data[position : position + width]:
            kmer = (kmer + byte) * 0x9E3779B97F4A7C15 % 2**64
        kmer = kmer >> 32 << 32
        occurrences.append((splitmix64(kmer | kmer_counts[kmer]) >> 32, position, kmer))
        kmer_counts[kmer] += 1
    fingerprint = b""
    for slot in range(sketch.slots):
        slot_range = range(
            (slot << 32) // sketch.slots, (slot + 1 << 32) // sketch.slots
        )
        ranked = sorted(
            (
                (0, rank) if rank in slot_range else (1, splitmix64(rank << 32 | slot)),
                *rest,
            )
            for rank, *rest in occurrences
        )
        value = slot
        for _, kmer in sorted(
            ranked[i % len(ranked)][1:] for i in range(sketch.tuple_size)
        ):
            value = splitmix64((value + kmer) % 2**64)
        fingerprint += (value % 2**32).to_bytes(4, "big")
    return fingerprint


@pytest.mark.parametrize(
    "sketch",
    [OrderMinHash(), OrderMinHash(k=3, tuple_size=4, slots=7)],
    ids=["default", "odd"],
)
def test_fingerprints_match_brute_force(spark, sketch):
    generator = TextGenerator(4)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generator.text() for _ in range(10)),
        *(generator.junk() for _ in range(10)),
    ]
    fingerprints = collect_by_id(sketch.apply(documents(spark, texts)), "fingerprint")
    assert fingerprints == [reference_fingerprint(text, sketch) for text in texts]


def chosen_kmers(data):
    sketch = OrderMinHash()
    return sketch._choose(sketch._kmers(np.frombuffer(data, np.uint8))).tolist()


@pytest.mark.parametrize("at_once", [1, 7, 1_000])
def test_occurrence_numbering_continues_across_chunks(monkeypatch, at_once):
    texts = [b"x" * 3_000, b"ab" * 1_500, (TextGenerator(5).text() * 9).encode()]
    expected = list(map(chosen_kmers, texts))
    monkeypatch.setattr(order_minhash, "_KMERS_AT_ONCE", at_once)
    assert list(map(chosen_kmers, texts)) == expected


def test_peak_memory_stays_below_fifteen_times_input_size():
    data = np.random.default_rng(6).bytes(8 << 20)
    tracemalloc.start()
    try:
        chosen_kmers(data)
        assert tracemalloc.get_traced_memory()[1] < 15 * len(data)
    finally:
        tracemalloc.stop()
