"""Test the Jaccard join and connected components against brute-force references. All texts are synthetic."""

import hashlib
import random
import re
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, documents
from tests.support.tables import assert_same_rows, column, get_physical_plan, rows_of
from tests.test_lost_executors import simulate_executor_loss
from tideweir.llm import incidence
from tideweir.llm.components import connected_components
from tideweir.llm.jaccard import JaccardJoin
from tideweir.llm.overlaps import overlap_counts
from tideweir.llm.staging import staging


def shingles(text, n):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))
    } - {()}


def reference_similar_pairs(shingle_sets, threshold):
    return {
        (left_id, right_id): (len(left & right), len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right)
    }


def reference_components(node_count, edges):
    components = [{node} for node in range(node_count)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


def apply_random_edits(generator, words, edit_count):
    words = list(words)
    for _ in range(edit_count):
        position = generator.random.randrange(len(words) + 1)
        words[position : position + generator.random.randint(0, 1)] = generator.words(
            generator.random.randint(0, 2)
        )
    return words


def generate_near_duplicates():
    """Generate near-duplicate chains and clusters around the threshold, plus texts that only share a passage."""
    generator, texts = TextGenerator(2), []
    for length in (3, 6, 9, 14, 30, 60, 120, 700):
        variants = [generator.words(length)]
        for _ in range(14):
            variants.append(
                apply_random_edits(
                    generator,
                    generator.random.choice(variants),
                    generator.random.randint(0, 1 + length // 40),
                )
            )
        texts += variants
    base = generator.words(70)
    passage = generator.words(40)
    texts += [
        apply_random_edits(generator, base, generator.random.randint(0, 3))
        for _ in range(110)
    ]
    texts += [
        passage + generator.words(generator.random.randint(0, 12)) for _ in range(50)
    ]
    generator.random.shuffle(texts)
    return (
        [" ".join(words) for words in texts]
        + ["Same\tTEXT ", "É a", "é a", None, ""]
        + EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_bytes=200_000, tile_rows=16),
        JaccardJoin(n=2, threshold=0.55, tile_rows=40),
    ],
    ids=["defaults", "small tiles", "pairs of words"],
)
def test_components_match_reference(spark, join):
    texts = generate_near_duplicates()
    shingle_sets = [shingles(text, join.n) for text in texts]
    docs_with_conflicting_columns = documents(spark, texts).withColumns(
        {name: lit("x") for name in ("id", "size", "component_id")}
    )
    rows = rows_of(join.components(docs_with_conflicting_columns))
    assert collect_by_id(rows, "n_shingles") == [
        len(shingle_set) for shingle_set in shingle_sets
    ]
    assert collect_by_id(rows, "component_id") == reference_components(
        len(texts), reference_similar_pairs(shingle_sets, join.threshold)
    )


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark):
    texts = [text or "" for text in generate_near_duplicates()]
    members, pairs = JaccardJoin(tile_rows=16).links(documents(spark, texts))
    canonical_ids = [texts.index(text) for text in texts]
    assert collect_by_id(members, "original", "id") == canonical_ids
    reference_pairs = reference_similar_pairs(
        [shingles(text, 5) for text in texts], 0.8
    )
    expected = [
        (*ids, *counts)
        for ids, counts in reference_pairs.items()
        if set(ids) <= set(canonical_ids)
    ]
    assert sorted(tuple(row.values()) for row in rows_of(pairs)) == sorted(expected)


def compute_components_and_tile_rows(spark, texts):
    """Return each text's component id and the total number of rows assigned to tiles."""
    original_multiply = JaccardJoin._multiply
    tile_row_counts = []

    def count_and_multiply(join, matrix, tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_multiply(join, matrix, tiles, *args)

    with mock.patch.object(JaccardJoin, "_multiply", count_and_multiply):
        return collect_by_id(
            JaccardJoin(tile_rows=50).components(documents(spark, texts)),
            "component_id",
        ), sum(tile_row_counts)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    base = TextGenerator(3).words(200)
    assert compute_components_and_tile_rows(
        spark, [" ".join([*base, f"no{n}"]) for n in range(1_500)]
    ) == ([0] * 1_500, 2 * 1_500)


def test_near_duplicate_pairs_with_shared_boilerplate_use_three_tiles_per_row(spark):
    boilerplate = TextGenerator(3).words(170)
    texts = [
        " ".join(
            [*boilerplate, *[f"own{n // 2}-{word}" for word in range(30)], f"no{n}"]
        )
        for n in range(1_000)
    ]
    assert compute_components_and_tile_rows(spark, texts) == (
        [n - n % 2 for n in range(1_000)],
        3 * 1_000,
    )


def test_drop_duplicates_keeps_one_row_per_group_with_inclusive_threshold(spark):
    eight_words, nine_words, ten_words = (
        " ".join("abcdefghij"[:count]) for count in (8, 9, 10)
    )
    texts = [
        nine_words,
        eight_words,
        f"x y {ten_words}",
        "alone",
        "alone",
        None,
        None,
        "alone",
    ]
    docs = documents(spark, texts, [5, 2, 3, 4, 4, 6, 7, None]).withColumn(
        "count", lit(1)
    )
    deduplicated_docs = JaccardJoin().drop_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert sorted(column(deduplicated_docs, "doc_id"), key=str) == [2, 3, 4, 6, 7, None]


@pytest.mark.parametrize("step", [1, -1])
def test_drop_duplicates_keeps_compared_row_for_duplicate_ids(spark, step):
    compared_text, other_text = sorted(
        ["one text", "another text"],
        key=lambda text: hashlib.sha256(text.encode()).digest(),
    )
    rows = [
        (1, other_text, {"n": 0}),
        (1, compared_text, {"n": 1}),
        (1, compared_text, {"n": 2}),
        (2, other_text, None),
    ]
    docs = spark.createDataFrame(
        rows[::step], "doc_id long, text string, `row` map<string, int>"
    ).coalesce(1)
    assert sorted(map(tuple, JaccardJoin().drop_duplicates(docs).collect())) == [
        rows[1],
        rows[3],
    ]


def test_tolerates_executor_loss_after_each_write(spark):
    texts = generate_near_duplicates()[:150]
    original_write = DataFrameWriter.parquet

    def write_then_lose_executors(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        simulate_executor_loss(spark)

    with mock.patch.object(DataFrameWriter, "parquet", write_then_lose_executors):
        result = JaccardJoin().components(documents(spark, texts))
    simulate_executor_loss(spark)
    assert collect_by_id(result, "component_id") == reference_components(
        150, reference_similar_pairs([shingles(text, 5) for text in texts], 0.8)
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(documents(spark, ["x"]).limit(0)).collect() == []


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *[(399, node) for node in range(200, 399)],
        (160, 161),
        (161, 160),
    ]
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "low long, high long"
    )
    with staging(spark, "components") as stage:
        component_by_node = dict(connected_components(edges_df, stage).collect())
    assert [
        component_by_node.get(node, node) for node in range(400)
    ] == reference_components(400, edges)


def test_overlap_counts_combines_sparse_and_dense_panels():
    rng = np.random.default_rng(5)
    rows = [
        {*rng.integers(40, size=20).tolist(), *rng.integers(20_000, size=150).tolist()}
        for _ in range(120)
    ]
    id_lists = pa.chunked_array([[sorted(row) for row in rows]])
    assert overlap_counts(id_lists[:50], id_lists[50:]).tolist() == [
        [len(a & b) for b in rows[50:]] for a in rows[:50]
    ]


def test_pooled_matrix_matches_unpooled_and_partitions_scale_with_blocks(
    spark, monkeypatch
):
    docs = documents(
        spark, [text or "" for text in generate_near_duplicates()[:-1]]
    ).toDF("id", "text")
    with staging(spark, "matrix") as stage:
        unpooled = incidence.incidence_matrix(
            docs, 5, Fraction(4, 5), 3_000, 16, stage
        )[1]
        monkeypatch.setattr(incidence, "MAX_UNPOOLED_BLOCKS", 0)
        pooled = incidence.incidence_matrix(docs, 5, Fraction(4, 5), 3_000, 16, stage)[
            1
        ]
        partitionings = re.findall(
            r"hashpartitioning\((pool|row_block|column_block)#\w+, (\d+)\)",
            get_physical_plan(pooled),
        )
        assert_same_rows(pooled, unpooled)
    assert {key for key, _ in partitionings} == {"pool", "row_block", "column_block"}
    assert all(
        int(count) > int(spark.conf.get("spark.sql.shuffle.partitions"))
        for _, count in partitionings
    )
