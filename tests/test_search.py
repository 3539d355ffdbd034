"""Test exact and approximate vector search against a brute-force reference."""

import json
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.queries.test_search import compute_neighbour_recall
from tests.support import by_hand
from tests.support.tables import (
    assert_same_rows,
    column,
    create_df,
    get_physical_plan,
    rows_of,
)
from tideweir.functions.columns import to_schema
from tideweir.jobs.vectors import (
    VECTOR_TOPIC,
    answer_queries,
    build_cell_index,
    search_cell_index,
)
from tideweir.operators import neighbours, search
from tideweir.operators.neighbours import (
    approximate_neighbours,
    recall_by_probes,
    with_nearest_cells,
)
from tideweir.operators.search import top_k_per_task, search_cells, similarity_search
from tideweir.session import overridden


def create_vectors_df(spark, matrix):
    return create_df(
        spark,
        [
            {"id": vector_id, "vector": vector}
            for vector_id, vector in enumerate(matrix.tolist())
        ],
    )


@pytest.mark.parametrize("method", ["broadcast", "too many queries", "small tiles"])
def test_all_methods_return_same_hits_and_break_ties_by_id(spark, method):
    rng = np.random.default_rng(2)
    vectors, queries = (
        rng.choice([-1.0, 1.0, 2.0], size=(count, 4)) for count in (300, 40)
    )
    vectors_df = create_vectors_df(spark, vectors).repartition(3)
    queries_df = create_vectors_df(spark, queries)
    if method == "small tiles":
        hits_df = search_cells(
            vectors_df.withColumn("cell", lit(0)),
            queries_df.withColumn("cell", lit(0)),
            tile_rows=25,
        )
    else:
        hits_df = similarity_search(
            vectors_df,
            queries_df,
            4,
            max_broadcast_entries=1_000 if method == "broadcast" else 100,
        )
    expected = [
        {"query_id": query_id, "rank": rank, "hit_id": hit_id, "score": score}
        for query_id, query in enumerate(queries)
        for rank, hit_id, score in by_hand.top_k_matches(
            query, dict(enumerate(vectors))
        )
    ]
    assert ("CoGroup" in get_physical_plan(hits_df)) == (method != "broadcast")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert_same_rows(hits_df, expected)


def reference_hits(vectors, queries, k=10):
    return [
        {"query_id": query_id, "rank": rank, "hit_id": hit_id, "score": score}
        for query_id, query in enumerate(queries)
        for rank, hit_id, score in by_hand.top_k_matches(
            query, dict(enumerate(vectors)), k
        )
    ]


def test_queries_are_not_broadcast_when_hits_exceed_task_limit(spark):
    queries = np.random.default_rng(7).normal(size=(30_000, 3))
    hits_df = similarity_search(
        create_vectors_df(spark, queries[:12]), create_vectors_df(spark, queries), 3
    )
    assert "CoGroup" in get_physical_plan(hits_df)
    assert hits_df.count() == 300_000


@pytest.mark.parametrize("dimension", [4, 12], ids=["many ties", "few ties"])
def test_search_over_large_vector_block_matches_reference(spark, dimension):
    vectors = np.random.default_rng(8).choice([-1.0, 1.0, 2.0], size=(3_001, dimension))
    hits_df = similarity_search(
        create_vectors_df(spark, vectors).coalesce(1),
        create_vectors_df(spark, vectors[-8:]),
        dimension,
    )
    assert_same_rows(hits_df, reference_hits(vectors, vectors[-8:]))


def test_task_count_scales_with_tile_count(spark, monkeypatch):
    monkeypatch.setattr(search, "_VECTORS_PER_TASK", 100)
    monkeypatch.setattr(search, "_HITS_PER_TASK", 1_000)
    vectors = np.random.default_rng(9).normal(size=(300, 4))
    vectors_df, queries_df = (
        create_vectors_df(spark, matrix).withColumn("cell", lit(0))
        for matrix in (vectors, vectors[:50])
    )
    hits_df = search_cells(vectors_df, queries_df, tile_rows=25)
    # The 24 tiles contain 1,200 vectors and produce 6,000 hits.
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(hits_df)
    ) == ["6", "12", "12"]
    assert_same_rows(hits_df, reference_hits(vectors, vectors[:50]))


def test_recall_curve_is_unchanged_by_tiling(spark, monkeypatch):
    rng = np.random.default_rng(10)
    centroids = np.eye(4)
    vectors_df, queries_df = (
        create_vectors_df(spark, rng.choice([-1.0, 1.0, 2.0], size=(count, 4)))
        for count in (300, 40)
    )
    assigned_df = with_nearest_cells(vectors_df, centroids)
    expected = rows_of(recall_by_probes(assigned_df, queries_df, centroids))
    assert max(column(expected, "hits")) == 400
    monkeypatch.setattr(search, "MAX_HELD_HITS", 50)
    assert_same_rows(recall_by_probes(assigned_df, queries_df, centroids), expected)


def test_search_handles_fewer_than_k_vectors_and_empty_queries(spark):
    vectors_df = create_vectors_df(spark, np.eye(3))
    assert similarity_search(vectors_df, vectors_df, 3).count() == 9
    assert similarity_search(vectors_df, vectors_df.limit(0), 3).count() == 0


def test_task_returns_at_most_k_hits_per_query(spark):
    vectors_df = create_vectors_df(
        spark, np.random.default_rng(3).normal(size=(400, 4))
    ).coalesce(1)
    schema = to_schema("query_id long, hit_id long, score double, closeness long")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        hits_df = top_k_per_task(vectors_df, vectors_df.limit(5).toArrow(), schema, k=3)
        assert column(hits_df.groupBy("query_id").count(), "count") == [3] * 5


@pytest.mark.parametrize("size", [0, 1, 3])
def test_approximate_neighbours_handles_tiny_collections(spark, size):
    assert approximate_neighbours(
        create_vectors_df(spark, np.eye(3)).limit(size), 3
    ).count() == size * (size - 1)


@pytest.mark.parametrize(
    ("spread", "probes"), [(0.2, 4), (50, 20)], ids=["clustered", "without structure"]
)
def test_approximate_neighbours_meets_recall_target_with_one_third_duplicates(
    spark, spread, probes
):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(30, 16))[
        rng.integers(30, size=3_000)
    ] + spread * rng.normal(size=(3_000, 16))
    matrix[::3] = matrix[0]
    unit_vectors = dict(
        enumerate(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    )
    assert (
        compute_neighbour_recall(
            approximate_neighbours(create_vectors_df(spark, matrix), 16, probes=probes),
            unit_vectors,
        )
        >= 0.88
    )


@pytest.mark.parametrize(
    "dimension", [3, 32], ids=["most cells ruled out", "no cell ruled out"]
)
def test_approximate_neighbours_has_full_recall_by_default(spark, dimension):
    matrix = np.random.default_rng(5).normal(size=(2_000, dimension))
    unit_vectors = dict(
        enumerate(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    )
    assert (
        compute_neighbour_recall(
            approximate_neighbours(create_vectors_df(spark, matrix), dimension),
            unit_vectors,
        )
        == 1
    )


def test_index_search_matches_exact_search(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors, queries = (
        rng.choice([-1.0, 1.0], size=(count, 32)) for count in (900, 20)
    )
    vectors_df = create_vectors_df(spark, vectors).withColumn(
        "id", col("id").cast("string")
    )
    # Synthetic test messages.
    payloads = [
        json.dumps({"doc_uuid": str(doc_id), "embeddings": row})
        for doc_id, row in enumerate(vectors.tolist())
    ]
    messages = [
        (VECTOR_TOPIC, 0, offset, payload.encode())
        for offset, payload in enumerate(payloads)
    ]
    schema = "topic string, partition_no int, msg_offset long, msg_value binary"
    spark.createDataFrame(messages, schema).write.parquet(f"{tmp_path}/topic")
    build_cell_index(spark, f"{tmp_path}/topic", f"{tmp_path}/index", cells=None)
    queries_df = create_vectors_df(spark, queries)
    # The nearest cells contain enough candidates for k=10, but not for k=200.
    for k in (10, 200):
        expected = rows_of(similarity_search(vectors_df, queries_df, 32, k))
        assert_same_rows(
            search_cell_index(queries_df, f"{tmp_path}/index", k=k), expected
        )


@pytest.fixture
def candidates(monkeypatch):
    """Record how many candidate hits the tiles pass to the ranking step in each search."""
    counts, original_ranked = [], search._ranked

    def count_and_rank(hits_df, k):
        counts.append(hits_df.count())
        return original_ranked(hits_df, k)

    monkeypatch.setattr(search, "_ranked", count_and_rank)
    return counts


def test_approximate_neighbours_prunes_candidates_even_when_all_cells_are_scanned(
    spark, candidates
):
    matrix = np.random.default_rng(11).normal(size=(900, 32))
    unit_vectors = dict(
        enumerate(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    )
    assert (
        compute_neighbour_recall(
            approximate_neighbours(create_vectors_df(spark, matrix), 32), unit_vectors
        )
        == 1
    )
    # Keeping the top hits from each of the 30 cells would yield over 300 candidates per vector.
    assert max(candidates) < 100 * len(matrix)


def create_index(spark, base_dir, vectors):
    # Synthetic test messages.
    payloads = [
        json.dumps({"doc_uuid": f"{doc_id:04}", "embeddings": row})
        for doc_id, row in enumerate(vectors.tolist())
    ]
    messages = [
        (VECTOR_TOPIC, 0, offset, payload.encode())
        for offset, payload in enumerate(payloads)
    ]
    schema = "topic string, partition_no int, msg_offset long, msg_value binary"
    spark.createDataFrame(messages, schema).write.parquet(f"{base_dir}/topic")
    build_cell_index(spark, f"{base_dir}/topic", f"{base_dir}/index", cells=None)
    return f"{base_dir}/index"


def test_streaming_search_prunes_candidates_and_returns_exact_hits(
    spark, tmp_path, candidates
):
    rng = np.random.default_rng(12)
    vectors, distinct_queries = (
        rng.integers(-99, 100, size=(count, 32)).astype(float) for count in (900, 30)
    )
    queries = np.concatenate([distinct_queries, distinct_queries[:5]])
    queries_df = create_vectors_df(spark, queries).select(
        "id", col("vector").cast("array<float>")
    )
    queries_df.toDF("query_id", "embedding").write.parquet(f"{tmp_path}/queries")
    result_df = answer_queries(
        spark,
        f"{tmp_path}/queries",
        create_index(spark, tmp_path, vectors),
        f"{tmp_path}/answers",
    )
    hits_df = result_df.withColumn("hit_id", col("doc_uuid").cast("int")).drop(
        "doc_uuid"
    )
    assert_same_rows(hits_df, reference_hits(vectors, queries))
    assert max(candidates) < 100 * len(distinct_queries)


def test_index_search_prunes_candidates_but_keeps_ties(spark, tmp_path, candidates):
    vectors = np.random.default_rng(13).choice([-1.0, 1.0], size=(900, 32))
    vectors[::60] = vectors[0]
    hits_df = search_cell_index(
        create_vectors_df(spark, vectors[:30]), create_index(spark, tmp_path, vectors)
    )
    assert_same_rows(
        hits_df.withColumn("hit_id", col("hit_id").cast("int")),
        reference_hits(vectors, vectors[:30]),
    )
    assert max(candidates) < 100 * 30


@pytest.fixture
def copies(monkeypatch):
    """Record how many rows each task shuffles to the tiles, for the vector and query sides of each search."""
    counts, original_shuffled = [], search.shuffled

    def count_and_shuffle(df, num_partitions, *keys):
        if "vector_part" in keys:
            counts.append(column(df.groupBy(spark_partition_id()).count(), "count"))
        return original_shuffled(df, num_partitions, *keys)

    monkeypatch.setattr(search, "shuffled", count_and_shuffle)
    return counts


def test_streaming_search_does_not_replicate_queries_per_probed_cell(
    spark, tmp_path, copies
):
    rng = np.random.default_rng(14)
    vectors, queries = (
        rng.integers(-99, 100, size=(count, 32)).astype(float) for count in (400, 200)
    )
    queries_df = create_vectors_df(spark, queries).select(
        "id", col("vector").cast("array<float>")
    )
    queries_df.toDF("query_id", "embedding").write.parquet(f"{tmp_path}/queries")
    result_df = answer_queries(
        spark,
        f"{tmp_path}/queries",
        create_index(spark, tmp_path, vectors),
        f"{tmp_path}/answers",
    )
    hits_df = result_df.withColumn("hit_id", col("doc_uuid").cast("int")).drop(
        "doc_uuid"
    )
    assert_same_rows(hits_df, reference_hits(vectors, queries))
    # Every query probes nearly all 20 cells, which fit in a single tile.
    assert sum(copies[-1]) == len(queries)


@pytest.mark.parametrize(
    "tile_rows",
    [20, 1_000],
    ids=["a cell larger than a tile", "too many cells for a bundle"],
)
def test_query_probes_exactly_its_listed_cells(spark, tile_rows):
    rng = np.random.default_rng(15)
    vectors, queries = (
        rng.choice([-1.0, 1.0, 2.0], size=(count, 4)) for count in (300, 40)
    )
    cells = np.where(np.arange(300) < 60, 7, 2 * rng.integers(50, size=300)).tolist()
    probe_lists = [
        [],
        [1],
        [120],
        *(np.flatnonzero(rng.random(110) < 0.6).tolist() for _ in queries[3:]),
    ]
    schema = "id long, vector array<double>"
    vectors_df = spark.createDataFrame(
        [*zip(range(300), vectors.tolist(), cells)], f"{schema}, cell int"
    )
    queries_df = spark.createDataFrame(
        [*zip(range(40), queries.tolist(), probe_lists)], f"{schema}, cells array<int>"
    )
    expected = [
        {"query_id": query_id, "rank": rank, "hit_id": hit_id, "score": score}
        for query_id, (query, probed_cells) in enumerate(zip(queries, probe_lists))
        if (
            probed_vectors := {
                hit_id: vectors[hit_id]
                for hit_id, cell in enumerate(cells)
                if cell in probed_cells
            }
        )
        for rank, hit_id, score in by_hand.top_k_matches(query, probed_vectors)
    ]
    assert_same_rows(
        search_cells(vectors_df, queries_df, tile_rows=tile_rows), expected
    )


def test_keeps_hit_just_above_minimum_score(spark):
    vectors, queries = np.split(np.random.default_rng(16).normal(size=(101, 32)), [1])
    expected = reference_hits(vectors, queries)
    rows = [
        (hit["query_id"], query, [0], float(hit["score"]) - 2e-9)
        for hit, query in zip(expected, queries.tolist())
    ]
    queries_df = spark.createDataFrame(
        rows, "id long, vector array<double>, cells array<int>, least_score double"
    )
    assert_same_rows(
        search_cells(
            create_vectors_df(spark, vectors).withColumn("cell", lit(0)), queries_df
        ),
        expected,
    )


def test_task_count_scales_with_probe_list_size(spark, monkeypatch, copies):
    monkeypatch.setattr(neighbours, "_LISTED_CELLS_PER_TASK", 1_000)
    matrix = np.random.default_rng(17).normal(size=(400, 32))
    unit_vectors = dict(
        enumerate(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    )
    assert (
        compute_neighbour_recall(
            approximate_neighbours(create_vectors_df(spark, matrix), 32), unit_vectors
        )
        == 1
    )
    # Each of the 400 vectors can probe up to 20 cells.
    assert len(copies[-1]) == 8


def test_similar_cells_get_consecutive_ids():
    angles = np.array([0.0, 2.0, 0.2, 2.1, 0.1, 1.9])
    centroids = np.column_stack([np.cos(angles), np.sin(angles)])
    assert (
        neighbours.order_by_similarity(centroids).tolist()
        == centroids[angles.argsort()].tolist()
    )


@pytest.mark.parametrize("place", ["cell", "cells"])
def test_self_search_bounds_replicated_rows_per_task(spark, monkeypatch, copies, place):
    monkeypatch.setattr(search, "_VECTORS_PER_TASK", 300)
    vectors = np.random.default_rng(18).normal(size=(150, 4))
    df = create_vectors_df(spark, vectors).coalesce(1)
    vectors_df = queries_df = df.withColumn("cell", lit(0))
    if place == "cells":
        vectors_df = df.withColumn("cell", (col("id") % 30).cast("int"))
        queries_df = df.withColumn("cells", lit(list(range(30))))
    assert_same_rows(
        search_cells(vectors_df, queries_df, tile_rows=25),
        reference_hits(vectors, vectors),
    )
    # Each side starts in a single partition, and each row is replicated to six tiles.
    assert [sum(task_row_counts) for task_row_counts in copies] == [900, 900]
    assert max(map(max, copies)) <= 300
