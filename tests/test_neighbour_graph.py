"""Tests for the neighbour graph, compared with brute-force search in NumPy, and for cell index upserts."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support.tables import column, group_rows, get_physical_plan, rows_of
from tideweir.functions.vectors import from_matrix, normalize_rows
from tideweir.jobs.vectors import link_neighbours
from tideweir.operators.neighbour_graph import graph_recall, neighbour_graph
from tideweir.sinks.cell_index import CellIndex
from tideweir.sinks.tables import read_table


def create_vectors_df(spark, matrix, **columns):
    data = {
        "id": np.arange(len(matrix)),
        "vector": from_matrix(matrix.astype(np.float32)),
    } | columns
    return spark.createDataFrame(pa.table(data))


def compute_recall(graph, vectors, k=10):
    """Return recall@k, asserting complete ranks, no duplicate or self edges, and correct scores in descending order."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(vectors)}
    unit_vectors = normalize_rows(
        np.array(list(vectors.values()), np.float32).astype(float)
    )
    k, in_top_k, edges_by_query = (
        min(k, len(unit_vectors) - 1),
        [],
        group_rows(rows_of(graph), "query_id", "rank"),
    )
    assert set(edges_by_query) == set(vectors)
    for query_id, rows in edges_by_query.items():
        similarities, scores = unit_vectors @ unit_vectors[
            index_by_id[query_id]
        ], column(rows, "score")
        assert column(rows, "rank") == list(range(1, k + 1))
        assert len({query_id, *column(rows, "hit_id")}) == k + 1
        assert scores == sorted(scores, reverse=True)
        assert np.allclose(
            scores,
            similarities[[index_by_id[hit_id] for hit_id in column(rows, "hit_id")]],
            rtol=0,
            atol=1e-6,
        )
        in_top_k += [score >= np.sort(similarities)[-k - 1] - 1e-5 for score in scores]
    return np.mean(in_top_k)


def collection(kind, count):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(count, 63))
    if kind == "clusters and copies":
        matrix = 0.2 * matrix + matrix[rng.integers(0, 30, count)]
        matrix[::3] = matrix[0]
    return matrix * 10.0 ** rng.integers(-20, 20, (count, 1))


@pytest.mark.parametrize("kind", ["evenly spread", "clusters and copies"])
def test_recall_with_quantiser_trained_on_sample(spark, tmp_path, kind):
    matrix = collection(kind, 4_000)
    graph = neighbour_graph(
        create_vectors_df(spark, matrix), f"{tmp_path}/codes", sample_vectors=1_500
    )
    assert not any(
        operator in get_physical_plan(graph)
        for operator in ("CartesianProduct", "NestedLoopJoin")
    )
    assert compute_recall(graph, dict(enumerate(matrix))) > 0.93


def test_fewer_comparisons_with_coarse_codes_reduce_actual_and_reported_recall(
    spark, tmp_path
):
    matrix = collection("evenly spread", 600)
    recalls = []
    vectors = create_vectors_df(spark, matrix)
    for comparisons in (10, 150):
        graph = neighbour_graph(
            vectors, f"{tmp_path}/{comparisons}", 10, comparisons, entries_per_byte=16
        ).checkpoint()
        recalls.append(compute_recall(graph, dict(enumerate(matrix))))
        assert graph_recall(
            vectors, graph, 63, 10, 600
        ).first().recall == pytest.approx(recalls[-1], abs=1e-3)
    assert recalls[0] < 0.7 < 0.9 < recalls[1]


@pytest.mark.parametrize("count", [0, 1, 2, 7])
def test_small_dataset_produces_complete_graph(spark, tmp_path, count):
    matrix = collection("evenly spread", count)
    graph = neighbour_graph(create_vectors_df(spark, matrix), f"{tmp_path}/codes")
    assert (
        graph.collect() == []
        if count < 2
        else compute_recall(graph, dict(enumerate(matrix))) == 1
    )


def test_job_skips_invalid_vectors_and_writes_graph_and_recall(spark, tables, tmp_path):
    vectors = {
        row["vec_id"]: np.array(row["embedding"], float)
        for row in tables.rows("embeddings")
    }
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vector.size == 64 and 0 < np.abs(vector).sum() < np.inf
    }
    link_neighbours(
        spark, tables.path("embeddings"), str(tmp_path), dimension=64, buckets=2
    )
    assert (
        compute_recall(
            spark.table("neighbour_graph").toDF("query_id", "rank", "hit_id", "score"),
            valid_vectors,
        )
        > 0.9
    )
    assert read_table(spark, tmp_path / "recall").first().recall > 0.9


def test_index_upsert_reassigns_updated_vector_and_rewrites_only_affected_cells(
    spark, tmp_path
):
    matrix = collection("clusters and copies", 400)
    index = CellIndex(spark, str(tmp_path), "id bigint, edition bigint", "edition")
    queries = create_vectors_df(spark, matrix[1:3])
    assert index.search(queries).collect() == []
    index.upsert(create_vectors_df(spark, matrix, edition=[1] * 400), "first")
    initial_snapshot = index.members.read()
    for version in (2, 3):
        index.upsert(
            create_vectors_df(spark, matrix[[2, 1]], id=[1, 2], edition=[version, 0]),
            "second",
        )

    initial_cells, rewritten_cells = (
        list(commit.glob("cell=*"))
        for commit in sorted(tmp_path.glob("members/commit=*"))
    )
    assert len(rewritten_cells) <= 2 < len(initial_cells)
    assert (
        initial_snapshot.where("edition = 1").count(),
        index.members.read().count(),
    ) == (400, 400)
    exact_matches = (
        index.search(queries, k=2)
        .where("score > 0.9999")
        .select("query_id", "hit_id", "edition")
    )
    assert sorted(exact_matches.collect()) == [(1, 1, 2), (1, 2, 1)]
