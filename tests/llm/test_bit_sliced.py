"""Test bit-sliced search against a pure-Python reference that uses integer arithmetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support.tables import get_physical_plan
from tideweir.llm import bitmaps
from tideweir.llm.bit_sliced import build_index, quantise, search


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def reference_top_k(rows, k, skip_own_id=True):
    valid_rows = [
        row
        for row in rows
        if None not in (*row, *(row[1] or [])) and all(map(math.isfinite, row[1]))
    ]
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in valid_rows
    }
    for query_id, weights in quantised.items():
        candidates = [
            vec_id for vec_id in quantised if vec_id != query_id or not skip_own_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(weights, quantised[vec_id])), vec_id)
            for vec_id in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("block_rows", "tile_queries"),
    [(5_000, 4_096), (7, 60)],
    ids=["defaults", "small tiles"],
)
def test_search_is_exact_with_ties_duplicates_and_invalid_vectors(
    spark, block_rows, tile_queries
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(200, 9))
    matrix[::3], matrix[1::7] = matrix[0], rng.choice(
        [-1 / 256, 0, 1 / 256], size=(29, 9)
    )
    rows = list(zip((rng.permutation(200) - 50).tolist(), matrix.tolist()))
    edge_cases = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [1e7],
        [],
        [0.5, -0.5],
        [2e5] * 12,
    ]
    rows += [*rows[:20], (None, [1.0]), *enumerate(edge_cases, 2**60)]
    vectors = quantise(
        create_embeddings_df(spark, rows).withColumns(
            {"id": lit("x"), "levels": lit(0)}
        )
    )
    hits = search(
        build_index(vectors, block_rows), vectors, k=5, tile_queries=tile_queries
    )
    assert hits.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, hits.collect())) == sorted(reference_top_k(rows, 5))
    assert "Broadcast" not in get_physical_plan(hits)


@pytest.mark.parametrize(("size", "skip_own_id"), [(0, True), (1, True), (3, False)])
def test_search_handles_fewer_than_k_candidates(spark, size, skip_own_id):
    rows = [(vec_id, [vec_id / 4, -1.0]) for vec_id in range(size)]
    vectors = quantise(create_embeddings_df(spark, rows))
    hits = search(build_index(vectors), vectors, skip_own_id=skip_own_id)
    assert sorted(map(tuple, hits.collect())) == sorted(
        reference_top_k(rows, 5, skip_own_id)
    )


@pytest.mark.parametrize("block_rows", [1, 5_000])
@pytest.mark.parametrize(
    "large",
    [[[1e7, 0.0]], [[1e12, 0.0], [0.0, 1e12]], [[3e16, 0.0], [-3e16, 0.0]]],
    ids=["one", "orthogonal", "too low a score that is no hit"],
)
def test_search_supports_large_magnitude_queries_and_candidates(
    spark, large, block_rows
):
    rows = list(enumerate([*large, [1 / 256, 0.5], [-1 / 256, 0.25], [0.0, -1.0]]))
    vectors = quantise(create_embeddings_df(spark, rows).coalesce(1))
    hits = search(build_index(vectors, block_rows), vectors, k=2)
    assert sorted(map(tuple, hits.collect())) == sorted(reference_top_k(rows, 2))


@pytest.mark.parametrize(
    "pair",
    [(1e8, 1e8), (1e8, -1e8), (1e30, 1.0)],
    ids=["too high", "too low", "component"],
)
def test_search_raises_on_int64_overflow(spark, pair):
    vectors = quantise(
        create_embeddings_df(
            spark, [(vec_id, [component]) for vec_id, component in enumerate(pair)]
        )
    )
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        search(build_index(vectors), vectors).collect()


def test_bit_sliced_sums_match_matrix_product():
    rng = np.random.default_rng(2)
    values = rng.integers(1_000, size=(130, 11))
    weights = rng.integers(-300, 300, size=(6, 11))
    sums, constants = bitmaps.weighted_sums(bitmaps.to_slices(values), weights)
    queries, rows = np.indices((6, 130)).reshape(2, -1)
    scores = bitmaps.read_sums(sums, queries, rows) + constants[queries]
    assert scores.tolist() == (weights @ values.T).ravel().tolist()
