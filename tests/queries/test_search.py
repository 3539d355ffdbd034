"""Test publishing, indexing and search against brute-force reference implementations."""

import time
from collections import Counter

import numpy as np
import pytest

from tests.queries.test_ingestion import assert_distinct_uuids
from tests.support import by_hand
from tests.support.tables import (
    Tables,
    assert_same_rows,
    group_rows,
    select_columns,
    rows_of,
)
from tideweir.jobs import vectors as vector_jobs
from tideweir.plans import search


def test_publishes_catalogue_messages(spark, tables):
    start_ns = time.time_ns() - 10**6
    result = rows_of(search.book_topic_publish(spark, tables.folder))
    expected = [
        {
            **row,
            "doc_id": doc_id,
            "doc_key": f"A{doc_id:010}",
            "doc_name": row["title"],
            "doc_descr": row["description"],
            "doc_year": row["pub_year"],
        }
        for delivery_rows in group_rows(
            tables.rows("books"), "delivery", "seq"
        ).values()
        for doc_id, row in enumerate(delivery_rows)
    ]
    columns = "seq delivery doc_id doc_key doc_name doc_descr doc_year"
    assert_same_rows(select_columns(result, columns), select_columns(expected, columns))
    assert_distinct_uuids(result, "doc_uuid")
    assert all(
        row["header_uuid"] == row["doc_uuid"]
        and start_ns <= row["published_ns"] <= time.time_ns()
        for row in result
    )


def reference_indexed_books(rows):
    """Return the last valid row per (title, author), by input order, with its embedding."""
    valid = [
        row
        for row in rows
        if row["title"] is not None
        and by_hand.hash_vectorize(row["description"]) is not None
    ]
    latest = {(row["title"], row["author"]): row for row in valid}
    return [
        {**row, "embeddings": by_hand.hash_vectorize(row["description"]).tolist()}
        for row in latest.values()
    ]


def assert_books_indexed(result, tables):
    result = rows_of(result)
    columns = "seq title author description pub_year embeddings"
    expected = reference_indexed_books(
        sorted(tables.rows("books"), key=lambda row: row["seq"])
    )
    assert_same_rows(select_columns(result, columns), select_columns(expected, columns))
    assert_distinct_uuids(result, "doc_uuid")


def test_indexes_latest_valid_row_per_book(spark, tables):
    assert_books_indexed(search.book_index_job(spark, tables.folder), tables)


def test_document_search_matches_brute_force(spark, tables):
    def vectorize_table(name, key):
        return {
            row[key]: vector
            for row in tables.rows(name)
            if (vector := by_hand.hash_vectorize(row["text"])) is not None
        }

    doc_vectors = vectorize_table("documents", "doc_id")
    expected = [
        {"item_id": item_id, "rank": rank, "doc_id": doc_id, "score": score}
        for item_id, query in vectorize_table("benchmark", "item_id").items()
        for rank, doc_id, score in by_hand.top_k_matches(query, doc_vectors)
    ]
    assert_same_rows(search.document_batch_search(spark, tables.folder), expected)


def collection(tables):
    documents = {}
    for message in by_hand.messages(tables, "book_vectors"):
        body = by_hand.parse_json_object(message["msg_value"]) or {}
        components = [
            by_hand.number(value)
            for value in by_hand.typed_or_none(body.get("embeddings"), list) or []
        ]
        if (
            isinstance(body.get("doc_uuid"), str)
            and len(components) == 32
            and all(map(by_hand.is_finite, components))
            and any(components)
        ):
            vector = np.float32(components).tolist()
            payload = {
                "doc_name": by_hand.typed_or_none(body.get("doc_name"), str),
                "doc_year": by_hand.int_or_none(body.get("doc_year"), 32),
            }
            vec_fields = {"embeddings": vector, "norm": float(np.linalg.norm(vector))}
            documents[body["doc_uuid"]] = {
                "doc_uuid": body["doc_uuid"],
                **message["position"],
                **payload,
                **vec_fields,
            }
    return documents


def load_unit_vectors(tables):
    return {
        doc_uuid: np.array(row["embeddings"]) / row["norm"]
        for doc_uuid, row in collection(tables).items()
    }


def test_upserts_vector_collection(spark, tables):
    assert_same_rows(
        search.vector_collection_upsert(spark, tables.folder),
        collection(tables).values(),
    )


def test_cell_assignments_converge(spark, tables):
    result = rows_of(search.vector_index_cells(spark, tables.folder))
    vectors = load_unit_vectors(tables)
    assert sorted(row["doc_uuid"] for row in result) == sorted(vectors)
    sums = {
        cell: sum(vectors[row["doc_uuid"]] for row in rows)
        for cell, rows in group_rows(result, "cell").items()
    }
    centroids = {cell: total / np.linalg.norm(total) for cell, total in sums.items()}
    assert set(centroids) <= set(range(16))
    assert len(centroids) >= 12
    converged_count, cell_by_vector = 0, {}
    for row in result:
        vector = vectors[row["doc_uuid"]]
        assert row["similarity"] == pytest.approx(
            vector @ centroids[row["cell"]], abs=1e-6
        )
        assert cell_by_vector.setdefault(vector.tobytes(), row["cell"]) == row["cell"]
        converged_count += (
            max(vector @ centroid for centroid in centroids.values())
            <= row["similarity"] + 0.001
        )
    assert converged_count >= 0.98 * len(result)


def test_index_search_meets_recall_threshold(spark, tables):
    hits_by_doc = group_rows(
        rows_of(search.vector_index_search(spark, tables.folder)), "doc_uuid", "rank"
    )
    vectors = load_unit_vectors(tables)
    assert hits_by_doc.keys() == vectors.keys()
    for doc_uuid, hits in hits_by_doc.items():
        assert hits[0]["score"] == pytest.approx(1)
        assert all(
            hit["score"] == pytest.approx(vectors[doc_uuid] @ vectors[hit["hit_uuid"]])
            for hit in hits
        )
    matrix = np.array(list(vectors.values()))
    cutoffs = {
        doc_uuid: np.sort(matrix @ vector)[-10] for doc_uuid, vector in vectors.items()
    }
    num_correct = sum(
        hit["score"] >= cutoffs[doc_uuid] - 1e-6
        for doc_uuid, hits in hits_by_doc.items()
        for hit in hits
    )
    assert num_correct >= 0.95 * 10 * len(vectors)


def load_valid_queries(tables):
    for row in tables.rows("vector_queries"):
        vector = row["embedding"] or []
        if len(vector) == 32 and all(map(by_hand.is_finite, vector)) and any(vector):
            yield row["query_id"], np.array(vector) / np.linalg.norm(vector)


def compute_query_recall(result, tables):
    hits_by_query = group_rows(rows_of(result), "query_id")
    queries = dict(load_valid_queries(tables))
    vectors = load_unit_vectors(tables)
    assert hits_by_query.keys() == queries.keys()
    matrix = np.array(list(vectors.values()))
    num_correct = 0
    for query_id, hits in hits_by_query.items():
        query = queries[query_id]
        assert all(
            hit["score"] == pytest.approx(query @ vectors[hit["doc_uuid"]], abs=1e-6)
            for hit in hits
        )
        # Match on score: duplicate documents are interchangeable, but cannot replace a missed higher-scoring one.
        scores = dict(zip(vectors, (matrix @ query).round(9), strict=True))
        num_correct += (
            Counter(sorted(scores.values())[-10:])
            & Counter(scores[hit["doc_uuid"]] for hit in hits)
        ).total()
    return num_correct / (10 * len(queries))


def test_streaming_search_meets_recall_threshold(spark, tables):
    assert (
        compute_query_recall(search.vector_query_job(spark, tables.folder), tables)
        >= 0.95
    )


def test_recall_curve_matches_search_recall(spark, tables, tmp_path):
    index_path = f"{tmp_path}/index"
    query_path = tables.path("vector_queries")
    vector_jobs.build_cell_index(
        spark, tables.path("topic_messages"), index_path, cells=None
    )
    curve = {
        row["probes"]: row["recall"]
        for row in rows_of(vector_jobs.measure_recall(spark, query_path, index_path))
    }
    result = vector_jobs.answer_queries(
        spark, query_path, index_path, f"{tmp_path}/answers", probes=2
    )
    assert curve[2] == pytest.approx(compute_query_recall(result, tables), abs=0.01)
    assert curve[max(curve)] == 1


def compute_neighbour_recall(result, vectors, k=10):
    """Validate (id, rank, neighbour, score) rows against unit ``vectors`` and return recall@k."""
    matrix = np.array(list(vectors.values()))
    num_correct = 0
    rows = [
        dict(zip(("id", "rank", "neighbour", "score"), row.values(), strict=True))
        for row in rows_of(result)
    ]
    for query_id, hits in group_rows(rows, "id", "rank").items():
        scores = [hit["score"] for hit in hits]
        assert [hit["rank"] for hit in hits] == list(range(1, len(hits) + 1))
        assert len({hit["neighbour"] for hit in hits} - {query_id}) == len(hits) <= k
        assert scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [vectors[query_id] @ vectors[hit["neighbour"]] for hit in hits], abs=1e-6
        )
        num_correct += (
            np.array(scores) >= np.sort(matrix @ vectors[query_id])[-k - 1] - 1e-6
        ).sum()
    return num_correct / (k * len(vectors))


def test_approximate_neighbours_meet_recall_threshold(spark, tables):
    assert (
        compute_neighbour_recall(
            search.vector_neighbours_approx(spark, tables.folder),
            load_unit_vectors(tables),
        )
        >= 0.9
    )


def test_learned_embeddings_depend_only_on_description(spark, tables):
    result = rows_of(search.book_embeddings_learned(spark, tables.folder))
    books = {
        row["seq"]: row
        for row in tables.rows("books")
        if by_hand.hash_vectorize(row["description"]) is not None
    }
    assert_same_rows(
        select_columns(result, "seq author"),
        select_columns(books.values(), "seq author"),
    )
    seen = {}
    for row in result:
        assert len(row["embeddings"]) == 32
        assert np.linalg.norm(row["embeddings"]) == pytest.approx(1, abs=1e-5)
        assert (
            seen.setdefault(books[row["seq"]]["description"].lower(), row["embeddings"])
            == row["embeddings"]
        )


def test_learned_embeddings_cluster_by_author(spark, data_folder):
    result = rows_of(
        search.book_embeddings_learned(spark, Tables(data_folder / "sf0.01").folder)
    )
    vectors = np.array([row["embeddings"] for row in result])
    authors = np.array([row["author"] or f"nobody {row['seq']}" for row in result])
    similarities = vectors @ vectors.T
    off_diagonal = ~np.eye(len(result), dtype=bool)
    assert (
        similarities[off_diagonal & (authors[:, None] == authors)].mean()
        - similarities[off_diagonal].mean()
        >= 0.2
    )
