"""Queries that publish, index and search books and other documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideweir.jobs import books, vectors
from tideweir.models.encoders import search_texts
from tideweir.operators.neighbours import approximate_neighbours
from tideweir.plans.catalog import load, get_table_path
from tideweir.session import new_work_dir
from tideweir.sinks.tables import read_table

_BOOKS, _ARCHIVE = "books", "topic_messages"


def book_topic_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each catalogue row to a topic with a sequence number and read the messages back."""
    published = books.publish_catalogue(
        spark, get_table_path(tables, _BOOKS), new_work_dir(spark, "book-topic")
    )
    return published.select(
        "seq",
        "delivery",
        "doc_id",
        "doc_key",
        "doc_name",
        "doc_descr",
        "doc_year",
        "doc_uuid",
        "header_uuid",
        "published_ns",
    )


def book_upsert_split(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert later deliveries into the first and return the catalogue with each book's merge action."""
    source_path = get_table_path(tables, _BOOKS)
    output_dir = new_work_dir(spark, "catalogue")
    books.merge_delivery(spark, source_path, output_dir, where="delivery = 1")
    return books.merge_delivery(spark, source_path, output_dir, where="delivery != 1")


def book_index_job(spark: SparkSession, tables: str) -> DataFrame:
    """Embed the catalogue in a streaming job and return the resulting vector collection."""
    collection = books.index_books(
        spark, get_table_path(tables, _BOOKS), new_work_dir(spark, "book-index")
    )
    return collection.select(
        "seq", "title", "author", "description", "pub_year", "doc_uuid", "embeddings"
    )


def book_embeddings_learned(spark: SparkSession, tables: str) -> DataFrame:
    """Return a dense embedding for each description, using an encoder trained on the catalogue."""
    return books.learn_embeddings(
        spark, get_table_path(tables, _BOOKS), new_work_dir(spark, "book-encoder")
    )


def document_batch_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 10 documents most similar to each benchmark text."""
    documents, queries = (
        load(spark, tables, name).toDF("id", "text")
        for name in ("documents", "benchmark")
    )
    return search_texts(documents, queries).withColumnsRenamed(
        {"query_id": "item_id", "hit_id": "doc_id"}
    )


def vector_collection_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Validate and upsert the archived vector messages in a streaming job and return the collection."""
    return vectors.collect_vectors(
        spark, get_table_path(tables, _ARCHIVE), new_work_dir(spark, "collection")
    )


def vector_index_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each archived document to one of 16 cells and compute its similarity to the cell's centroid."""
    return vectors.build_cell_index(
        spark, get_table_path(tables, _ARCHIVE), new_work_dir(spark, "cells")
    )


def _build_index(spark: SparkSession, tables: str) -> str:
    index_dir = new_work_dir(spark, "cells")
    vectors.build_cell_index(
        spark, get_table_path(tables, _ARCHIVE), index_dir, cells=None
    )
    return index_dir


def vector_index_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact top 10 hits for each archived document from a persisted cell index."""
    index_dir = _build_index(spark, tables)
    hits = vectors.search_cell_index(
        read_table(spark, f"{index_dir}/members").drop("cell"), index_dir
    )
    return hits.withColumnsRenamed({"query_id": "doc_uuid", "hit_id": "hit_uuid"})


def vector_query_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream queries against the cell index and return the top 10 documents for each valid query."""
    source_path = get_table_path(tables, "vector_queries")
    return vectors.answer_queries(
        spark, source_path, _build_index(spark, tables), new_work_dir(spark, "answers")
    )


def vector_probe_recall(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the recall of the vector queries by number of cells probed."""
    return vectors.measure_recall(
        spark, get_table_path(tables, "vector_queries"), _build_index(spark, tables)
    )


def vector_neighbours_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 10 nearest neighbours of each archived document, with 100% recall."""
    collection = vectors.read_latest_vectors(spark, get_table_path(tables, _ARCHIVE))
    neighbours = approximate_neighbours(collection, vectors.VECTOR_DIMENSION)
    return neighbours.withColumnsRenamed(
        {"query_id": "doc_uuid", "hit_id": "neighbour_uuid"}
    )


def embedding_neighbour_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 10 nearest neighbours of each embedding, with over 90% recall even on unclustered data."""
    return vectors.link_neighbours(
        spark,
        get_table_path(tables, "embeddings"),
        new_work_dir(spark, "graph"),
        dimension=64,
    )
