"""Jobs for processing document embeddings published to a topic by an external model."""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, transform

from tideweir.functions.columns import evaluate_once
from tideweir.functions.json_values import (
    json_integer,
    json_list,
    json_number,
    json_string,
)
from tideweir.functions.vectors import from_matrix, is_valid_vector, to_matrix
from tideweir.operators.keyed import latest_by_key
from tideweir.operators.messages import with_json_body
from tideweir.operators.neighbour_graph import (
    COMPARISONS,
    graph_recall,
    neighbour_graph,
)
from tideweir.operators.neighbours import (
    cell_radii,
    order_by_similarity,
    fit_centroids,
    recall_by_probes,
    fit_coarse_centroids,
    search_distinct,
    search_index,
    with_cell_similarity,
    with_nearest_cells,
)
from tideweir.operators.search import TOP_K, get_probed_cells, search_cells
from tideweir.session import cached, truncate_lineage, scratch_folder
from tideweir.sinks.catalog import BUCKETS, BucketedTable
from tideweir.sinks.cell_index import TARGET_RECALL, CellIndex
from tideweir.sinks.collection import VectorCollection
from tideweir.sinks.tables import AppendTable, KeyedTable, read_table
from tideweir.sources.files import read_parquet, stream_files
from tideweir.sources.schemas import EMBEDDINGS, TOPIC_MESSAGES, VECTOR_QUERIES
from tideweir.sources.topics import stream_topic
from tideweir.streaming.progress import ProgressLog
from tideweir.streaming.runner import RUN_ONCE, MicroBatch, RunOptions, run_stream

VECTOR_TOPIC = "book_vectors"
VECTOR_DIMENSION = 32

_OFFSET_COLUMNS = ["partition_no", "msg_offset"]
_PAYLOAD_SCHEMA = "partition_no int, msg_offset bigint, doc_name string, doc_year int"

log = logging.getLogger(__name__)


def parse_embedded_documents(messages: DataFrame) -> DataFrame:
    """Parse each message into a document row. Fields that are missing or have the wrong type become null."""
    body = col("body")
    vector = transform(
        json_list(body["embeddings"]),
        lambda element: json_number(element).cast("float"),
    )
    return with_json_body(
        messages, ["doc_uuid", "doc_name", "doc_year", "embeddings"]
    ).select(
        json_string(body["doc_uuid"]).alias("doc_uuid"),
        *_OFFSET_COLUMNS,
        json_string(body["doc_name"]).alias("doc_name"),
        json_integer(body["doc_year"], "int").alias("doc_year"),
        evaluate_once(vector).alias("embeddings"),
    )


def read_latest_vectors(
    spark: SparkSession,
    source: str,
    topic: str = VECTOR_TOPIC,
    dimension: int = VECTOR_DIMENSION,
) -> DataFrame:
    """Return the ``id`` and latest valid ``vector`` of each document retained in a topic folder."""
    documents = parse_embedded_documents(
        read_parquet(spark, source, TOPIC_MESSAGES).where(col("topic") == topic)
    )
    valid_documents = documents.where(
        col("doc_uuid").isNotNull() & is_valid_vector("embeddings", dimension)
    )
    vectors = valid_documents.select(
        col("doc_uuid").alias("id"), col("embeddings").alias("vector"), *_OFFSET_COLUMNS
    )
    return latest_by_key(vectors, "id", _OFFSET_COLUMNS).drop(*_OFFSET_COLUMNS)


def collect_vectors(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    topic: str = VECTOR_TOPIC,
    dimension: int = VECTOR_DIMENSION,
    recreate: bool = False,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Upsert a topic's valid vectors into ``collection`` and record rejected messages in ``refused``."""
    collection = VectorCollection(
        spark,
        f"{output}/collection",
        dimension,
        _PAYLOAD_SCHEMA,
        _OFFSET_COLUMNS,
        recreate=recreate,
    )
    quarantine = KeyedTable(
        spark,
        f"{output}/refused",
        _OFFSET_COLUMNS,
        "partition_no int, msg_offset bigint, doc_uuid string",
    )

    def process_batch(batch: MicroBatch) -> None:
        collection.upsert(batch.keep(batch.rows), batch.token)
        rejected = batch.keep(
            collection.refused(batch.rows)
            .select(*_OFFSET_COLUMNS, "doc_uuid")
            .distinct()
        )
        if rejected_count := rejected.count():
            log.warning(
                "refused %d messages without an id or a valid vector of length %d",
                rejected_count,
                dimension,
            )
            quarantine.upsert(rejected, batch.token)

    documents = parse_embedded_documents(
        stream_topic(spark, source, topic, options.files_per_batch)
    )
    run_stream(
        documents,
        process_batch,
        f"{output}/checkpoint-{collection.generation}",
        options,
    )
    return collection.read()


def build_cell_index(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    cells: int | None = 16,
    topic: str = VECTOR_TOPIC,
    dimension: int = VECTOR_DIMENSION,
) -> DataFrame:
    """Cluster a topic's vectors into ``members``, partitioned by cell, and write the centroids to ``centres``.

    ``cells`` is the number of centroids to fit until convergence. ``None`` selects a faster, coarse clustering
    whose cell count scales with the collection size. Returns each document's ``cell`` and its
    ``similarity`` to that cell's mean vector.
    """
    schema = "id string, vector array<float>, cell int"
    members = KeyedTable(spark, f"{output}/members", "id", schema, partition_by="cell")
    with cached(read_latest_vectors(spark, source, topic, dimension)) as vectors:
        centroids = np.eye(1, dimension)
        if vector_count := vectors.count():
            centroids = (
                order_by_similarity(fit_coarse_centroids(vectors, vector_count))
                if cells is None
                else fit_centroids(vectors, cells)
            )
        members.replace(
            with_nearest_cells(vectors, centroids).hint("rebalance", "cell")
        )
    # Searches must select cells using the same centroids that were used to assign the vectors.
    centroid_table = pa.table(
        {
            "cell": np.arange(len(centroids), dtype=np.int32),
            "centre": from_matrix(centroids),
        }
    )
    centroid_table = centroid_table.append_column(
        "radius", pa.array(cell_radii(members.read(), centroids))
    )
    KeyedTable(spark, f"{output}/centres", "cell").replace(
        spark.createDataFrame(centroid_table).coalesce(1)
    )
    return with_cell_similarity(members.read()).select(
        col("id").alias("doc_uuid"), "cell", "similarity"
    )


def search_cell_index(
    queries: DataFrame, output: str, *, probes: int | None = None, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` hits for each query (``id``, ``vector``) from a stored index.

    Only the partitions of probed cells are read. The search is exact unless ``probes`` limits each query to
    that many nearest cells; use `measure_recall` to measure the resulting recall on a collection.
    """
    spark = queries.sparkSession
    members = read_table(spark, f"{output}/members")

    def search_probed_cells(query_probes: DataFrame, top_k: int) -> DataFrame:
        query_probes = truncate_lineage(query_probes)
        return search_cells(
            members.where(col("cell").isin(get_probed_cells(query_probes))),
            query_probes,
            top_k,
        )

    return search_index(queries, search_probed_cells, *_cells(spark, output), k, probes)


def _cells(spark: SparkSession, index: str) -> tuple[np.ndarray, np.ndarray]:
    """Load the centroids and angular radii. If the index has no radii, default to pi, which covers any angle."""
    cells = read_table(spark, f"{index}/centres").toArrow().sort_by("cell")
    radii = (
        cells["radius"].to_numpy()
        if "radius" in cells.column_names
        else np.full(len(cells), np.pi)
    )
    return to_matrix(cells["centre"]), radii


def _centres(spark: SparkSession, index: str) -> np.ndarray:
    return _cells(spark, index)[0]


def answer_queries(
    spark: SparkSession,
    source: str,
    index: str,
    output: str,
    *,
    probes: int | None = None,
    k: int = TOP_K,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Search a cell index for streamed query vectors, writing results to ``hits`` and invalid queries to ``refused``.

    Duplicate query vectors within a batch are searched only once. The search is exact unless ``probes``
    limits each query to that many nearest cells.
    """
    hits, quarantine = (
        AppendTable(spark, f"{output}/{name}") for name in ("hits", "refused")
    )
    is_valid = is_valid_vector("vector", _centres(spark, index).shape[1])
    search = partial(search_cell_index, output=index, probes=probes, k=k)

    def process_batch(batch: MicroBatch) -> None:
        results = search_distinct(batch.rows.where(is_valid), search)
        hits.append(results.withColumnRenamed("hit_id", "doc_uuid"), batch.token)
        quarantine.append(
            batch.rows.where(~is_valid).toDF("query_id", "embedding"), batch.token
        )

    queries = stream_files(spark, source, VECTOR_QUERIES, options.files_per_batch).toDF(
        "id", "vector"
    )
    run_stream(queries, process_batch, f"{output}/checkpoint", options)
    return hits.read()


def measure_recall(
    spark: SparkSession, source: str, index: str, *, k: int = TOP_K
) -> DataFrame:
    """Measure an index's recall against exact search for each probe count, using a table of past queries."""
    centroids = _centres(spark, index)
    queries = read_parquet(spark, source, VECTOR_QUERIES).toDF("id", "vector")
    valid_queries = queries.where(is_valid_vector("vector", centroids.shape[1]))
    return recall_by_probes(
        read_table(spark, f"{index}/members"), valid_queries, centroids, k
    )


def refresh_index(
    spark: SparkSession,
    source: str,
    queries: str,
    output: str,
    *,
    topic: str = VECTOR_TOPIC,
    dimension: int = VECTOR_DIMENSION,
    k: int = TOP_K,
    recall: float = TARGET_RECALL,
    probes: int | None = None,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Upsert a topic's new vectors into the cell ``index``, then run a table of queries against it.

    Each call appends a new ``stage`` to ``hits``. A search reads ``probes`` cells or, if unset, the fewest needed
    to reach ``recall``. Invalid vectors are counted in ``progress``; invalid queries go to ``refused_queries``.
    """
    index = CellIndex(
        spark,
        f"{output}/index",
        "id string, partition_no int, msg_offset bigint",
        _OFFSET_COLUMNS,
    )
    hits, quarantine = (
        AppendTable(spark, f"{output}/{name}") for name in ("hits", "refused_queries")
    )
    progress = ProgressLog(spark, f"{output}/progress", options.milestone)
    is_valid = col("id").isNotNull() & is_valid_vector("vector", dimension)

    documents = parse_embedded_documents(
        stream_topic(spark, source, topic, options.files_per_batch)
    )
    documents = documents.select(
        col("doc_uuid").alias("id"), col("embeddings").alias("vector"), *_OFFSET_COLUMNS
    )
    valid_documents = progress.counted(
        progress.counted(documents, "refused", ~is_valid).where(is_valid), "accepted"
    )
    run_stream(
        valid_documents,
        lambda batch: index.upsert(batch.rows, batch.token),
        f"{output}/checkpoint",
        options,
        progress,
    )

    stage = hits.notes().get("stage", 0) + 1
    query_vectors = read_parquet(spark, queries, VECTOR_QUERIES).toDF("id", "vector")
    quarantine.append(
        query_vectors.where(~is_valid).select(lit(stage).alias("stage"), "*"),
        f"stage{stage}",
    )
    results = index.search(
        query_vectors.where(is_valid), k, recall, probes
    ).withColumnRenamed("hit_id", "doc_uuid")
    hits.append(results.select(lit(stage).alias("stage"), "*"), notes={"stage": stage})
    rejected_counts = (
        progress.this_run["refused"],
        quarantine.read_commit(f"stage{stage}").count(),
    )
    log.info("stage %d refused %d vectors and %d queries", stage, *rejected_counts)
    return hits.read()


def link_neighbours(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    dimension: int,
    k: int = TOP_K,
    comparisons: int = COMPARISONS,
    table: str = "neighbour_graph",
    buckets: int = BUCKETS,
    audited_vectors: int = 1_000,
) -> DataFrame:
    """Write each valid vector's ``k`` nearest neighbours to ``graph``, a catalog ``table`` bucketed by ID.

    Each vector is fully compared with at most ``comparisons`` others. Recall is measured against an exact search
    for ``audited_vectors`` vectors and appended as one row to ``recall``; pass 0 to skip this evaluation.
    """
    schema = "vec_id bigint, rank int, neighbour_id bigint, score double"
    graph = BucketedTable(spark, table, f"{output}/graph", "vec_id", schema, buckets)
    vectors = (
        read_parquet(spark, source, EMBEDDINGS)
        .select("vec_id", "embedding")
        .toDF("id", "vector")
    )
    vectors = vectors.where(
        col("id").isNotNull() & is_valid_vector("vector", dimension)
    )
    with scratch_folder(spark, "neighbour-codes") as scratch_dir:
        graph.replace(
            neighbour_graph(vectors, scratch_dir, k, comparisons).toDF(
                *graph.schema.names
            )
        )
    if audited_vectors:
        recall_table = AppendTable(spark, f"{output}/recall")
        edges = graph.read().toDF("query_id", "rank", "hit_id", "score")
        token = recall_table.append(
            graph_recall(vectors, edges, dimension, k, audited_vectors)
        )
        log.info(
            "against an exact search: %s",
            recall_table.read_commit(token).first().asDict(),
        )
    return graph.read()
