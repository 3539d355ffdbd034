"""Jobs that publish, merge, index and search a book catalogue. Books are keyed by title and author."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode, lit

from tideweir.functions.text import document_key, stable_uuid
from tideweir.functions.times import processing_time, to_epoch
from tideweir.models.encoders import DEFAULT_ENCODER, Encoder, embed
from tideweir.models.latent_semantics import LatentSemanticModel
from tideweir.operators.keyed import latest_by_key, lookup, split_new_existing
from tideweir.operators.messages import (
    decode_records,
    encode_messages,
    header,
    message_key,
)
from tideweir.operators.ordering import with_sequence
from tideweir.operators.search import TOP_K
from tideweir.operators.shaping import merge_topics, project, with_defaults
from tideweir.sinks.collection import VectorCollection
from tideweir.sinks.tables import AppendTable, KeyedTable
from tideweir.sinks.topics import TopicFolder
from tideweir.sources.files import read_parquet, stream_files
from tideweir.sources.schemas import BOOKS
from tideweir.streaming.runner import RUN_ONCE, MicroBatch, RunOptions, run_stream

BOOK_KEY = ("title", "author")

_BOOK_SCHEMA = (
    "seq bigint, title string, author string, description string, pub_year int"
)
_MESSAGE_FIELD_MAPPING = {
    "title": "doc_name",
    "description": "doc_descr",
    "pub_year": "doc_year",
}


def publish_catalogue(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Number each delivery's rows and publish them to the ``documents`` topic, with zero-padded keys and UUIDs."""
    topic = TopicFolder(spark, f"{output}/documents")
    books = project(
        read_parquet(spark, source, BOOKS),
        rename=_MESSAGE_FIELD_MAPPING,
        drop=["author"],
    )
    documents = with_sequence(books, "seq", "delivery", into="doc_id").withColumns(
        {
            "doc_uuid": stable_uuid("delivery", "seq"),
            "published_ns": to_epoch(processing_time(), "ns"),
        }
    )
    messages = encode_messages(
        documents, document_key("doc_id"), headers={"uuid": "doc_uuid"}
    )
    published = decode_records(
        topic.publish(messages, ["delivery", "seq"]), documents.schema
    )
    return published.select(
        *documents.columns,
        message_key().alias("doc_key"),
        header("uuid").alias("header_uuid"),
    )


def merge_books(catalogue: KeyedTable, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery and return the full catalogue with each book's ``action``: insert, update or keep."""
    latest_books = latest_by_key(delivery.where("title IS NOT NULL"), BOOK_KEY, "seq")
    inserted, updated = split_new_existing(
        latest_books.select(*BOOK_KEY), catalogue.read(), BOOK_KEY
    )
    catalogue.upsert(latest_books)
    actions = merge_topics({"insert": inserted, "update": updated}, "action")
    return with_defaults(
        lookup(catalogue.read(), actions, BOOK_KEY), {"action": "keep"}
    )


def merge_delivery(
    spark: SparkSession, source: str, output: str, *, where: str = "true"
) -> DataFrame:
    """Upsert the rows of ``source`` that match the SQL predicate ``where`` into the ``catalogue`` table."""
    catalogue = KeyedTable(spark, f"{output}/catalogue", BOOK_KEY, _BOOK_SCHEMA)
    return merge_books(catalogue, read_parquet(spark, source, BOOKS).where(where))


def _open_collection(
    spark: SparkSession, output: str, encoder: Encoder, recreate: bool = False
) -> VectorCollection:
    path = f"{output}/collection"
    return VectorCollection(
        spark,
        path,
        encoder.dimension,
        f"stage int, {_BOOK_SCHEMA}",
        ["stage", "seq"],
        recreate=recreate,
    )


def index_books(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    encoder: Encoder = DEFAULT_ENCODER,
    stage: int = 1,
    recreate: bool = False,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Embed incoming descriptions, publish them to the ``vectors`` topic, and upsert them into ``collection``.

    For each book, the row with the highest ingestion ``stage`` is kept, with ties broken by the
    highest ``seq``. ``recreate`` clears the collection and re-embeds the entire source, which is required
    after changing the encoder.
    """
    topic = TopicFolder(spark, f"{output}/vectors")
    collection = _open_collection(spark, output, encoder, recreate)
    books = stream_files(spark, source, BOOKS, options.files_per_batch).where(
        "title IS NOT NULL"
    )
    books_with_ids = books.withColumns(
        {"doc_uuid": stable_uuid(*BOOK_KEY), "stage": lit(stage)}
    )

    def process_batch(batch: MicroBatch) -> None:
        documents = batch.keep(embed(batch.rows, "description", encoder))
        topic.publish(encode_messages(documents, "doc_uuid"), "seq", batch.token)
        collection.upsert(documents, batch.token)

    run_stream(
        books_with_ids,
        process_batch,
        f"{output}/checkpoint-{collection.generation}",
        options,
    )
    return collection.read()


def search_books(
    spark: SparkSession,
    output: str,
    *,
    queries: Sequence[str],
    encoder: Encoder = DEFAULT_ENCODER,
    k: int = TOP_K,
) -> DataFrame:
    """Return the top ``k`` books in the stored ``collection`` for each query, ranked by description similarity."""
    query_df = spark.range(1, numPartitions=1).select(
        explode(array_distinct(lit(list(queries)))).alias("id")
    )
    hits = _open_collection(spark, output, encoder).search(
        embed(query_df, "id", encoder, "vector"), k, tie_break="seq"
    )
    return hits.select(
        col("query_id").alias("query_text"), "rank", "seq", "title", "author", "score"
    )


def refresh_and_search(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    queries: Sequence[str],
    encoder: Encoder = DEFAULT_ENCODER,
    k: int = TOP_K,
) -> DataFrame:
    """Incrementally index new input, rerun the search, and append the hits to ``searches`` as a new ``stage``."""
    searches = AppendTable(spark, f"{output}/searches")
    stage = searches.notes().get("stage", 0) + 1
    index_books(spark, source, output, encoder=encoder, stage=stage)
    hits = search_books(spark, output, queries=queries, encoder=encoder, k=k)
    searches.append(hits.select(lit(stage).alias("stage"), "*"), notes={"stage": stage})
    return searches.read()


def learn_embeddings(
    spark: SparkSession, source: str, output: str, *, dimension: int = 32
) -> DataFrame:
    """Fit an encoder on the descriptions, save it to ``encoder``, and return each book's embedding."""
    books = read_parquet(spark, source, BOOKS)
    LatentSemanticModel.fit(books, "description", dimension).save(
        spark, f"{output}/encoder"
    )
    encoder = LatentSemanticModel.load(spark, f"{output}/encoder").encoder()
    return embed(books, "description", encoder).select("seq", "author", "embeddings")
