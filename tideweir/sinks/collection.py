"""A persisted vector collection for cosine similarity search."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tideweir.functions.columns import Names
from tideweir.functions.vectors import is_valid_vector, norm
from tideweir.operators.keyed import latest_by_key, lookup
from tideweir.operators.search import TOP_K, similarity_search
from tideweir.sinks.tables import KeyedTable


class VectorCollection:
    """A table keyed by ``doc_uuid`` that holds a ``payload``, fixed-dimension ``embeddings`` and their ``norm``.

    ``payload`` defines the extra columns in DDL. Rows are deduplicated by ID, keeping the highest values of
    the ``newest_by`` payload columns regardless of arrival order. ``recreate`` truncates the collection
    and increments ``generation``, which signals any stream writing to it to restart from the beginning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimension: int,
        payload: str,
        newest_by: Names,
        *,
        recreate: bool = False,
    ):
        self.dimension = dimension
        self._newest_by = newest_by
        schema = f"doc_uuid string, {payload}, embeddings array<float>, norm double"
        self._table = KeyedTable(spark, path, "doc_uuid", schema)
        metadata = self._table.notes() or {"dimension": dimension, "generation": 0}
        self.generation = metadata["generation"] + recreate
        self._notes = {"dimension": dimension, "generation": self.generation}
        if recreate:
            self._table.replace(self.read().limit(0), notes=self._notes)
        elif metadata["dimension"] != dimension:
            raise ValueError(
                f"{path} holds vectors of length {metadata['dimension']}, not {dimension}"
            )

    def upsert(self, documents: DataFrame, token: str | None = None) -> None:
        """Upsert ``documents``. Invalid ones (see `refused`) are skipped and never overwrite existing rows."""
        valid_documents = documents.where(self._is_valid()).withColumn(
            "norm", norm("embeddings")
        )
        deduplicate = partial(latest_by_key, key="doc_uuid", order=self._newest_by)
        self._table.merge(
            valid_documents.select(*self._table.schema.names),
            deduplicate,
            token,
            self._notes,
        )

    def refused(self, documents: DataFrame) -> DataFrame:
        """Return documents with a null ID or a vector that has the wrong dimension, a non-finite value or all zeros."""
        return documents.where(~self._is_valid())

    def read(self) -> DataFrame:
        return self._table.read()

    def search(
        self, queries: DataFrame, k: int = TOP_K, tie_break: str = "doc_uuid"
    ) -> DataFrame:
        """Return the top ``k`` documents per query (``id``, ``vector``), with ``rank``, ``score`` and payload.

        Equal scores are ordered by the ``tie_break`` column, which must be unique per document.
        """
        documents = self.read()
        vectors = documents.select(
            col(tie_break).alias("id"), col("embeddings").alias("vector")
        )
        hits = similarity_search(
            vectors,
            queries.where(is_valid_vector("vector", self.dimension)),
            self.dimension,
            k,
        )
        payloads = documents.drop("embeddings", "norm")
        return lookup(
            hits.withColumnRenamed("hit_id", tie_break), payloads, tie_break, "inner"
        )

    def _is_valid(self) -> Column:
        return col("doc_uuid").isNotNull() & is_valid_vector(
            "embeddings", self.dimension
        )
