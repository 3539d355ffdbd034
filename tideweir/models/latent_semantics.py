"""A text encoder trained on the input corpus using latent semantic analysis (Deerwester et al., 1990).

Each text is represented by its distinct hashed words, IDF-weighted and L2-normalised. The encoder projects
it onto the top singular vectors of the document-term matrix, computed by randomised subspace iteration
(Halko, Martinsson and Tropp, 2011). Each iteration makes one pass over the corpus, and the size of the
result collected to the driver is bounded regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_append, array_distinct, arrow_udf, explode

from tideweir.functions.columns import ColumnOrName
from tideweir.functions.text import has_words, word_buckets
from tideweir.functions.vectors import (
    flatten_lists,
    from_matrix,
    to_matrix,
    normalize_rows,
)
from tideweir.models.encoders import Encoder
from tideweir.session import cached
from tideweir.sinks.tables import KeyedTable

BUCKETS = 1 << 15

_OVERSAMPLING_DIMENSIONS = 16


def _word_set(text: ColumnOrName) -> Column:
    return array_distinct(word_buckets(text, BUCKETS))


def _sparse_matmul(
    row_indices: np.ndarray, col_indices: np.ndarray, vectors: np.ndarray, num_rows: int
) -> np.ndarray:
    """Multiply a sparse binary matrix, given in coordinate (COO) format, by each of ``vectors``."""
    return np.array(
        [np.bincount(row_indices, vector[col_indices], num_rows) for vector in vectors]
    )


@dataclass(frozen=True, eq=False)
class LatentSemanticModel:
    """An LSA model. ``loadings`` has one row per output dimension and one column per hash bucket."""

    loadings: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, text_col: str, dimension: int = 32, iterations: int = 2
    ) -> LatentSemanticModel:
        """Fit on deduplicated texts, so that repeated boilerplate cannot dominate the first component."""
        with cached(
            df.where(has_words(text_col))
            .select(_word_set(text_col).alias("words"))
            .distinct()
        ) as word_sets:
            idf = _compute_idf(word_sets)
            basis = np.random.default_rng(0).normal(
                size=(dimension + _OVERSAMPLING_DIMENSIONS, BUCKETS)
            )
            for _ in range(iterations):
                product = _multiply_by_covariance(word_sets, idf, basis)
                components, variances, _ = np.linalg.svd(product.T, full_matrices=False)
                basis = np.ascontiguousarray(components.T)
        # Scale by standard deviation so that the few components that separate topics outweigh those that fit noise.
        return cls(basis[:dimension] * np.sqrt(variances[:dimension, None]) * idf)

    def encoder(self) -> Encoder:
        """Return an encoder that produces unit vectors, or a zero vector if all words are out of vocabulary."""

        def encode(text: Column) -> Column:
            broadcast_loadings = SparkSession.active().sparkContext.broadcast(
                self.loadings
            )

            @arrow_udf("array<float>")
            def project(word_sets: pa.Array) -> pa.Array:
                row_indices, bucket_indices = flatten_lists(word_sets)
                vectors = _sparse_matmul(
                    row_indices,
                    bucket_indices,
                    broadcast_loadings.value,
                    len(word_sets),
                ).T
                return from_matrix(normalize_rows(vectors).astype(np.float32))

            return project(_word_set(text))

        return Encoder(len(self.loadings), encode)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the loadings of buckets seen in training as a new version of the table at ``path``."""
        buckets = np.flatnonzero(self.loadings.any(axis=0))
        df = spark.createDataFrame(
            pa.table(
                {"bucket": buckets, "loadings": from_matrix(self.loadings.T[buckets])}
            )
        )
        KeyedTable(spark, path, "bucket").replace(
            df, notes={"dimension": len(self.loadings)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LatentSemanticModel:
        table = KeyedTable(spark, path, "bucket")
        stored = table.read().toArrow()
        loadings = np.zeros((table.notes()["dimension"], BUCKETS))
        if len(stored):
            loadings[:, stored["bucket"].to_numpy()] = to_matrix(stored["loadings"]).T
        return cls(loadings)


def _compute_idf(word_sets: DataFrame) -> np.ndarray:
    """Return the inverse document frequency of each bucket, or 0 for unused buckets."""
    with_sentinel = array_append("words", BUCKETS)
    bucket_counts = (
        word_sets.select(explode(with_sentinel).alias("bucket"))
        .groupBy("bucket")
        .count()
        .toArrow()
    )
    counts = np.bincount(
        bucket_counts["bucket"].to_numpy(),
        bucket_counts["count"].to_numpy(),
        BUCKETS + 1,
    )
    doc_freq = counts[:BUCKETS]
    num_docs = counts[BUCKETS]
    return np.where(doc_freq > 0, np.log((num_docs + 1) / np.maximum(doc_freq, 1)), 0)


def _multiply_by_covariance(
    word_sets: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return ``basis @ A.T @ A``, where ``A`` has one IDF-weighted, L2-normalised row per text."""
    broadcast_weights = word_sets.sparkSession.sparkContext.broadcast(
        (idf, basis * idf)
    )
    columns = [f"direction_{index}" for index in range(len(basis))]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, weighted_basis = broadcast_weights.value
        total = np.zeros_like(weighted_basis)
        for batch in batches:
            row_indices, bucket_indices = flatten_lists(batch["words"])
            squared_norms = np.bincount(row_indices, weights[bucket_indices] ** 2)
            projections = _sparse_matmul(
                row_indices, bucket_indices, weighted_basis, len(batch)
            )
            total += _sparse_matmul(
                bucket_indices, row_indices, projections / squared_norms, BUCKETS
            )
        nonzero_buckets = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *total[:, nonzero_buckets]], ["bucket", *columns]
        )

    partials = word_sets.mapInArrow(
        multiply, ", ".join(["bucket bigint", *[f"{name} double" for name in columns]])
    )
    buckets, *sums = partials.groupBy("bucket").sum(*columns).toArrow().columns
    broadcast_weights.unpersist()
    product = np.zeros_like(basis)
    product[:, buckets.to_numpy()] = [column.to_numpy() for column in sums]
    return product * idf
