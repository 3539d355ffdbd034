"""Encoders that convert text into fixed-length embedding vectors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tideweir.functions.columns import evaluate_once
from tideweir.functions.text import has_words, word_buckets
from tideweir.functions.vectors import flatten_lists, from_matrix, is_valid_vector
from tideweir.operators.search import TOP_K, similarity_search
from tideweir.session import spread


@dataclass(frozen=True)
class Encoder:
    """``encode`` maps a text column to an ``array<float>`` column with ``dimension`` entries."""

    dimension: int
    encode: Callable[[Column], Column]


def hashing_encoder(dimension: int = 384) -> Encoder:
    """Create a feature-hashing word count encoder. It needs no training and captures word overlap, not semantics."""

    def encode(text: Column) -> Column:
        @arrow_udf("array<float>")
        def count_buckets(buckets: pa.Array) -> pa.Array:
            row_indices, bucket_ids = flatten_lists(buckets)
            counts = np.bincount(
                row_indices * dimension + bucket_ids, minlength=len(buckets) * dimension
            )
            return from_matrix(counts.reshape(-1, dimension).astype(np.float32))

        return count_buckets(word_buckets(text, dimension))

    return Encoder(dimension, encode)


DEFAULT_ENCODER = hashing_encoder()


def embed(
    df: DataFrame,
    text_column: str,
    encoder: Encoder = DEFAULT_ENCODER,
    output_column: str = "embeddings",
) -> DataFrame:
    """Add an embedding of the full text as ``output_column``, dropping rows whose text has no letters or digits."""
    vector = encoder.encode(col(text_column)).cast("array<float>")
    return spread(df.where(has_words(text_column))).withColumn(
        output_column, evaluate_once(vector)
    )


def search_texts(
    documents: DataFrame,
    queries: DataFrame,
    encoder: Encoder = DEFAULT_ENCODER,
    k: int = TOP_K,
) -> DataFrame:
    """Embed two DataFrames of ``id`` and ``text`` with the same encoder and run `similarity_search` on them."""

    def vectorize(df: DataFrame) -> DataFrame:
        return embed(df, "text", encoder, "vector").where(
            is_valid_vector("vector", encoder.dimension)
        )

    return similarity_search(
        vectorize(documents), vectorize(queries), encoder.dimension, k
    )
