"""A binary text classifier that trains in one pass: naive Bayes over hashed words.

Training is a grouped count. Words are hashed into `BUCKETS` buckets, so the size of the counts
and the model is independent of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    count,
    explode,
    floor,
    lit,
    log2,
)

from tideweir.functions.columns import ColumnOrName, to_column
from tideweir.functions.text import word_buckets
from tideweir.functions.vectors import flatten_lists
from tideweir.sinks.tables import KeyedTable

BUCKETS = 1 << 18

# This feature is added to every text. Its counts are the class sizes and its weight is the prior.
_BIAS_FEATURE = BUCKETS


def _features(text: ColumnOrName) -> Column:
    return array_append(array_distinct(word_buckets(text, BUCKETS)), _BIAS_FEATURE)


def count_words(
    examples: DataFrame,
    text: str,
    is_positive: Column,
    fold: ColumnOrName | None = None,
    num_folds: int = 1,
) -> np.ndarray:
    """Return document frequencies indexed by fold, class (0 or 1) and feature.

    Duplicate counts are log-scaled. Otherwise one mass mailing would make all of its words, even common
    ones, strong predictors of its class.
    """
    group_cols = [
        (lit(0) if fold is None else to_column(fold)).alias("fold"),
        is_positive.cast("int").alias("label"),
    ]
    doc_freq = (
        examples.groupBy(*group_cols, text)
        .agg((1 + floor(log2(count("*")))).alias("weight"))
        .select("fold", "label", "weight", explode(_features(text)).alias("feature"))
        .groupBy("fold", "label", "feature")
        .agg(F.sum("weight").alias("count"))
        .toArrow()
    )
    counts = np.zeros((num_folds, 2, BUCKETS + 1))
    counts[
        tuple(doc_freq[name].to_numpy() for name in ("fold", "label", "feature"))
    ] = doc_freq["count"].to_numpy()
    return counts


def compute_weights(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log-odds contribution from counts indexed by class and feature.

    Each weight is shrunk towards 0 by its standard error. Otherwise noise from the many rare words
    in a long text would outweigh the few informative ones.
    """
    class_sizes = counts[:, _BIAS_FEATURE] + 1
    prior = np.log(class_sizes[1] / class_sizes[0])
    smoothed = counts + 2 * (class_sizes / class_sizes.sum())[:, None]
    log_ratios = np.log(smoothed[1] / smoothed[0]) - prior
    weights = np.sign(log_ratios) * np.maximum(
        np.abs(log_ratios) - np.sqrt((1 / smoothed).sum(axis=0)), 0
    )
    weights[_BIAS_FEATURE] = prior
    return weights


def predict_probability(
    text: ColumnOrName, weights: np.ndarray, model_id: Column
) -> Column:
    """Return the probability of class 1 using row ``model_id`` of the weight matrix (2 MB per row)."""
    broadcast = SparkSession.active().sparkContext.broadcast(weights)

    @arrow_udf("double")
    def score(features: pa.Array, model_ids: pa.Array) -> pa.Array:
        row_indices, buckets = flatten_lists(features)
        log_odds = np.bincount(
            row_indices,
            broadcast.value[model_ids.to_numpy()[row_indices], buckets],
            len(features),
        )
        return pa.array((1 + np.tanh(log_odds / 2)) / 2)

    return score(_features(text), model_id)


@dataclass(frozen=True, eq=False)
class WordEvidenceModel:
    """A callable naive Bayes model that returns the probability of class 1. Null text is treated as empty."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, text: str, is_positive: Column
    ) -> WordEvidenceModel:
        return cls(compute_weights(count_words(examples, text, is_positive)[0]))

    def __call__(self, text: ColumnOrName) -> Column:
        return predict_probability(text, self.weights[None], lit(0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the non-zero weights as a new version of the table at ``path``."""
        features = np.flatnonzero(self.weights)
        weights_df = spark.createDataFrame(
            pa.table({"feature": features, "weight": self.weights[features]})
        )
        KeyedTable(spark, path, "feature").replace(weights_df.coalesce(1))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return KeyedTable(spark, path, "feature").is_written()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordEvidenceModel:
        stored = KeyedTable(spark, path, "feature").read().toArrow()
        return cls(
            np.bincount(
                stored["feature"].to_numpy(), stored["weight"].to_numpy(), BUCKETS + 1
            )
        )
