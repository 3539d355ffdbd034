"""Shared classifier utilities: bounded sampling of labelled documents and fitting of small linear models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, min_by, row_number, struct, xxhash64

from tideweir.llm.batches import lengths_to_offsets, sanitize_text, with_arrow_columns
from tideweir.llm.words import shingle_sets

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_SHINGLE_WORDS = 5
_LBFGS_HISTORY_SIZE = 10
_MAX_BACKTRACKING_STEPS = 30


def hash_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample: the ``limit`` rows with the smallest hash of ``key``.

    A hash threshold first filters to about twice that many. Otherwise every task would send ``limit`` rows
    to a single reducer.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    candidates_df = df.where(xxhash64(key) / 2.0**64 + 0.5 <= fraction)
    return candidates_df.orderBy(xxhash64(key), *df.columns).limit(limit)


def labelled_sample(df: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows of ``df`` (``id``, ``digest``) joined to ``labels`` (``id``, ``label``).

    Null ids and labels are ignored. Rows are deduplicated by digest and label so that heavily duplicated
    content does not bias a model. Only the sampled ids are broadcast; for other rows, only ids are shuffled.
    """
    return _deduplicate_by_digest(_with_sampled_labels(df, labels, limit))


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    id_column: str,
    text: str,
    limit: int,
) -> DataFrame:
    """Sample full texts as in `labelled_sample`, using a MinHash digest to also remove most near-duplicates."""
    texts_df = docs.select(col(id_column), sanitize_text(text)).toDF("id", "text")
    sampled_df = _with_sampled_labels(
        texts_df, labels.select(col(id_column), label).toDF("id", "label"), limit
    )
    return _drop_near_duplicates(sampled_df)


def stratified_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    id_column: str,
    text: str,
    limit: int,
    max_labels: int,
) -> tuple[DataFrame, dict[str, float]]:
    """Return a `labelled_texts` sample stratified by label, and the sampling fraction of each label (as a string).

    ``limit`` is split equally between the labels, and the unused quota of rare labels is redistributed. Each label
    gets at least one document, even if that exceeds ``limit``. More than ``max_labels`` labels raise a ValueError.
    """
    texts_df = docs.select(col(id_column), sanitize_text(text)).toDF("id", "text")
    matched_labels = _matching_labels(
        texts_df,
        labels.select(col(id_column), label.cast("string")).toDF("id", "label"),
    )
    label_counts = (
        matched_labels.groupBy("label")
        .count()
        .orderBy("count", "label")
        .limit(max_labels + 1)
        .toArrow()
    )
    if len(label_counts) > max_labels:
        raise ValueError(
            f"there are over {max_labels} different labels; group them into broader ones"
        )
    counts = label_counts["count"].to_numpy()
    quotas = np.zeros_like(counts)
    for i, count in enumerate(counts):
        quotas[i] = min(count, max(1, limit // (len(counts) - i)))
        limit -= quotas[i]

    quotas_df = docs.sparkSession.createDataFrame(
        label_counts.append_column("quota", pa.array(quotas))
    )
    # As in `hash_sample`, pre-filter by hash so that a skewed label does not send all its rows to one task.
    fraction = (2 * col("quota") + 100) / col("count")
    candidates_df = matched_labels.join(broadcast(quotas_df), "label").where(
        xxhash64("id") / 2.0**64 + 0.5 <= fraction
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(xxhash64("id"), "id"))
    sampled_df = (
        candidates_df.withColumn("rank", rank)
        .where(col("rank") <= col("quota"))
        .select("id", "label")
    )
    sampling_fractions = dict(
        zip(label_counts["label"].to_pylist(), (quotas / counts).tolist())
    )
    return (
        _drop_near_duplicates(texts_df.join(broadcast(sampled_df), "id")),
        sampling_fractions,
    )


def _matching_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        labels.select("id", "label")
        .dropna()
        .join(df.select("id"), "id", "left_semi")
        .distinct()
    )


def _with_sampled_labels(df: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    return df.join(
        broadcast(hash_sample(_matching_labels(df, labels), "id", limit)), "id"
    )


def _drop_near_duplicates(df: DataFrame) -> DataFrame:
    def compute_minhash(texts: pa.Array) -> list:
        hashes, sizes = shingle_sets(texts, _SHINGLE_WORDS)
        return [
            np.append(hashes.view(np.int64), 0)[lengths_to_offsets(sizes)[:-1]]
            * (sizes > 0)
        ]

    return _deduplicate_by_digest(
        with_arrow_columns(df, [col("text")], "digest long", compute_minhash)
    )


def _deduplicate_by_digest(df: DataFrame) -> DataFrame:
    payload = struct(*df.drop("digest", "label").columns)
    deduplicated_df = df.groupBy("digest", "label").agg(
        min_by(payload, "id").alias("first")
    )
    return deduplicated_df.select("digest", "label", "first.*")


class SparseRows:
    """A sparse matrix that supports ``matrix @ weights`` and ``residuals @ matrix`` like a dense array."""

    __array_ufunc__ = None

    def __init__(
        self,
        row_lengths: np.ndarray,
        columns: np.ndarray,
        num_columns: int,
        values: np.ndarray | float = 1.0,
    ):
        self.shape = (len(row_lengths), num_columns)
        self._rows = np.repeat(np.arange(len(row_lengths)), row_lengths)
        self._columns = columns
        self._values = values

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, weights[self._columns] * self._values, self.shape[0]
        ).astype(float)

    def __rmatmul__(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, residuals[self._rows] * self._values, self.shape[1]
        ).astype(float)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def log_losses(log_odds: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, log_odds) - targets * log_odds


def fit_logistic(
    features: np.ndarray | SparseRows,
    targets: np.ndarray,
    ridge: float,
    sample_weight: np.ndarray | float = 1.0,
    baseline: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights, modelling the log-odds as ``baseline + features @ weights``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = baseline + features @ weights
        loss = (
            np.sum(sample_weight * log_losses(log_odds, targets))
            + ridge * (weights @ weights) / 2
        )
        return (
            loss,
            (sample_weight * (sigmoid(log_odds) - targets)) @ features
            + ridge * weights,
        )

    return minimise(objective, np.zeros(features.shape[1]))


def minimise(
    objective: Objective, x0: np.ndarray, steps: int = 300, tolerance: float = 1e-7
) -> np.ndarray:
    """Find a local minimum using L-BFGS with backtracking line search.

    ``objective`` must be smooth and return its value and gradient.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        step = -_newton_step(gradient, history)
        for _ in range(_MAX_BACKTRACKING_STEPS):
            next_value, next_gradient = objective(x + step)
            if next_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            return x
        if value - next_value <= tolerance * max(abs(value), 1.0):
            return x + step
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        x = x + step
        value = next_value
        gradient = next_gradient
    return x


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history`` (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(float(np.linalg.norm(gradient)), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
