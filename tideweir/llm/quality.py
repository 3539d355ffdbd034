"""A document quality classifier trained with co-training.

Based on Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998). One classifier
uses text content and the other uses page metadata. In each round, each passes its most confident predictions
over the whole corpus to the other as pseudo-labels. Both are calibrated on held-out labelled documents,
and their log-odds are then combined.

Training extracts features once per text (about 100 bytes each) and reuses them to score the corpus.
Scoring other documents is map-only.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tideweir.functions.columns import record
from tideweir.llm.batches import filter_with_arrow, sanitize_text, with_arrow_columns
from tideweir.llm.learning import fit_logistic, labelled_sample, log_losses, sigmoid
from tideweir.llm.quality_views import (
    content_features,
    describe_content,
    describe_page,
    page_features,
)
from tideweir.llm.staging import staging
from tideweir.session import truncate_lineage

MAX_BROADCAST_REJECTS = 1_000_000

_SCORES = "content_score double, page_score double, quality_score double"
_FEATURES = {"content": content_features, "page": page_features}
_TEACHER_OF = {"content": "page", "page": "content"}
_RIDGE = {"content": 0.3, "page": 3.0}
_CALIBRATION_RIDGE = 2.0
_CALIBRATE_ON_ONE_IN = 4
_PSEUDO_LABEL_WEIGHT = 0.25
_TOLERATED_LOSS = 1.1


class ViewClassifier(NamedTuple):
    """A calibrated linear classifier for one feature view."""

    name: str
    weights: np.ndarray
    offset: float
    loss: float
    """Log loss on the calibration set."""
    pseudo_labels: int
    """Number of pseudo-labels accepted from the other view."""

    def log_odds(self, features: pa.Array) -> np.ndarray:
        return _FEATURES[self.name](features) @ self.weights + self.offset


@dataclass(frozen=True)
class QualityModel:
    content: ViewClassifier
    page: ViewClassifier
    prior_log_odds: float
    metadata: Sequence[str]

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``content_score``, ``page_score`` and the combined ``quality_score``, each a probability of high quality.

        Null text is scored as an empty string. All rows are kept, identical rows get identical scores,
        and existing columns with the same names are overwritten.
        """
        return with_arrow_columns(
            docs, self._inputs(docs, text), _SCORES, self._text_chances
        )

    def keep(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter ``docs`` to rows with a ``quality_score`` of at least ``threshold``, leaving the columns unchanged."""
        return filter_with_arrow(
            docs,
            self._inputs(docs, text),
            lambda *inputs: self._text_chances(*inputs)[2] >= threshold,
        )

    def chances(self, contents: pa.Array, pages: pa.Array) -> list[np.ndarray]:
        """Return the content, page and combined probabilities from precomputed features."""
        content_logits = self.content.log_odds(contents)
        page_logits = self.page.log_odds(pages)
        # Both views include the prior, so subtract it once to avoid double counting.
        return [
            sigmoid(logits).round(9)
            for logits in (
                content_logits,
                page_logits,
                content_logits + page_logits - self.prior_log_odds,
            )
        ]

    def _inputs(self, docs: DataFrame, text: str) -> list:
        return [
            sanitize_text(text),
            describe_page(docs, self.metadata, sanitize_text(text)),
        ]

    def _text_chances(self, texts: pa.Array, pages: pa.Array) -> list[np.ndarray]:
        return self.chances(describe_content(texts), pages)


@dataclass(frozen=True)
class TrainedCorpus:
    """A model and its training corpus, which can be scored without recomputing text features."""

    model: QualityModel
    docs: DataFrame
    descriptions: DataFrame
    id_column: str
    text: str

    def scores(self) -> DataFrame:
        """Return the id and `QualityModel.score` scores of every row, including duplicates and rows with null ids."""
        scored_df = with_arrow_columns(
            self.descriptions,
            [col(view) for view in _FEATURES],
            _SCORES,
            self.model.chances,
        )
        return truncate_lineage(
            scored_df.drop("digest", *_FEATURES).withColumnRenamed("id", self.id_column)
        )

    def keep(self, threshold: float = 0.5) -> DataFrame:
        """Return the same rows as `QualityModel.keep`. Rows with duplicate or null ids are evaluated independently.

        Up to `MAX_BROADCAST_REJECTS` rejected rows are broadcast, as two hashes each; larger sets use a shuffle join.
        """
        feature_columns = [col(view) for view in _FEATURES]
        hash_names = [f"hash_{uuid.uuid4().hex}" for _ in range(2)]
        model = self.model
        rejected_df = filter_with_arrow(
            self.descriptions,
            feature_columns,
            lambda *features: model.chances(*features)[2] < threshold,
        )
        rejected_df = truncate_lineage(
            rejected_df.select("digest", xxhash64("id", "page"))
            .distinct()
            .toDF(*hash_names)
        )
        lookup_df = (
            broadcast(rejected_df)
            if rejected_df.count() <= MAX_BROADCAST_REJECTS
            else rejected_df
        )
        clean_text = sanitize_text(self.text)
        id_page_hash = xxhash64(
            self.id_column, describe_page(self.docs, model.metadata, clean_text)
        )
        return self.docs.join(
            lookup_df,
            (xxhash64(clean_text) == lookup_df[0]) & (id_page_hash == lookup_df[1]),
            "left_anti",
        )


def co_train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", **settings: Any
) -> QualityModel:
    """Run `co_training` and return only the model, for scoring other documents."""
    with co_training(docs, labels, label, **settings) as corpus:
        return corpus.model


@contextmanager
def co_training(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    id_column: str = "doc_id",
    text: str = "text",
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    max_labelled: int = 20_000,
    exchanges: int = 3,
    labels_per_exchange: int = 2_000,
    confidence: float = 0.95,
) -> Iterator[TrainedCorpus]:
    """Co-train on ``docs``, using ``labels`` (1 good, 0 bad) for a subset and treating the rest as unlabelled.

    Features are staged until the context exits. Results obtained from the corpus inside it remain valid afterwards.

    The models are fitted on at most ``max_labelled`` labelled documents. In each of the ``exchanges`` rounds,
    a view proposes up to ``labels_per_exchange`` pseudo-labels with a probability of at least ``confidence``.
    The other view rejects them if they increase its calibration loss beyond the tolerance.

    Null labels and labels with no matching document are ignored, and duplicate texts count once. Without
    any labels, every document scores 0.5.
    """
    clean_text = sanitize_text(text)
    input_df = docs.select(
        col(id_column),
        xxhash64(clean_text),
        clean_text,
        describe_page(docs, metadata, clean_text),
    )
    input_df = input_df.toDF("id", "digest", "text", "page")
    features_df = with_arrow_columns(
        input_df,
        [col("text")],
        "content binary",
        lambda texts: [describe_content(texts)],
    )
    labels_df = labels.select(
        col(id_column).alias("id"), (col(label).cast("int") > 0).alias("label")
    )

    with staging(docs.sparkSession, "co-training") as stage:
        corpus_df = stage(features_df.drop("text"))
        sample = (
            labelled_sample(corpus_df, labels_df, max_labelled)
            .select("digest", "label", *_FEATURES)
            .toArrow()
        )
        sample = sample.sort_by([("digest", "ascending"), ("label", "ascending")])
        positive_rate = (_targets(sample).sum() + 1) / (len(sample) + 2)
        prior = math.log(positive_rate / (1 - positive_rate))
        accepted_labels = dict.fromkeys(_FEATURES, sample.slice(0, 0))
        classifiers = {
            name: _fit_view(name, sample, accepted_labels[name], prior)
            for name in _FEATURES
        }
        used_digests = sample["digest"].to_numpy()
        for _ in range(exchanges):
            candidates = _select_pseudo_labels(
                corpus_df,
                classifiers,
                used_digests,
                confidence,
                labels_per_exchange,
                positive_rate,
            )
            if not len(candidates):
                break
            used_digests = np.union1d(used_digests, candidates["digest"].to_numpy())
            for name, teacher in _TEACHER_OF.items():
                new_labels = candidates.filter(
                    pc.equal(candidates["view"], teacher)
                ).select(sample.column_names)
                combined_labels = pa.concat_tables(
                    [accepted_labels[name], new_labels], promote_options="permissive"
                )
                retrained = (
                    _fit_view(name, sample, combined_labels, prior)
                    if len(new_labels)
                    else classifiers[name]
                )
                if retrained.loss <= _TOLERATED_LOSS * classifiers[name].loss:
                    classifiers[name], accepted_labels[name] = (
                        retrained,
                        combined_labels,
                    )
        model = QualityModel(
            classifiers["content"], classifiers["page"], prior, tuple(metadata)
        )
        yield TrainedCorpus(model, docs, corpus_df, id_column, text)


def _targets(rows: pa.Table) -> np.ndarray:
    return rows["label"].to_numpy().astype(float)


def _fit_view(
    name: str, sample: pa.Table, pseudo_labelled: pa.Table, prior: float
) -> ViewClassifier:
    """Fit logistic regression on the training split and pseudo-labels, then Platt scaling on the held-out split."""
    is_held_out = sample["digest"].to_numpy() % _CALIBRATE_ON_ONE_IN == 0
    labelled = sample.filter(~is_held_out)
    held_out = sample.filter(is_held_out)
    train_rows = pa.concat_tables(
        [labelled, pseudo_labelled], promote_options="permissive"
    )
    sample_weights = np.repeat(
        [1.0, _PSEUDO_LABEL_WEIGHT], [len(labelled), len(pseudo_labelled)]
    )
    weights = fit_logistic(
        _FEATURES[name](train_rows[name]),
        _targets(train_rows),
        _RIDGE[name],
        sample_weights,
        prior,
    )

    raw_scores = _FEATURES[name](held_out[name]) @ weights
    design_matrix = np.stack([raw_scores, np.ones(len(raw_scores))], axis=1)
    slope_delta, intercept = fit_logistic(
        design_matrix,
        _targets(held_out),
        _CALIBRATION_RIDGE,
        baseline=prior + raw_scores,
    )
    loss = log_losses(
        prior + intercept + (1 + slope_delta) * raw_scores, _targets(held_out)
    ).sum()
    return ViewClassifier(
        name,
        (1 + slope_delta) * weights,
        prior + intercept,
        float(loss),
        len(pseudo_labelled),
    )


def _select_pseudo_labels(
    corpus_df: DataFrame,
    classifiers: Mapping[str, ViewClassifier],
    used_digests: np.ndarray,
    confidence: float,
    limit: int,
    positive_rate: float,
) -> pa.Table:
    """Select up to ``limit`` confident pseudo-labels per view from unused documents, using the labelled class ratio.

    The corpus is hashed into one bucket per requested label, and each bucket yields its most confident prediction.
    Unlike a global top-k, this distributes the work across all tasks and selects a duplicated text only once.
    """

    def score_batch(contents: pa.Array, pages: pa.Array, digests: pa.Array) -> list:
        return [
            classifiers["content"].log_odds(contents),
            classifiers["page"].log_odds(pages),
            np.isin(digests.to_numpy(), used_digests),
        ]

    inputs = [col("content"), col("page"), col("digest")]
    scored_df = with_arrow_columns(
        corpus_df,
        inputs,
        "content_odds double, page_odds double, is_used boolean",
        score_batch,
    )
    predictions = array(
        *[
            record(view=lit(name), log_odds=F.round(f"{name}_odds", 6))
            for name in classifiers
        ]
    )
    candidates_df = scored_df.where(~col("is_used")).select(
        "id", "digest", *_FEATURES, inline(predictions)
    )
    candidates_df = candidates_df.where(
        F.abs("log_odds") >= math.log(confidence / (1 - confidence))
    )
    num_positive_buckets = max(1, min(limit - 1, round(limit * positive_rate)))
    is_positive = col("log_odds") > 0
    bucket = pmod(
        "digest",
        when(is_positive, num_positive_buckets).otherwise(
            max(1, limit - num_positive_buckets)
        ),
    )
    most_confident = max_by(
        struct("digest", *_FEATURES), struct(F.abs("log_odds"), "digest", "id")
    )
    selected_df = candidates_df.groupBy("view", is_positive.alias("label"), bucket).agg(
        most_confident.alias("best")
    )
    return (
        selected_df.select("view", "label", "best.*")
        .toArrow()
        .sort_by([("digest", "ascending"), ("label", "ascending")])
    )
