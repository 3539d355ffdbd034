"""Toxicity classifier that uses counterfactual logit pairing to reduce identity term bias.

Based on Garg, Perot, Limtiaco, Taly, Chi and Beutel, "Counterfactual fairness in text classification through
robustness" (2019). Abuse often names its target, so a standard classifier learns that mentioning a group is
abusive. To counter this, each labelled sentence with an identity term is paired with counterfactuals about
other groups, and the squared logit difference within each pair is added to the loss.

Features are words and word stems, with sparse, non-negative weights. A document is scored by its most toxic
passage, so weak signals that are far apart do not accumulate. A small length correction is subtracted to
account for taking the maximum over many passages. Scoring is map-only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, when, xxhash64

from tideweir.llm.batches import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    slices,
    filter_with_arrow,
    sanitize_text,
    with_arrow_columns,
)
from tideweir.llm.counterfactuals import (
    IDENTITY_TERMS,
    NON_WORD_PATTERN,
    generate_counterfactuals,
)
from tideweir.llm.learning import (
    SparseRows,
    labelled_texts,
    log_losses,
    minimise,
    sigmoid,
)
from tideweir.llm.words import Words, split_words
from tideweir.session import cached

THRESHOLD = 0.3
PASSAGE_WORDS = 256

_STEM_LENGTHS = (4, 5, 6, 7)
# Critical value of the likelihood-ratio test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
_STEM_COVERAGE_THRESHOLD = 0.9
_SPARSITY_PENALTY = 0.1
_MIN_WEIGHT = 0.01
# Prior on the intercept: about 2% of documents are toxic.
_PRIOR_LOG_ODDS, _PRIOR_STRENGTH = -4.0, 0.5


@dataclass(frozen=True)
class ToxicityModel:
    cues: Sequence[str]
    """Feature names: lowercase words and stems. Stems end in a hyphen."""
    weights: np.ndarray
    offset: float

    def score(
        self, docs: DataFrame, text_column: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add ``score`` (toxicity probability of the full text) and ``predicted`` (1 if ``score >= threshold``).

        Null or empty text gets the minimum score. All rows are kept, identical texts get identical scores,
        and existing columns with the output names are overwritten.
        """
        scored_df = with_arrow_columns(
            docs,
            [sanitize_text(text_column)],
            "score double",
            lambda texts: [self.chances(texts)],
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def keep(
        self, docs: DataFrame, text_column: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        return filter_with_arrow(
            docs,
            [sanitize_text(text_column)],
            lambda texts: self.chances(texts) < threshold,
        )

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, using passages of `PASSAGE_WORDS` words with 50% overlap."""
        words = _alphanumeric_words(split_words(texts))
        indices = _feature_indices(words, self.cues)
        passages, text_indices = _extract_passages(words, (indices >= 0).any(axis=0))
        max_scores = np.zeros(len(texts))
        np.maximum.at(
            max_scores,
            text_indices,
            _to_sparse_matrix(*_count_features(passages, indices), len(self.cues))
            @ self.weights,
        )
        length_correction = np.log(np.maximum(words.counts / PASSAGE_WORDS, 1)) / 2
        return sigmoid(np.maximum(max_scores - length_correction, 0) + self.offset)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    *,
    id_column: str = "doc_id",
    text: str = "text",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    max_labelled: int = 40_000,
    max_pairs: int = 100_000,
) -> ToxicityModel:
    """Train a model from ``labels`` (1 toxic, 0 non-toxic) for a subset of ``docs``, using only text features.

    The model is fitted on at most ``max_labelled`` labelled documents and ``max_pairs`` counterfactual sentence
    pairs, using the features that are significant in that sample. ``fairness`` is the weight of the mean squared
    logit difference within pairs relative to the mean log loss; 0 disables the fairness penalty.

    Null labels and labels without a matching document are ignored, and near-duplicate texts count once.
    If there are no labels, the model classifies every document as non-toxic.
    """
    labelled_df = labelled_texts(
        docs, labels, col(label_column).cast("int") > 0, id_column, text, max_labelled
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    with cached(labelled_df.repartition(num_partitions, "digest")) as sample_df:
        features = _select_features(sample_df)
        examples = _with_features(sample_df, "text", features).drop("id").toArrow()
        examples = examples.sort_by([("digest", "ascending"), ("label", "ascending")])
        pairs_df = generate_counterfactuals(sample_df, identity_terms).distinct()
        pairs_df = pairs_df.orderBy(xxhash64("sentence", "swapped")).limit(max_pairs)
        pairs = _with_features(
            _with_features(pairs_df, "sentence", features), "swapped", features
        ).toArrow()

    def build_matrix(table: pa.Table, prefix: str) -> SparseRows:
        return _to_sparse_matrix(
            table[f"{prefix}_cues"], table[f"{prefix}_counts"], len(features)
        )

    targets = examples["label"].to_numpy().astype(float)
    pair_weight = fairness * len(examples) / max(len(pairs), 1)
    sentences = build_matrix(pairs, "sentence")
    swapped = build_matrix(pairs, "swapped")
    weights, intercept = _fit(
        build_matrix(examples, "text"), targets, sentences, swapped, pair_weight
    )
    selected_indices = np.flatnonzero(weights > _MIN_WEIGHT)
    return ToxicityModel(
        [features[i] for i in selected_indices], weights[selected_indices], intercept
    )


def _fit(
    examples: SparseRows,
    targets: np.ndarray,
    sentences: SparseRows,
    swapped: SparseRows,
    pair_weight: float,
) -> tuple[np.ndarray, float]:
    """Fit the logistic regression and return its weights and intercept.

    Each weight is the square of a parameter, which keeps it non-negative and makes its L1 penalty smooth.
    The first pass selects features, with a penalty that scales with the support of spurious features. The
    second refits the selected features with less shrinkage (Meinshausen, "Relaxed lasso", 2007).
    """

    def objective(l1_strength: float, params: np.ndarray) -> tuple[float, np.ndarray]:
        intercept_shift = params[0]
        sqrt_weights = params[1:]
        weights = sqrt_weights**2
        logits = examples @ weights + _PRIOR_LOG_ODDS + intercept_shift
        logit_diffs = sentences @ weights - swapped @ weights
        residuals = sigmoid(logits) - targets
        penalty = (
            pair_weight * (logit_diffs @ logit_diffs)
            + l1_strength * weights.sum()
            + _PRIOR_STRENGTH * intercept_shift**2 / 2
        )
        weight_grad = (
            residuals @ examples
            + 2 * pair_weight * (logit_diffs @ sentences - logit_diffs @ swapped)
            + l1_strength
        )
        gradient = np.append(
            residuals.sum() + _PRIOR_STRENGTH * intercept_shift,
            2 * sqrt_weights * weight_grad,
        )
        return log_losses(logits, targets).sum() + penalty, gradient

    is_selected = np.ones(examples.shape[1], bool)
    for l1_strength in (
        _SPARSITY_PENALTY * np.sqrt(1 + targets.sum()),
        _SPARSITY_PENALTY,
    ):
        # Unselected features start at 0, where their gradient is zero, so they stay at 0.
        fitted_params = minimise(
            partial(objective, l1_strength),
            np.append(0.0, 0.1 * is_selected),
            steps=1_000,
        )
        is_selected = fitted_params[1:] ** 2 > _MIN_WEIGHT
    return fitted_params[1:] ** 2, float(_PRIOR_LOG_ODDS + fitted_params[0])


def _alphanumeric_words(words: Words) -> Words:
    """Split words into lowercase alphanumeric tokens."""
    return words.expand(
        pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), NON_WORD_PATTERN)
    )


def _distinct_words(texts: pa.Array) -> Words:
    return _alphanumeric_words(split_words(texts).distinct()[0]).distinct()[0]


def _extract_passages(
    words: Words, has_feature: np.ndarray
) -> tuple[Words, np.ndarray]:
    """Return each passage's distinct ``has_feature`` words and its text index, omitting passages with no such words."""
    positions = np.flatnonzero(has_feature[words.codes])
    text_indices = words.owners()[has_feature[words.codes]]
    first_passage_keys = text_indices << 32 | (
        positions - lengths_to_offsets(words.counts)[text_indices]
    ) // (PASSAGE_WORDS // 2)
    passage_keys = np.concatenate([first_passage_keys, first_passage_keys + 1])
    unique_keys, counts = np.unique(passage_keys, return_counts=True)
    return (
        Words(
            words.vocabulary,
            np.tile(words.codes[positions], 2)[np.argsort(passage_keys)],
            counts,
        ).distinct()[0],
        unique_keys >> 32,
    )


def _extract_features(words: pa.Array) -> list[pa.Array]:
    """Return the words plus one array per stem length. A stem is null unless the word exceeds that length."""
    lengths = pc.utf8_length(words)
    hyphen = pa.scalar("-", words.type)
    separator = pa.scalar("", words.type)
    stems = [
        pc.if_else(
            pc.greater(lengths, size), pc.utf8_slice_codeunits(words, 0, size), None
        )
        for size in _STEM_LENGTHS
    ]
    return [
        words,
        *[pc.binary_join_element_wise(stem, hyphen, separator) for stem in stems],
    ]


def _feature_indices(words: Words, features: Sequence[str]) -> np.ndarray:
    """Return the index into ``features`` for each feature type and vocabulary word, or -1 if there is no match."""
    value_set = pa.array(features, words.vocabulary.type)
    return np.array(
        [
            pc.index_in(candidates, value_set).fill_null(-1).to_numpy()
            for candidates in _extract_features(words.vocabulary)
        ]
    )


def _count_features(words: Words, feature_indices: np.ndarray) -> list[pa.ListArray]:
    """Return each text's feature indices and the number of its distinct ``words`` that match each feature."""
    text_indices = words.owners()
    packed_keys = [
        text_indices[indices >= 0] << 32 | indices[indices >= 0]
        for indices in feature_indices[:, words.codes]
    ]
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    lengths = np.bincount(unique_keys >> 32, minlength=len(words.counts))
    return [
        to_list_array(unique_keys.astype(np.int32), lengths),
        to_list_array(counts.astype(np.int32), lengths),
    ]


def _with_features(df: DataFrame, column: str, features: Sequence[str]) -> DataFrame:
    def featurize(texts: pa.Array) -> list[pa.ListArray]:
        words = _distinct_words(texts)
        return _count_features(words, _feature_indices(words, features))

    return with_arrow_columns(
        df,
        [col(column)],
        f"{column}_cues array<int>, {column}_counts array<int>",
        featurize,
    ).drop(column)


def _to_sparse_matrix(
    indices: pa.Array | pa.ChunkedArray,
    counts: pa.Array | pa.ChunkedArray,
    num_features: int,
) -> SparseRows:
    values = np.sqrt(pc.list_flatten(counts).to_numpy())
    return SparseRows(
        list_lengths(indices), pc.list_flatten(indices).to_numpy(), num_features, values
    )


def _select_features(sample_df: DataFrame) -> list[str]:
    """Select significant features that occur in toxic documents at more than twice the non-toxic rate.

    A stem is dropped if a longer stem or a word covers nearly all of its toxic documents, since it would
    only add false positives on unrelated words with the same prefix.
    """

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            words = _distinct_words(chunk["text"])
            is_toxic = chunk["label"].to_numpy(zero_copy_only=False)
            for candidates in _extract_features(words.vocabulary):
                features = words.expand(
                    to_list_array(candidates, np.ones(len(candidates), np.int64))
                ).distinct()[0]
                doc_counts = np.bincount(features.codes)
                toxic_counts = np.bincount(
                    features.codes[is_toxic[features.owners()]],
                    minlength=len(doc_counts),
                )
                yield pa.record_batch(
                    {
                        "cue": features.vocabulary,
                        "toxic": toxic_counts,
                        "harmless": doc_counts - toxic_counts,
                    }
                )

    label_counts = dict(sample_df.groupBy("label").count().collect())
    total_toxic = label_counts.get(True, 0)
    total_harmless = label_counts.get(False, 0)
    partial_counts_df = sample_df.select("text", "label").mapInArrow(
        count_by_label, "cue string, toxic long, harmless long"
    )
    counts_df = partial_counts_df.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    )
    toxic = col("toxic")
    harmless = col("harmless")
    alt_log_likelihood = _log_likelihood(toxic, harmless) + _log_likelihood(
        total_toxic - toxic, total_harmless - harmless
    )
    g_statistic = 2 * (
        alt_log_likelihood - _log_likelihood(lit(total_toxic), lit(total_harmless))
    )
    significant_df = counts_df.where(
        (toxic * total_harmless > 2 * harmless * total_toxic)
        & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
    )
    support = dict(significant_df.select("cue", "toxic").collect())
    stem_pairs = [
        (f"{feature[:size]}-", feature)
        for feature in support
        for size in _STEM_LENGTHS
        if size < len(feature.rstrip("-"))
    ]
    return sorted(
        set(support)
        - {
            stem
            for stem, feature in stem_pairs
            if support[feature] >= _STEM_COVERAGE_THRESHOLD * support.get(stem, 0)
        }
    )


def _log_likelihood(count_a: Column, count_b: Column) -> Column:
    """Return the log-likelihood of two class counts under their maximum-likelihood proportions."""
    return sum(
        when(count > 0, count * log(count / (count_a + count_b))).otherwise(0.0)
        for count in (count_a, count_b)
    )
