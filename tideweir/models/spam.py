"""Spam model training, evaluation and inference. Emails have ``email_id``, ``message`` and ``spam_label``."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    sha2,
    try_divide,
    xxhash64,
)

from tideweir.functions.columns import Names, to_name_list
from tideweir.functions.numbers import score_flag
from tideweir.functions.times import processing_time, to_epoch
from tideweir.models.text_pipeline import fit_text_pipeline, with_probability
from tideweir.models.word_evidence import (
    WordEvidenceModel,
    count_words,
    predict_probability,
    compute_weights,
)
from tideweir.operators.keyed import lookup
from tideweir.operators.shaping import with_defaults

SpamModel = Callable[[Column], Column]
"""Maps a text column to a score between 0 and 1."""

FOLDS = 5


def select_labelled_emails(emails: DataFrame) -> DataFrame:
    """Return distinct emails labelled 0 or 1, replacing null messages with empty strings."""
    labelled = emails.where(col("spam_label").isin(0, 1)).select(
        "email_id", "message", "spam_label"
    )
    return with_defaults(labelled, {"message": ""}).distinct()


def train_spam_model(emails: DataFrame) -> WordEvidenceModel:
    return WordEvidenceModel.fit(
        select_labelled_emails(emails), "message", col("spam_label") == 1
    )


def train_spam_pipeline(emails: DataFrame) -> PipelineModel:
    """Train a logistic regression pipeline.

    It is slower to train than `train_spam_model`, but fits word weights jointly and scores in the JVM.
    """
    return fit_text_pipeline(
        select_labelled_emails(emails), "message", col("spam_label") == 1
    )


def with_spam_score(
    emails: DataFrame, model: SpamModel | PipelineModel, output_col: str = "spam_score"
) -> DataFrame:
    """Score each ``message`` in a batch or streaming DataFrame. Null messages are treated as empty."""
    if isinstance(model, PipelineModel):
        return with_probability(emails, "message", model, output_col)
    return emails.withColumn(
        output_col, model(coalesce("message", lit(""))).cast("double")
    )


def predict_spam(
    emails: DataFrame, model: SpamModel | PipelineModel, now: datetime | None = None
) -> DataFrame:
    """Return each email's ``spam_score``, ``spam_flag`` and ``inferred_at_ms``, without the message body."""
    scored = with_spam_score(emails.select("email_id", "message"), model).drop(
        "message"
    )
    return scored.withColumns(
        {
            "spam_flag": score_flag("spam_score"),
            "inferred_at_ms": to_epoch(processing_time(now), "ms"),
        }
    )


def apply_predictions(
    emails: DataFrame, predictions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join predictions on ``email_id`` and overwrite labels with ``spam_flag``. Unscored emails keep their label."""
    stale_cols = set(predictions.columns) - {"email_id"}
    joined = emails.drop(*stale_cols).join(predictions, "email_id", how)
    return joined.withColumn("spam_label", coalesce("spam_flag", "spam_label"))


def cross_validate(emails: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Score each labelled email with a model trained on the other folds.

    The ``fold`` is assigned by message hash, so duplicate bodies cannot leak between training and test sets.
    Counts are additive, so one pass trains all models: each uses the total minus its held-out fold.
    """
    with_folds = _assign_folds(emails, num_folds)
    counts = count_words(
        with_folds, "message", col("spam_label") == 1, "fold", num_folds
    )
    weights = np.array(
        [
            compute_weights(training_counts)
            for training_counts in counts.sum(axis=0) - counts
        ]
    )
    scored = with_folds.withColumn(
        "spam_score", predict_probability("message", weights, col("fold"))
    ).drop("message")
    return scored.withColumn("spam_flag", score_flag("spam_score"))


def cross_validate_pipeline(emails: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Cross-validate `train_spam_pipeline` on the same folds as `cross_validate`."""
    with_folds = _assign_folds(emails, num_folds)
    fold_predictions = []
    for fold in range(num_folds):
        model = train_spam_pipeline(with_folds.where(col("fold") != fold))
        fold_predictions.append(
            with_spam_score(with_folds.where(col("fold") == fold), model).drop(
                "message"
            )
        )
    return reduce(DataFrame.unionByName, fold_predictions).withColumn(
        "spam_flag", score_flag("spam_score")
    )


def _assign_folds(df: DataFrame, num_folds: int) -> DataFrame:
    return select_labelled_emails(df).withColumn(
        "fold", pmod(xxhash64("message"), lit(num_folds)).cast("int")
    )


def unseen(emails: DataFrame, training: DataFrame) -> DataFrame:
    """Return the labelled emails whose message does not appear in any labelled email in ``training``."""
    digest = sha2("message", 256).alias("digest")
    seen = select_labelled_emails(training).select(digest).distinct()
    return lookup(
        select_labelled_emails(emails).select("*", digest), seen, "digest", "left_anti"
    ).drop("digest")


def balanced_metrics(scored: DataFrame, group_cols: Names) -> DataFrame:
    """Compute the ``emails`` count, balanced ``accuracy``, ``precision`` and ``recall`` for each group."""
    is_spam = col("spam_label") == 1
    is_flagged = col("spam_flag") == 1
    num_spam, num_ham, tp, tn = map(
        count_if, (is_spam, ~is_spam, is_spam & is_flagged, ~is_spam & ~is_flagged)
    )
    # Divide the integer counts only once, so that rounding cannot make equal accuracies compare unequal.
    accuracy = coalesce(
        try_divide(tp * num_ham + tn * num_spam, 2 * num_spam * num_ham),
        (tp + tn) / count("*"),
    )
    return scored.groupBy(*to_name_list(group_cols)).agg(
        count("*").alias("emails"),
        accuracy.alias("accuracy"),
        try_divide(tp, count_if(is_flagged)).alias("precision"),
        try_divide(tp, num_spam).alias("recall"),
    )


def precision_recall_by_fold(scored: DataFrame) -> DataFrame:
    """Compute ``precision`` and ``recall`` per fold. The row with a null fold holds the overall metrics."""
    true_positives = F.sum(col("spam_flag") * col("spam_label"))
    return scored.rollup("fold").agg(
        count("*").alias("emails"),
        try_divide(true_positives, F.sum("spam_flag")).alias("precision"),
        try_divide(true_positives, F.sum("spam_label")).alias("recall"),
    )
