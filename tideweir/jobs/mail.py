"""Jobs that flag spam and maintain the keyed table ``mail``."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tideweir.functions.numbers import score_flag
from tideweir.functions.times import to_utc, utc_date
from tideweir.models.spam import (
    FOLDS,
    SpamModel,
    apply_predictions,
    balanced_metrics,
    cross_validate,
    cross_validate_pipeline,
    precision_recall_by_fold,
    select_labelled_emails,
    predict_spam,
    train_spam_model,
    train_spam_pipeline,
    unseen,
    with_spam_score,
)
from tideweir.models.word_evidence import WordEvidenceModel
from tideweir.operators.messages import encode_messages
from tideweir.operators.shaping import merge_topics
from tideweir.session import cached
from tideweir.sinks.tables import AppendTable, KeyedTable
from tideweir.sinks.topics import TopicFolder
from tideweir.sources.files import read_csv, read_parquet, stream_files
from tideweir.sources.schemas import EMAILS
from tideweir.streaming.runner import RUN_ONCE, MicroBatch, RunOptions, run_stream

_MAIL_SCHEMA = (
    f"{EMAILS}, spam_score double, spam_flag int, inferred_at_ms bigint, date date"
)
_REPORT_SCHEMA = """
    model string, folder string, trained_until timestamp, training_rows bigint, emails bigint, accuracy double,
    precision double, recall double, in_service boolean
"""

log = logging.getLogger(__name__)


def _open_mail_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/mail", ["date", "email_id"], _MAIL_SCHEMA, divided_by="date"
    )


def _filter_new_emails(emails: DataFrame, mail_table: KeyedTable) -> DataFrame:
    """Return distinct emails not yet stored. Duplicates share a timestamp, so only matching dates are scanned."""
    emails = emails.withColumn("date", utc_date("received_at"))
    existing = mail_table.rows_for(emails)
    return (
        emails if existing is None else emails.join(existing, "email_id", "left_anti")
    ).distinct()


def train_spam_filter(spark: SparkSession, source: str, output: str) -> None:
    """Train a spam model on labelled emails from CSV files and save it as the latest version of ``model``."""
    train_spam_model(read_csv(spark, source, EMAILS, multiLine="true")).save(
        spark, f"{output}/model"
    )


def flag_spam(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    model: SpamModel | None = None,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Score new emails from a CSV stream, publish their flags to the ``predictions`` topic, and upsert into ``mail``.

    If ``model`` is omitted, load the active model from `retrain_spam_filter`, falling back to the one saved by
    `train_spam_filter`. If neither exists, the latter is first trained on ``source``.
    """
    model = model or load_active_model(spark, output)
    if model is None:
        if not WordEvidenceModel.is_saved(spark, f"{output}/model"):
            train_spam_filter(spark, source, output)
        model = WordEvidenceModel.load(spark, f"{output}/model")
    topic = TopicFolder(spark, f"{output}/predictions")
    mail_table = _open_mail_table(spark, output)

    def score_batch(batch: MicroBatch) -> None:
        emails = batch.keep(_filter_new_emails(batch.rows, mail_table))
        predictions = batch.keep(predict_spam(emails, model))
        topic.publish(encode_messages(predictions, "email_id"), "email_id", batch.token)
        mail_table.upsert(apply_predictions(emails, predictions), batch.token)

    emails = stream_files(
        spark, source, EMAILS, options.files_per_batch, "csv", multiLine="true"
    )
    run_stream(emails, score_batch, f"{output}/checkpoint", options)
    return mail_table.read().drop("date")


def write_back_flags(
    spark: SparkSession, source: str, predictions: str, output: str
) -> DataFrame:
    """Insert new emails from ``source`` into ``mail``, then update the flags of those scored in ``predictions``.

    ``predictions`` is a Parquet table with one ``spam_score`` per ``email_id``. Unmatched emails are left unchanged.
    """
    mail_table = _open_mail_table(spark, output)
    mail_table.upsert(
        _filter_new_emails(read_parquet(spark, source, EMAILS), mail_table)
    )
    scores = read_parquet(spark, predictions, "email_id bigint, spam_score double")
    mail_table.upsert(
        apply_predictions(
            mail_table.read(),
            scores.withColumn("spam_flag", score_flag("spam_score")),
            "inner",
        )
    )
    return mail_table.read().drop("date")


def evaluate_spam_filter(
    spark: SparkSession, source: str, output: str, *, folds: int = FOLDS
) -> DataFrame:
    """Write cross-validated spam scores to ``held_out``, and log precision and recall and store them in ``quality``."""
    held_out = KeyedTable(spark, f"{output}/held_out", "email_id")
    metrics = KeyedTable(spark, f"{output}/quality", "fold")
    held_out.replace(cross_validate(read_parquet(spark, source, EMAILS), folds))
    metrics.replace(precision_recall_by_fold(held_out.read()))
    overall = metrics.read().where("fold IS NULL").first()
    if overall is not None:
        log.info(
            "%d held-out emails: precision %s, recall %s",
            overall.emails,
            overall.precision,
            overall.recall,
        )
    return held_out.read()


def compare_spam_models(
    spark: SparkSession, source: str, *, folds: int = FOLDS
) -> DataFrame:
    """Evaluate the single-pass spam model and logistic regression on the same cross-validation folds."""
    with cached(select_labelled_emails(read_parquet(spark, source, EMAILS))) as emails:
        scored = {
            "word_evidence": cross_validate(emails, folds),
            "regression": cross_validate_pipeline(emails, folds),
        }
    return balanced_metrics(merge_topics(scored, "model"), ["model", "fold"])


def retrain_spam_filter(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    serving_until: datetime,
    candidate_until: datetime,
) -> DataFrame:
    """Train serving and candidate models on all labelled emails before their cutoffs, and activate the better one.

    Both are saved under ``models``, reloaded, and evaluated on later emails whose text neither has seen.
    A single write to ``report`` appends a row per model and records which one `flag_spam` loads. The candidate
    is promoted only if its accuracy is strictly higher. Returns both models' scores and the best model's flags.
    """
    emails = read_parquet(spark, source, EMAILS)
    run_dir = f"models/{uuid.uuid4().hex}"
    cutoffs = {"serving": to_utc(serving_until), "candidate": to_utc(candidate_until)}
    is_before_cutoff = col("received_at") < max(cutoffs.values())
    scored = unseen(emails.where(~is_before_cutoff), emails.where(is_before_cutoff))
    metadata = {}
    for name, cutoff in cutoffs.items():
        training_emails = emails.where(col("received_at") < cutoff)
        model_path = f"{output}/{run_dir}/{name}"
        train_spam_pipeline(training_emails).save(model_path)
        scored = with_spam_score(
            scored, PipelineModel.load(model_path), f"{name}_score"
        )
        row_count = select_labelled_emails(training_emails).agg(
            count("*").alias("training_rows")
        )
        metadata[name] = row_count.withColumns(
            {"folder": lit(f"{run_dir}/{name}"), "trained_until": lit(cutoff)}
        )

    scores = KeyedTable(spark, f"{output}/{run_dir}/held_out", "email_id")
    scores.replace(scored.drop("message"))
    flags = {
        name: scores.read().withColumn("spam_flag", score_flag(f"{name}_score"))
        for name in cutoffs
    }
    with cached(balanced_metrics(merge_topics(flags, "model"), "model")) as metrics:
        accuracy = dict(metrics.select("model", "accuracy").collect())
        best_model = (
            "candidate"
            if accuracy.get("candidate", 0) > accuracy.get("serving", 0)
            else "serving"
        )
        report = merge_topics(metadata, "model").join(metrics, "model", "left")
        report = report.withColumn("in_service", col("model") == best_model)
        AppendTable(spark, f"{output}/report", _REPORT_SCHEMA).append(
            report, notes={"in_service": f"{run_dir}/{best_model}"}
        )
    log.info("the %s model is in service; accuracies: %s", best_model, accuracy)
    return flags[best_model].select(
        *scores.schema.names,
        lit(best_model == "candidate").alias("promoted"),
        "spam_flag",
    )


def load_active_model(spark: SparkSession, output: str) -> PipelineModel | None:
    """Load the model selected by the latest `retrain_spam_filter` run, or return None if it has never run."""
    model_dir = AppendTable(spark, f"{output}/report").notes().get("in_service")
    return None if model_dir is None else PipelineModel.load(f"{output}/{model_dir}")
