"""Queries on a mail server's feed."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tideweir.jobs import mail
from tideweir.operators.row_functions import Record, apply_column, apply_rows
from tideweir.plans.catalog import load, get_table_path
from tideweir.session import new_work_dir

TRAINING_CUTOFFS = {
    "serving_until": datetime(2024, 2, 27, tzinfo=UTC),
    "candidate_until": datetime(2024, 3, 8, tzinfo=UTC),
}


def spam_model_cross_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return an out-of-fold spam prediction for each labelled email."""
    return mail.evaluate_spam_filter(
        spark, get_table_path(tables, "emails"), new_work_dir(spark, "spam-evaluation")
    )


def spam_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Return the accuracy, precision and recall of both spam model types on each of five held-out folds."""
    return mail.compare_spam_models(spark, get_table_path(tables, "emails"))


def spam_retrain_job(spark: SparkSession, tables: str) -> DataFrame:
    """Score the latest labelled emails with the serving and retrained models and report the promotion decision."""
    return mail.retrain_spam_filter(
        spark,
        get_table_path(tables, "emails"),
        new_work_dir(spark, "retraining"),
        **TRAINING_CUTOFFS,
    )


def _email_to_message(email: Record) -> Record:
    return {
        "message_id": str(email["email_id"]),
        "message_body": email["message"] or "",
    }


def to_messages_with_length(emails_df: DataFrame) -> DataFrame:
    """Apply user-defined functions to convert batch or streaming emails to messages and add the body length."""
    messages_df = apply_rows(
        emails_df.select("email_id", "message"),
        _email_to_message,
        "message_id string, message_body string",
    )
    return apply_column(messages_df, "message_body", len, "int", into="body_length")


def user_row_function(spark: SparkSession, tables: str) -> DataFrame:
    """Return each email as a message record with its body length."""
    return to_messages_with_length(load(spark, tables, "emails"))
