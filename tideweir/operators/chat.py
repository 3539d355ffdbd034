"""Transformations for chat messages and their sentiment predictions.

A chat row has ``seq``, ``topic``, ``room``, ``ts_ns``, ``user_name`` and ``chat_message``. A prediction
references its chat row by room, timestamp and user, and has its own ``seq``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, when

from tideweir.functions.columns import ColumnOrName, to_column
from tideweir.functions.numbers import finite_or_null
from tideweir.functions.times import to_nanos
from tideweir.operators.censoring import Censor
from tideweir.operators.history import CHART_BUCKET_NS, CHART_SPAN, bucket_mean
from tideweir.operators.keyed import lookup
from tideweir.operators.timeline import (
    Timeline,
    overall_max,
    running_count,
    running_sum,
)

DRAFTS = "drafts"
MESSAGES = "messages"
EXTERNAL = "external"
POSITIVE, NEGATIVE = "POSITIVE", "NEGATIVE"
AUTHOR = ("room", "user_name")
MESSAGE_KEY = ("room", "ts_ns", "user_name")


def is_sent() -> Column:
    """Return a predicate matching messages sent in a room or relayed from an external channel."""
    return col("topic").isin(MESSAGES, EXTERNAL)


def signed_sentiment(label: ColumnOrName, score: ColumnOrName) -> Column:
    """Return the confidence ``score`` for a POSITIVE label, and its negation for any other label or null."""
    return when(to_column(label) == POSITIVE, to_column(score)).otherwise(
        0.0 - to_column(score)
    )


def verdicts(scores: DataFrame, topic: str) -> DataFrame:
    """Return the predictions for ``topic`` that have a finite score, with their signed ``sentiment``."""
    valid_scores = scores.where(
        (col("topic") == topic) & finite_or_null("score").isNotNull()
    )
    return valid_scores.select(
        "seq", *MESSAGE_KEY, signed_sentiment("model_label", "score").alias("sentiment")
    )


def attach_sentiment(messages: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add ``score_seq`` and ``sentiment`` from each message's latest prediction, or null if it has none.

    Messages with a null author never match, and unmatched predictions are dropped.
    """
    latest_predictions = (
        predictions.where("user_name IS NOT NULL")
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.max("seq").alias("score_seq"),
            max_by("sentiment", "seq").alias("sentiment"),
        )
    )
    return lookup(messages, latest_predictions, MESSAGE_KEY)


def filter_scored(messages: DataFrame, enabled: Column | bool = True) -> DataFrame:
    """Drop messages with a null sentiment wherever ``enabled`` is true."""
    return messages.where(~lit(enabled) | col("sentiment").isNotNull())


def room_view(chat: DataFrame, scores: DataFrame, censor: Censor) -> DataFrame:
    """Return each room's visible messages: internal ones censored, and external ones uncensored once scored."""
    is_external = col("topic") == EXTERNAL
    visible = (
        censor.apply(
            chat.where(is_sent()), when(~is_external, col("chat_message")), "_censored"
        )
        .withColumn("shown_message", coalesce("_censored", "chat_message"))
        .select("seq", "topic", *MESSAGE_KEY, "shown_message")
    )
    return filter_scored(
        attach_sentiment(visible, verdicts(scores, MESSAGES)), is_external
    ).drop("topic", "score_seq")


def message_history(messages: DataFrame, predictions: DataFrame) -> DataFrame:
    """Deduplicate each room's messages and assign a 1-based ``position`` in timestamp order.

    The deduplication key is room, timestamp and author (null-safe). Each message keeps its latest text and
    earliest profile by ``seq``, and takes its sentiment from the latest prediction, defaulting to 0.
    """
    message_rows = messages.select(
        *MESSAGE_KEY, "seq", "chat_message", "profile_pic", "profile_color"
    )
    score_rows = predictions.select(
        *MESSAGE_KEY, col("seq").alias("score_seq"), "sentiment"
    )
    # Aggregate the union once to avoid two aggregations and a join.
    merged = (
        message_rows.unionByName(score_rows, allowMissingColumns=True)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.min("seq").alias("seq"),
            max_by("chat_message", "seq").alias("chat_message"),
            min_by("profile_pic", "seq").alias("profile_pic"),
            min_by("profile_color", "seq").alias("profile_color"),
            coalesce(max_by("sentiment", "score_seq"), lit(0.0)).alias("sentiment"),
        )
        .where("seq IS NOT NULL")
    )
    numbered = (
        Timeline.of(merged, "room", ["ts_ns", "seq"], like=message_rows)
        .scan(position=running_count())
        .rows
    )
    return numbered.select(
        "room",
        "position",
        "ts_ns",
        "user_name",
        "chat_message",
        "profile_pic",
        "profile_color",
        "sentiment",
    )


def sentiment_chart(
    predictions: DataFrame,
    lookback: timedelta = CHART_SPAN,
    bucket_ns: int = CHART_BUCKET_NS,
) -> DataFrame:
    """Return the ``messages`` count and the mean of the running average sentiment per room and time bucket.

    The output covers each room's most recent ``lookback`` period, but the running average uses its full history.
    """
    recent = (
        Timeline.of(predictions, "room", ["ts_ns", "seq"])
        .scan(
            total=running_sum("sentiment"),
            count=running_count(),
            present_ns=overall_max("ts_ns"),
        )
        .rows.where(col("ts_ns") >= col("present_ns") - to_nanos(lookback))
        .withColumn("average_sentiment", col("total") / col("count"))
    )
    return bucket_mean(
        recent, "room", "average_sentiment", bucket_ns
    ).withColumnRenamed("row_count", "messages")
