"""Sentiment models for chat messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    lit,
    max_by,
    struct,
    tanh,
    when,
)

from tideweir.functions.columns import let, evaluate_once
from tideweir.functions.text import words
from tideweir.models.word_evidence import WordEvidenceModel
from tideweir.operators.chat import (
    MESSAGE_KEY,
    MESSAGES,
    NEGATIVE,
    POSITIVE,
    is_sent,
    signed_sentiment,
)
from tideweir.operators.keyed import lookup

SentimentModel = Callable[[Column], Column]
"""Maps a text column to a struct with a ``label`` and its confidence ``score``."""

# Default English sentiment lexicon, used when no trained model is available.
POSITIVE_WORDS = (
    "amazing awesome best brilliant cool excellent fantastic fine fun glad good great happy helpful like "
    "love lovely nice perfect pleased super thank thanks wonderful"
).split()
NEGATIVE_WORDS = (
    "angry annoying awful bad boring broken disappointed fail failed hate horrible poor sad slow terrible "
    "ugly unhappy upset useless worse worst wrong"
).split()


def from_probability(probability_fn: Callable[[Column], Column]) -> SentimentModel:
    """Build a sentiment model from a function that returns the probability that a text is positive."""

    def to_prediction(probability: Column) -> Column:
        label = when(probability >= 0.5, POSITIVE).otherwise(NEGATIVE)
        return struct(
            label.alias("label"), greatest(probability, 1 - probability).alias("score")
        )

    return lambda text: let(probability_fn(text), to_prediction)


def _lexicon_probability(text: Column) -> Column:
    def add_polarity(acc: Column, word: Column) -> Column:
        return acc + when(word.isin(POSITIVE_WORDS), 1).when(
            word.isin(NEGATIVE_WORDS), -1
        ).otherwise(0)

    return (1 + tanh(aggregate(words(text), lit(0), add_polarity))) / 2


lexicon_model = from_probability(_lexicon_probability)


def classify_sentiment(
    df: DataFrame, text: str, model: SentimentModel = lexicon_model
) -> DataFrame:
    """Add the model's ``label`` and ``score`` and the signed ``sentiment``, dropping rows with null text."""
    scored = df.where(col(text).isNotNull()).withColumn(
        "_verdict", evaluate_once(model(col(text)))
    )
    labelled = scored.select(
        *df.columns,
        "_verdict.label",
        col("_verdict.score").cast("double").alias("score"),
    )
    return labelled.withColumn("sentiment", signed_sentiment("label", "score"))


def training_examples(chat: DataFrame, scores: DataFrame) -> DataFrame:
    """Return sent messages with their latest POSITIVE or NEGATIVE ``verdict``, excluding drafts and their scores."""
    is_labelled = (col("topic") == MESSAGES) & col("model_label").isin(
        POSITIVE, NEGATIVE
    )
    latest_labels = (
        scores.where(is_labelled)
        .groupBy(*MESSAGE_KEY)
        .agg(max_by("model_label", "seq").alias("verdict"))
    )
    sent_messages = chat.where(is_sent()).dropna(subset=["user_name", "chat_message"])
    return lookup(sent_messages, latest_labels, MESSAGE_KEY, "inner").select(
        "chat_message", "verdict"
    )


def train_sentiment_model(chat: DataFrame, scores: DataFrame) -> WordEvidenceModel:
    """Train a classifier on an external model's labels. Wrap the result with `from_probability` to apply it."""
    return WordEvidenceModel.fit(
        training_examples(chat, scores), "chat_message", col("verdict") == POSITIVE
    )
