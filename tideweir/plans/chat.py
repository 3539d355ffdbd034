"""Queries on chat messages: moderation, sentiment and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tideweir.jobs import chat
from tideweir.operators.censoring import Censor
from tideweir.operators.chat import (
    MESSAGE_KEY,
    MESSAGES,
    is_sent,
    message_history,
    sentiment_chart,
    verdicts,
)
from tideweir.operators.frames import pack_frames, unpack_frames
from tideweir.operators.history import CHART_SPAN, select_history
from tideweir.operators.ordering import sort_by_key_and_order, running_mean
from tideweir.operators.shaping import merge_topics
from tideweir.plans.catalog import load, get_table_path
from tideweir.session import spread, new_work_dir
from tideweir.sources.topics import read_topic
from tideweir.sources.word_lists import read_word_list

_EVENTS_TABLE = "chat_events"
_SCORES_TABLE = "chat_scores"
_WORD_LIST_TABLE = "word_list"


def _load_message_sentiments(spark: SparkSession, tables: str) -> DataFrame:
    return verdicts(load(spark, tables, _SCORES_TABLE), MESSAGES)


def word_list_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the banned terms in list order."""
    return read_word_list(spark, get_table_path(tables, _WORD_LIST_TABLE))


def chat_censor(spark: SparkSession, tables: str) -> DataFrame:
    """Mask banned terms in all chat messages, including drafts."""
    censor = Censor(word_list_load(spark, tables))
    censored_df = censor.apply(
        spread(load(spark, tables, _EVENTS_TABLE)), "chat_message", "censored_message"
    )
    is_changed = ~col("censored_message").eqNullSafe(col("chat_message"))
    return censored_df.select("seq", "censored_message", is_changed.alias("changed"))


def chat_sentiment_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream sent messages, censor them, score them with a trained model and add the room's mean sentiment."""
    events_path, word_list_path, scores_path = (
        get_table_path(tables, name)
        for name in (_EVENTS_TABLE, _WORD_LIST_TABLE, _SCORES_TABLE)
    )
    return chat.censor_and_score(
        spark,
        events_path,
        word_list_path,
        new_work_dir(spark, "sentiment"),
        scores=scores_path,
    )


def chat_room_view_job(spark: SparkSession, tables: str) -> DataFrame:
    """Build each room's view from its own censored messages and the external messages that have been scored."""
    input_paths = [
        get_table_path(tables, name)
        for name in (_EVENTS_TABLE, _SCORES_TABLE, _WORD_LIST_TABLE)
    ]
    return chat.build_room_view(spark, *input_paths, new_work_dir(spark, "room-view"))


def chat_fan_out(spark: SparkSession, tables: str) -> DataFrame:
    """Route chat events to the draft and message outputs and return the union of both."""
    routed_df = merge_topics(
        chat.route_chat(
            spark, get_table_path(tables, _EVENTS_TABLE), new_work_dir(spark, "routes")
        ),
        "output",
    )
    return routed_df.select(
        "seq", "output", "stream_id", "parents", "ts_ns", "user_name", "chat_message"
    )


def chat_room_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Union chat events and scores into one feed, suffixing score topics with ``_sentiment``."""
    scores_df = load(spark, tables, _SCORES_TABLE).withColumn(
        "topic", concat("topic", lit("_sentiment"))
    )
    return merge_topics(
        {"chat": load(spark, tables, _EVENTS_TABLE), "scores": scores_df}, "source"
    )


def chat_frames_pack(spark: SparkSession, tables: str) -> DataFrame:
    """Pack chat events into 200-millisecond frames of parallel arrays per topic and room."""
    return pack_frames(
        load(spark, tables, _EVENTS_TABLE), chat.CHAT_STREAM_KEY, chat.FRAME_ARRAYS
    )


def chat_frames_pack_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Build the same frames as `chat_frames_pack` with a streaming query."""
    return chat.buffer_chat(
        spark, get_table_path(tables, _EVENTS_TABLE), new_work_dir(spark, "chat-frames")
    )


def chat_frames_publish_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish chat events to a topic as JSON parameter frames and return each with its unpacked row count."""
    return chat.publish_frames(
        spark,
        get_table_path(tables, _EVENTS_TABLE),
        new_work_dir(spark, "published-frames"),
    )


def chat_frames_unpack(spark: SparkSession, tables: str) -> DataFrame:
    """Unpack archived chat frames into one row per timestamp."""
    return unpack_frames(
        read_topic(spark, get_table_path(tables, "topic_messages"), "chat_frames"),
        numbers={"sentiment": "sentiment"},
        strings={"chat_message": "chat-message"},
        tags={"user_name": "name", "user_role": "role"},
    )


def chat_running_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Return each message sentiment score with the room's running mean in event-time order."""
    sentiments_df = _load_message_sentiments(spark, tables)
    running_mean_df = running_mean(
        sentiments_df, "room", ["ts_ns", "seq"], "sentiment", into="average_sentiment"
    )
    return running_mean_df.select(
        "seq", "room", "ts_ns", "sentiment", "average_sentiment"
    )


def chat_running_sentiment_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each message sentiment score with the room's running count and mean in arrival order."""
    return chat.average_sentiment(
        spark,
        get_table_path(tables, _SCORES_TABLE),
        new_work_dir(spark, "average-sentiment"),
    )


def chat_sentiment_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return chart data for each room's running sentiment over its last five minutes."""
    return sentiment_chart(_load_message_sentiments(spark, tables))


def chat_message_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each room's messages in time order, merging duplicate rows."""
    messages_df = load(spark, tables, _EVENTS_TABLE).where(col("topic") == MESSAGES)
    return message_history(messages_df, _load_message_sentiments(spark, tables))


def chat_transcript(spark: SparkSession, tables: str) -> DataFrame:
    """Return all sent messages sorted by room and time for transcript export."""
    sent_df = (
        load(spark, tables, _EVENTS_TABLE)
        .where(is_sent())
        .select("seq", *MESSAGE_KEY, "chat_message")
    )
    return sort_by_key_and_order(sent_df, "room", ["ts_ns", "seq"])


def chat_recent_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Return customer messages from each room's last five minutes of activity."""
    tags = {"topic": MESSAGES, "user_role": "Customer"}
    recent_df = select_history(
        load(spark, tables, _EVENTS_TABLE), "room", lookback=CHART_SPAN, tags=tags
    )
    return recent_df.select("seq", *MESSAGE_KEY, "chat_message")


def chat_attach_sentiment_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Join each sent message to its latest sentiment score, if any, reading both inputs as streams."""
    output_dir = new_work_dir(spark, "matched-sentiment")
    return chat.match_sentiment(
        spark,
        get_table_path(tables, _EVENTS_TABLE),
        get_table_path(tables, _SCORES_TABLE),
        output_dir,
    )


def chat_sentiment_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train a sentiment model on the scored messages and use it to score every draft."""
    output_dir = new_work_dir(spark, "sentiment-model")
    return chat.learn_and_score_drafts(
        spark,
        get_table_path(tables, _EVENTS_TABLE),
        get_table_path(tables, _SCORES_TABLE),
        output_dir,
    )
