"""Queries on message drafts: edits, typing sessions and draft sentiment (mood)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideweir.jobs import chat
from tideweir.operators import typing_activity
from tideweir.operators.drafts import debounce, number_drafts
from tideweir.plans.catalog import load, get_table_path
from tideweir.session import new_work_dir

_EVENTS_TABLE = "chat_events"


def _load_draft_moods(spark: SparkSession, tables: str) -> DataFrame:
    return typing_activity.extract_draft_moods(load(spark, tables, "chat_scores"))


def _load_spans_with_moods(spark: SparkSession, tables: str) -> DataFrame:
    return typing_activity.build_typing_spans(
        load(spark, tables, _EVENTS_TABLE), _load_draft_moods(spark, tables)
    )


def draft_debounce(spark: SparkSession, tables: str) -> DataFrame:
    """Return the last edit of each typing burst, excluding edits that duplicate a just-sent message."""
    return debounce(load(spark, tables, _EVENTS_TABLE))


def draft_debounce_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Debounce the chat stream to one row per burst of edits."""
    return chat.settle_drafts(
        spark, get_table_path(tables, _EVENTS_TABLE), new_work_dir(spark, "bursts")
    )


def draft_publish_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return the messages and debounced drafts (with IDs) that clients publish for a stream of edits and sends."""
    return chat.publish_drafts(
        spark,
        get_table_path(tables, _EVENTS_TABLE),
        new_work_dir(spark, "published-drafts"),
    )


def draft_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return all edit and send events, assigning a draft number to each edit."""
    return number_drafts(load(spark, tables, _EVENTS_TABLE))


def typing_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize typing activity per room and user."""
    return typing_activity.typing_sessions(load(spark, tables, _EVENTS_TABLE))


def typing_sessions_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize typing activity with a streaming query."""
    return chat.track_typing(
        spark, get_table_path(tables, _EVENTS_TABLE), new_work_dir(spark, "typing")
    )


def typing_sessions_late_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return typing sessions and late rows, allowing one second of lateness per room."""
    return chat.track_typing_strictly(
        spark,
        get_table_path(tables, _EVENTS_TABLE),
        new_work_dir(spark, "strict-typing"),
    )


def typing_mood_live_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-second counts and moods of each room's typing users from the event and score streams."""
    input_paths = [
        get_table_path(tables, name) for name in (_EVENTS_TABLE, "chat_scores")
    ]
    return chat.keep_mood_panel(spark, *input_paths, new_work_dir(spark, "mood-panel"))


def typing_session_mood(spark: SparkSession, tables: str) -> DataFrame:
    """Return each typing session with its latest mood score."""
    return typing_activity.aggregate_session_moods(
        _load_spans_with_moods(spark, tables)
    )


def typing_mood_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Flag the users in each room who ever had a positive mood while typing, and those who had a negative one."""
    return typing_activity.compute_mood_flags(_load_spans_with_moods(spark, tables))


def typing_mood_counts_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate distinct user counts per room for positive and for negative drafts."""
    return typing_activity.estimate_mood_counts(_load_draft_moods(spark, tables))


def typing_mood_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Group typing users into positive, neutral and negative mood bands per room and second."""
    return typing_activity.aggregate_mood_bands(
        typing_activity.sample_active_typists(_load_spans_with_moods(spark, tables))
    )


def typing_mood_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean mood of typing users per room and second."""
    return typing_activity.compute_mean_mood(
        typing_activity.sample_active_typists(_load_spans_with_moods(spark, tables))
    )


def typing_banner(spark: SparkSession, tables: str) -> DataFrame:
    """Build the typing indicator text per room and second."""
    spans_df = typing_activity.build_typing_spans(load(spark, tables, _EVENTS_TABLE))
    return typing_activity.build_typing_banners(
        typing_activity.sample_active_typists(spans_df)
    )
