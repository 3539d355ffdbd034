"""Debounce chat input edits and group them into drafts.

All operations are keyed by room and non-null user name, and ordered by ``ts_ns``, then ``seq``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tideweir.functions.text import stable_uuid
from tideweir.functions.times import to_nanos
from tideweir.operators.chat import AUTHOR, DRAFTS, MESSAGES
from tideweir.operators.keyed import latest_by_key
from tideweir.operators.ordering import IS_NEW, union_with_carried
from tideweir.operators.timeline import (
    Timeline,
    nearest_non_null,
    overall_max,
    lag_value,
    running_max,
    running_sum,
)

QUIET_PERIOD = timedelta(milliseconds=300)
PUBLISHED_SCHEMA = "seq bigint, topic string, room string, user_name string, ts_ns bigint, chat_message string, draft_id string"

_EDIT_COLUMNS = ("seq", *AUTHOR, "ts_ns", "chat_message")


def select_edits_and_sends(chat: DataFrame) -> DataFrame:
    """Filter to edits and sent messages with a non-null user name, and select the columns this module uses."""
    events = chat.where(
        col("topic").isin(DRAFTS, MESSAGES) & col("user_name").isNotNull()
    )
    return events.select("topic", *_EDIT_COLUMNS)


def _mark_echoes(events: DataFrame, quiet_period: timedelta) -> Timeline:
    """Return sent messages and debounced edits, with ``is_echo`` and the sent text not yet echoed (``awaited``)."""
    is_edit = col("topic") == DRAFTS
    passes_debounce = coalesce(
        col("_next_edit_ns") - col("ts_ns") > to_nanos(quiet_period), lit(True)
    )
    matching_send_seq = when(
        is_edit & (col("chat_message") == col("_sent.chat_message")), col("_sent.seq")
    )
    was_echoed = col("_echoed_send").eqNullSafe(col("_sent.seq"))
    return (
        Timeline.of(events, AUTHOR, ["ts_ns", "seq"])
        .scan(
            _next_edit_ns=nearest_non_null(
                when(is_edit, col("ts_ns")), ahead=True, inclusive=False
            ),
            _sent=nearest_non_null(when(~is_edit, struct("seq", "chat_message"))),
        )
        .where(~is_edit | passes_debounce)
        .scan(_echoed_send=nearest_non_null(matching_send_seq, inclusive=False))
        .with_columns(
            is_echo=matching_send_seq.isNotNull() & ~was_echoed,
            awaited=when(
                matching_send_seq.isNull() & ~was_echoed, col("_sent.chat_message")
            ),
        )
    )


def debounce(chat: DataFrame, quiet_period: timedelta = QUIET_PERIOD) -> DataFrame:
    """Return the edits not followed by another edit within ``quiet_period``, excluding echoes.

    An echo is the first debounced edit whose text matches the preceding sent message. It occurs
    when the input box reports the text that was just sent.
    """
    flagged = _mark_echoes(select_edits_and_sends(chat), quiet_period).rows
    return flagged.where((col("topic") == DRAFTS) & ~col("is_echo")).select(
        *_EDIT_COLUMNS
    )


def assign_draft_ids(
    events: DataFrame,
    quiet_period: timedelta = QUIET_PERIOD,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Return sent messages and debounced edits from `select_edits_and_sends`, with ``is_echo`` and ``draft_id``.

    The draft ID is derived from the last event that cleared the input: a sent message or an empty non-echo edit.
    ``carried`` holds the `draft_contexts` of earlier events. Use `published` to select the client-facing rows.
    """
    clears_input = (col("topic") == MESSAGES) | (
        ~col("is_echo") & (col("chat_message") == "")
    )
    flagged = _mark_echoes(
        union_with_carried(
            carried, events.withColumn("draft_id", lit(None).cast("string"))
        ),
        quiet_period,
    )
    with_last_clear = flagged.scan(
        _emptied=nearest_non_null(when(clears_input, struct("seq", "draft_id")))
    )
    draft_id = coalesce("_emptied.draft_id", stable_uuid(*AUTHOR, "_emptied.seq"))
    return with_last_clear.rows.where(IS_NEW).select(
        *events.columns, "is_echo", "awaited", draft_id.alias("draft_id")
    )


def published(draft_events: DataFrame) -> DataFrame:
    """Drop echoes from the output of `assign_draft_ids` and set ``draft_id`` to null for sent messages."""
    draft_id = when(col("topic") == DRAFTS, col("draft_id")).alias("draft_id")
    return draft_events.where(~col("is_echo")).select(
        "seq", "topic", *AUTHOR, "ts_ns", "chat_message", draft_id
    )


def draft_contexts(draft_events: DataFrame) -> DataFrame:
    """Return each author's state as a synthetic sent message with the pending echo text and current draft ID."""
    contexts = draft_events.select(
        "seq", *AUTHOR, "ts_ns", col("awaited").alias("chat_message"), "draft_id"
    )
    return latest_by_key(contexts, AUTHOR, ["ts_ns", "seq"]).withColumn(
        "topic", lit(MESSAGES)
    )


def edits_to_bursts(chat: DataFrame) -> DataFrame:
    """Convert each edit to a single-edit burst. A burst stores its last edit, ``first_ts_ns`` and ``edits`` count."""
    edits = select_edits_and_sends(chat).where(col("topic") == DRAFTS)
    return edits.select(
        *_EDIT_COLUMNS,
        col("ts_ns").alias("first_ts_ns"),
        lit(1).cast("long").alias("edits"),
    )


def merge_bursts(
    bursts: DataFrame, quiet_period: timedelta = QUIET_PERIOD
) -> DataFrame:
    """Merge each author's bursts that overlap or are at most ``quiet_period`` apart.

    The result can be merged with further edits, however late, and does not depend on their arrival order.
    """
    # Negate the start times so that a max scan finds the earliest one.
    negated_start = -col("first_ts_ns")
    is_burst_end = coalesce(
        -col("_later") - col("ts_ns") > to_nanos(quiet_period), lit(True)
    )
    merged_cols = {
        "first_ts_ns": -coalesce("_before._later", "_earliest"),
        "edits": col("_edits") - coalesce("_before._edits", lit(0)),
    }
    return (
        Timeline.of(bursts, AUTHOR, ["ts_ns", "seq"])
        .scan(
            _later=running_max(negated_start, ahead=True, inclusive=False),
            _earliest=overall_max(negated_start),
            _edits=running_sum("edits"),
        )
        .where(is_burst_end)
        .scan(_before=lag_value(struct("_later", "_edits")))
        .rows.withColumns(merged_cols)
        .select(*bursts.columns)
    )


def number_drafts(chat: DataFrame) -> DataFrame:
    """Return edits and sent messages with a 1-based ``draft_no`` per author, which is null for sent messages.

    A new draft starts at the first edit, an edit that follows a sent message, or an edit that clears the input.
    """
    is_edit = col("topic") == DRAFTS
    events = select_edits_and_sends(chat).select(
        "seq",
        *AUTHOR,
        "topic",
        "ts_ns",
        col("chat_message").eqNullSafe("").alias("_is_cleared"),
    )
    starts_draft = is_edit & (col("_is_cleared") | ~coalesce("_after_edit", lit(False)))
    return (
        Timeline.of(events, AUTHOR, ["ts_ns", "seq"])
        .scan(_after_edit=lag_value(is_edit))
        .scan(_drafts=running_sum(starts_draft.cast("int")))
        .rows.select(
            "seq", *AUTHOR, "topic", when(is_edit, col("_drafts")).alias("draft_no")
        )
    )
