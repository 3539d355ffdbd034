"""Typing sessions and the sentiment of typing users in chat rooms.

A draft opens or extends its author's session. The session ends ``timeout`` after its last draft,
or earlier when the author's message arrives, and covers ``[start, end)``. A *mood* is the signed,
non-zero sentiment score that a model assigned to a draft.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tideweir.functions.numbers import floor_to_multiple
from tideweir.functions.text import render_template, title_case
from tideweir.functions.times import SECOND, from_epoch, to_nanos
from tideweir.operators.chat import AUTHOR, DRAFTS, is_sent, verdicts
from tideweir.operators.sessions import to_single_row_runs, merge_runs
from tideweir.operators.timeline import Timeline, lead_value, nearest_non_null

TYPING_TIMEOUT = timedelta(seconds=3)

# Banner templates for one, two, and three or more typing users.
ONE_TYPIST_TEMPLATE = "<b>{first}</b> is typing..."
TWO_TYPISTS_TEMPLATE = "<b>{first} and {second}</b> are typing..."
MANY_TYPISTS_TEMPLATE = "<b>{users}</b> users are typing..."


def filter_typing_events(chat: DataFrame) -> DataFrame:
    """Keep the events that start, extend or end a session: drafts and messages with a non-null ``user_name``."""
    return chat.where(
        ((col("topic") == DRAFTS) | is_sent()) & col("user_name").isNotNull()
    )


def build_typing_runs(chat: DataFrame) -> DataFrame:
    """Convert typing events to single-row runs for `merge_runs`, marking sent messages as stop events."""
    return to_single_row_runs(
        filter_typing_events(chat).select("seq", *AUTHOR, "ts_ns", "topic"), is_sent()
    ).drop("topic")


def summarise_sessions(
    sessions: DataFrame, timeout: timedelta = TYPING_TIMEOUT
) -> DataFrame:
    """Derive ``end_ns``, the ``drafts`` count and the ``ended_by`` reason from merged `build_typing_runs` output."""
    return sessions.select(
        "first_seq",
        *AUTHOR,
        "start_ns",
        coalesce("stopped_ns", col("ts_ns") + to_nanos(timeout)).alias("end_ns"),
        col("length").alias("drafts"),
        when(col("stopped_ns").isNull(), "timeout")
        .otherwise("message")
        .alias("ended_by"),
    )


def typing_sessions(chat: DataFrame, timeout: timedelta = TYPING_TIMEOUT) -> DataFrame:
    """Return one row per typing session in a stored chat, including zero-length sessions."""
    return summarise_sessions(
        merge_runs(build_typing_runs(chat), AUTHOR, timeout), timeout
    )


def extract_draft_moods(scores: DataFrame) -> DataFrame:
    """Return the sentiment scores of drafts by named users. A score of 0 indicates no mood and is dropped."""
    return verdicts(scores, DRAFTS).where(
        (col("sentiment") != 0) & col("user_name").isNotNull()
    )


def build_typing_spans(
    chat: DataFrame, moods: DataFrame | None = None, timeout: timedelta = TYPING_TIMEOUT
) -> DataFrame:
    """Split sessions at every draft and mood event into constant-state spans ``[ts_ns, until_ns)``.

    Each span has the ``first_seq`` and ``start_ns`` of its session and the author's current ``mood``.
    A span that starts at a mood event also has that event's ``seq`` and ``sentiment``. Unioning the moods into
    the drafts' timeline avoids an interval join. No span is longer than ``timeout``.
    """
    events = build_typing_runs(chat).select(
        "seq",
        *AUTHOR,
        "ts_ns",
        "stops",
        lit(False).alias("_is_mood"),
        lit(None).cast("double").alias("sentiment"),
    )
    if moods is not None:
        events = events.unionByName(
            moods.withColumn("_is_mood", lit(True)), allowMissingColumns=True
        )

    event_time = col("ts_ns")
    is_mood = col("_is_mood")
    is_draft = ~col("stops")
    prev_expiry = when(~col("_chat.stops"), col("_chat.ts_ns") + to_nanos(timeout))
    opens_session = is_draft & coalesce(event_time > prev_expiry, lit(True))
    expiry = when(is_mood, prev_expiry).otherwise(event_time + to_nanos(timeout))
    # Sort moods after chat events with the same timestamp, so session starts and ends at that time apply first.
    return (
        Timeline.of(events, AUTHOR, ["ts_ns", "_is_mood", "seq"])
        .scan(
            _chat=nearest_non_null(
                when(~is_mood, struct("ts_ns", "stops")), inclusive=False
            ),
            _mood=nearest_non_null(when(is_mood, struct("ts_ns", "sentiment"))),
            _next_ns=lead_value(event_time),
        )
        .where(when(is_mood, event_time < prev_expiry).otherwise(is_draft))
        .scan(_opening=nearest_non_null(when(opens_session, struct("seq", "ts_ns"))))
        .rows.select(
            *AUTHOR,
            col("_opening.seq").alias("first_seq"),
            col("_opening.ts_ns").alias("start_ns"),
            "seq",
            "ts_ns",
            least("_next_ns", expiry).alias("until_ns"),
            "sentiment",
            when(
                col("_mood.ts_ns") >= col("_opening.ts_ns"), col("_mood.sentiment")
            ).alias("mood"),
        )
    )


def aggregate_session_moods(spans: DataFrame) -> DataFrame:
    """Return one row per session with its ``moods`` count and latest ``sentiment``."""
    mood_order = when(col("sentiment").isNotNull(), struct("ts_ns", "seq"))
    return spans.groupBy("first_seq", *AUTHOR, "start_ns").agg(
        F.max("until_ns").alias("end_ns"),
        count("sentiment").alias("moods"),
        max_by("sentiment", mood_order).alias("sentiment"),
    )


def compute_mood_flags(spans: DataFrame) -> DataFrame:
    """Compute the ``ever_happy`` and ``ever_unhappy`` flags for each author with a mood event while typing."""
    sentiment = col("sentiment")
    return (
        spans.where(sentiment.isNotNull())
        .groupBy(*AUTHOR)
        .agg(
            bool_or(sentiment > 0).alias("ever_happy"),
            bool_or(sentiment < 0).alias("ever_unhappy"),
        )
    )


def estimate_mood_counts(moods: DataFrame) -> DataFrame:
    """Count ``moods`` per room and estimate the distinct users with any positive mood and with any negative mood.

    Each estimate uses a HyperLogLog sketch of a few kilobytes, with a standard error near 1.6%.
    """

    def approx_distinct_users(condition: Column) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(when(condition, xxhash64("user_name")))
        )

    return moods.groupBy("room").agg(
        count("*").alias("moods"),
        approx_distinct_users(col("sentiment") > 0).alias("happy_users"),
        approx_distinct_users(col("sentiment") < 0).alias("unhappy_users"),
    )


def sample_active_typists(spans: DataFrame, every: timedelta = SECOND) -> DataFrame:
    """Return one row per typing author and ``at_time``, sampled at epoch-aligned multiples of ``every``."""
    step_ns = to_nanos(every)
    first_sample_ns = -floor_to_multiple(-col("ts_ns"), step_ns)
    last_active_ns = col("until_ns") - 1
    samples = spans.where(first_sample_ns <= last_active_ns).withColumn(
        "at_ns", explode(sequence(first_sample_ns, last_active_ns, lit(step_ns)))
    )
    return samples.select(
        *AUTHOR,
        from_epoch("at_ns", "ns").alias("at_time"),
        "first_seq",
        "start_ns",
        "mood",
    )


def _classify_mood(positive_threshold: float, negative_threshold: float) -> Column:
    mood = col("mood")
    return (
        when(mood > positive_threshold, "positive")
        .when(mood < negative_threshold, "negative")
        .when((mood > negative_threshold) & (mood < positive_threshold), "neutral")
    )


def mood_panel(
    typists: DataFrame,
    positive_threshold: float = 0.5,
    negative_threshold: float = -0.5,
) -> DataFrame:
    """Compute the number of typing ``users``, the count per mood band and the mean mood for each room and time."""
    band_counts = [
        count_if(_classify_mood(positive_threshold, negative_threshold) == name).alias(
            name
        )
        for name in ("positive", "neutral", "negative")
    ]
    return typists.groupBy("room", "at_time").agg(
        count("*").alias("users"),
        *band_counts,
        avg(coalesce("mood", lit(0.0))).alias("mean_sentiment"),
    )


def aggregate_mood_bands(
    typists: DataFrame,
    positive_threshold: float = 0.5,
    negative_threshold: float = -0.5,
) -> DataFrame:
    """Count and list typing users per room, time and ``band``. Moods exactly equal to a threshold are excluded."""
    band = _classify_mood(positive_threshold, negative_threshold)
    return (
        typists.where(band.isNotNull())
        .groupBy("room", "at_time", band.alias("band"))
        .agg(
            count("*").alias("users"),
            sort_array(collect_list("user_name")).alias("user_names"),
        )
    )


def compute_mean_mood(typists: DataFrame) -> DataFrame:
    """Compute the mean mood of typing users per room and time, treating a null mood as 0."""
    return typists.groupBy("room", "at_time").agg(
        count("*").alias("users"),
        avg(coalesce("mood", lit(0.0))).alias("mean_sentiment"),
    )


def build_typing_banners(typists: DataFrame) -> DataFrame:
    """Build the typing indicator ``banner`` per room and time, listing users in the order they started typing."""
    sort_key = struct("start_ns", "first_seq", "user_name")
    room_activity = typists.groupBy("room", "at_time").agg(
        count("*").alias("users"),
        F.min(sort_key).alias("_first"),
        F.max(sort_key).alias("_last"),
    )
    first_user = title_case("_first.user_name")
    second_user = title_case("_last.user_name")
    user_count = col("users")
    banner = (
        when(user_count == 1, render_template(ONE_TYPIST_TEMPLATE, first=first_user))
        .when(
            user_count == 2,
            render_template(TWO_TYPISTS_TEMPLATE, first=first_user, second=second_user),
        )
        .otherwise(render_template(MANY_TYPISTS_TEMPLATE, users=user_count))
    )
    return room_activity.select("room", "at_time", "users", banner.alias("banner"))
