"""Test chat queries that cannot be expressed in SQL against Python reference implementations."""

import json
import uuid
from itertools import accumulate, pairwise

import pytest

from tests.support import by_hand
from tests.support.tables import (
    Tables,
    assert_same_rows,
    group_rows,
    get_physical_plan,
    select_columns,
    rows_of,
)
from tideweir.plans import chat, chat_sql, drafts


def test_loads_banned_terms(spark, tables):
    expected = [
        {"position": position, "term": term}
        for position, term in enumerate(by_hand.load_banned_terms(tables))
    ]
    assert_same_rows(chat.word_list_load(spark, tables.folder), expected)


def test_censors_banned_terms(spark, tables):
    censor = by_hand.make_censor(by_hand.load_banned_terms(tables))
    texts = {row["seq"]: row["chat_message"] for row in tables.rows("chat_events")}
    expected = [
        {"seq": seq, "censored_message": censor(text), "changed": censor(text) != text}
        for seq, text in texts.items()
    ]
    assert_same_rows(chat.chat_censor(spark, tables.folder), expected)


def test_room_view_matches_reference(spark, tables):
    censor = by_hand.make_censor(by_hand.load_banned_terms(tables))
    message_seqs = {
        row["seq"] for row in tables.rows("chat_events") if row["topic"] == "messages"
    }
    expected = [
        {
            **row,
            "shown_message": (
                censor(row["chat_message"])
                if row["seq"] in message_seqs
                else row["chat_message"]
            ),
        }
        for row in tables.sql(chat_sql.CHAT_ATTACH_SENTIMENT_STREAM)
        if row["seq"] in message_seqs or row["sentiment"] is not None
    ]
    assert_same_rows(
        chat.chat_room_view_job(spark, tables.folder),
        select_columns(expected, "seq room ts_ns user_name shown_message sentiment"),
    )


def assert_censored_and_scored(result, tables):
    result = rows_of(result)
    censor = by_hand.make_censor(by_hand.load_banned_terms(tables))
    sent_messages = {
        row["seq"]: {**row, "censored_message": censor(row["chat_message"])}
        for row in tables.rows("chat_events")
        if row["topic"] in ("messages", "external") and row["chat_message"] is not None
    }
    columns = "seq room ts_ns user_name censored_message"
    assert_same_rows(
        select_columns(result, columns), select_columns(sent_messages.values(), columns)
    )
    assert_consistent_sentiment(result, sent_messages)
    for rows in group_rows(result, "room", "seq").values():
        means = [
            total / count
            for count, total in enumerate(
                accumulate(row["sentiment"] for row in rows), start=1
            )
        ]
        assert [row["average_sentiment"] for row in rows] == pytest.approx(
            means, abs=1e-9
        )


def assert_consistent_sentiment(result, events):
    sentiment_by_text = {}
    for row in result:
        assert 0.5 <= row["score"] <= 1
        assert (
            row["sentiment"]
            == {"POSITIVE": row["score"], "NEGATIVE": -row["score"]}[row["label"]]
        )
        assert (
            sentiment_by_text.setdefault(
                events[row["seq"]]["chat_message"], row["sentiment"]
            )
            == row["sentiment"]
        )


def test_sentiment_job_censors_and_scores_messages(spark, tables):
    assert_censored_and_scored(chat.chat_sentiment_job(spark, tables.folder), tables)


def test_classifier_scores_every_draft(spark, tables):
    result = rows_of(chat.chat_sentiment_classifier(spark, tables.folder))
    edits = {
        row["seq"]: row
        for row in tables.rows("chat_events")
        if row["topic"] == "drafts" and row["chat_message"] is not None
    }
    assert_same_rows(
        select_columns(result, "seq room"), select_columns(edits.values(), "seq room")
    )
    assert_consistent_sentiment(result, edits)


def test_classifier_accuracy_on_held_out_labels(spark, data_folder):
    tables = Tables(data_folder / "sf0.01")
    predictions = {
        row["seq"]: row["label"]
        for row in rows_of(chat.chat_sentiment_classifier(spark, tables.folder))
    }
    held_out = tables.sql("""
        SELECT event.seq, arg_max(model_label, verdict.seq) AS label
        FROM chat_events AS event JOIN chat_scores AS verdict USING (topic, room, ts_ns, user_name)
        WHERE topic = 'drafts' AND model_label IN ('POSITIVE', 'NEGATIVE') AND chat_message IS NOT NULL GROUP BY ALL
        """)
    assert (
        sum(predictions[row["seq"]] == row["label"] for row in held_out)
        >= 0.7 * len(held_out)
        > 0
    )


def test_unpacks_frames(spark, tables):
    def get_value(frame, section, name, position):
        values = (
            by_hand.typed_or_none(
                (by_hand.typed_or_none(frame.get(section), dict) or {}).get(name), list
            )
            or []
        )
        return values[position] if position < len(values) else None

    expected = [
        {
            **message["position"],
            "position": position,
            "topic_id": by_hand.typed_or_none(frame.get("topicId"), str),
            "stream_id": by_hand.typed_or_none(frame.get("streamId"), str),
            "ts_ns": by_hand.int_or_none(timestamp),
            "sentiment": by_hand.number(
                get_value(frame, "numericValues", "sentiment", position)
            ),
            "chat_message": by_hand.typed_or_none(
                get_value(frame, "stringValues", "chat-message", position), str
            ),
            "user_name": by_hand.typed_or_none(
                get_value(frame, "tagValues", "name", position), str
            ),
            "user_role": by_hand.typed_or_none(
                get_value(frame, "tagValues", "role", position), str
            ),
        }
        for message in by_hand.messages(tables, "chat_frames")
        if (frame := by_hand.parse_json_object(message["msg_value"]))
        for position, timestamp in enumerate(
            by_hand.typed_or_none(frame.get("timestamps"), list) or []
        )
    ]
    assert_same_rows(chat.chat_frames_unpack(spark, tables.folder), expected)


def test_approximate_mood_counts_are_within_tolerance(spark, tables):
    result = {
        row["room"]: row
        for row in rows_of(drafts.typing_mood_counts_approx(spark, tables.folder))
    }
    exact_counts = tables.sql("""
        SELECT room, count(*) AS moods, count(DISTINCT user_name) FILTER (mood > 0) AS happy_users,
               count(DISTINCT user_name) FILTER (mood < 0) AS unhappy_users
        FROM (SELECT *, if(model_label = 'POSITIVE', score, -score) AS mood FROM chat_scores)
        WHERE topic = 'drafts' AND isfinite(mood) AND mood != 0 AND user_name IS NOT NULL GROUP BY room
        """)
    assert_same_rows(
        select_columns(result.values(), "room moods"),
        select_columns(exact_counts, "room moods"),
    )
    for row in exact_counts:
        for column in ("happy_users", "unhappy_users"):
            assert result[row["room"]][column] == pytest.approx(row[column], rel=0.06)


def reference_published_rows(tables):
    """Yield the expected published rows, tagging each edit with the first ``seq`` of its draft."""
    rows = [
        row
        for row in tables.rows("chat_events")
        if row["topic"] in ("drafts", "messages")
    ]
    for (_, user), user_rows in group_rows(rows, "room user_name", "ts_ns seq").items():
        edits = [row for row in user_rows if row["topic"] == "drafts"]
        debounced = {
            row["seq"]
            for row, next_row in pairwise(edits)
            if next_row["ts_ns"] - row["ts_ns"] <= 300_000_000
        }
        last_sent_text = draft_start_seq = None
        for row in user_rows if user is not None else []:
            if row["topic"] == "messages":
                last_sent_text = row["chat_message"]
                draft_start_seq = None
            elif row["seq"] in debounced:
                continue
            elif last_sent_text is not None and row["chat_message"] == last_sent_text:
                last_sent_text = None
                continue
            elif draft_start_seq is None or row["chat_message"] == "":
                draft_start_seq = row["seq"]
            yield {**row, "draft": draft_start_seq}


def assert_drafts_published(result, tables):
    result, expected = rows_of(result), list(reference_published_rows(tables))
    columns = "seq topic room user_name ts_ns chat_message"
    assert_same_rows(select_columns(result, columns), select_columns(expected, columns))
    draft_ids = {row["seq"]: row["draft_id"] for row in result}
    pairs = {(row["draft"], draft_ids[row["seq"]]) for row in expected}
    assert (
        len(pairs)
        == len({start_seq for start_seq, _ in pairs})
        == len(set(draft_ids.values()))
    )
    assert all(
        draft_id is None if start_seq is None else uuid.UUID(draft_id)
        for start_seq, draft_id in pairs
    )


def test_publishes_drafts(spark, tables):
    assert_drafts_published(drafts.draft_publish_job(spark, tables.folder), tables)


def assert_frames_hold_the_chat(result, tables):
    tags = {
        "role": "user_role",
        "name": "user_name",
        "profilePic": "profile_pic",
        "profilePicColor": "profile_color",
    }
    unpacked = []
    for message in rows_of(result):
        frame = json.loads(message["message_value"])
        assert (frame["topicId"], frame["streamId"]) == (
            message["topic_id"],
            message["message_key"],
        )
        assert frame["numericValues"] == {}
        assert frame["timestamps"] == sorted(frame["timestamps"])
        assert len(frame["timestamps"]) == message["entries"]
        assert {
            ts_ns // 200_000_000 * 200_000_000 for ts_ns in frame["timestamps"]
        } == {message["frame_start_ns"]}
        columns = {
            "ts_ns": frame["timestamps"],
            "chat_message": frame["stringValues"]["chat-message"],
        }
        columns |= {
            tags.get(name, name): values for name, values in frame["tagValues"].items()
        }
        unpacked += [
            dict(zip(columns, entry), topic=frame["topicId"])
            for entry in zip(*columns.values(), strict=True)
        ]
    assert_same_rows(
        unpacked, select_columns(tables.rows("chat_events"), " ".join(unpacked[0]))
    )


def test_publishes_one_frame_per_stream_and_window(spark, tables):
    result = rows_of(chat.chat_frames_publish_job(spark, tables.folder))
    assert_frames_hold_the_chat(result, tables)
    assert len(group_rows(result, "topic_id message_key frame_start_ns")) == len(result)


def test_published_frames_are_read_in_bounded_partitions(spark, awkward, monkeypatch):
    monkeypatch.setattr("tideweir.jobs.chat.MESSAGES_PER_TASK", 20)
    result = chat.chat_frames_publish_job(spark, awkward.folder)
    assert "Broadcast" not in get_physical_plan(result)
    result = rows_of(result.selectExpr("*", "spark_partition_id() AS task"))
    assert max(map(len, group_rows(result, "task").values())) <= 40
    assert_frames_hold_the_chat(result, awkward)
