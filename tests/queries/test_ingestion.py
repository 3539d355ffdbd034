"""Test line parsing, message parsing and topic publishing queries against Python reference implementations."""

import re
import uuid
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np

from tests.support import by_hand
from tests.support.tables import assert_same_rows, group_rows, select_columns, rows_of
from tideweir.plans import ingestion, machines, sensors
from tideweir.sources.schemas import TICK_COLUMN_TYPES

LOAD_TIME = datetime(2024, 3, 12)


def feed(tables, name):
    return sorted(
        (row for row in tables.rows("landing_lines") if row["feed"] == name),
        key=lambda row: row["line_id"],
    )


def iso_time(text):
    if isinstance(text, str) and re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", text
    ):
        return by_hand.parse_time(
            text if "." in text else f"{text}.0", "%Y-%m-%dT%H:%M:%S.%f"
        )
    return None


def parse_host(line):
    return by_hand.typed_or_none(
        (by_hand.parse_json_object(line) or {}).get("host"), str
    )


def assert_distinct_uuids(rows, column):
    assert len({row[column] for row in rows}) == len(rows)
    assert all(str(uuid.UUID(row[column])) == row[column] for row in rows)


def good_ticks(tables):
    parsers = {
        "timestamp": iso_time,
        "int": lambda value: by_hand.int_or_none(value, 32),
        "float": lambda value: (
            None if by_hand.number(value) is None else float(np.float32(value))
        ),
        "string": lambda value: by_hand.typed_or_none(value, str),
        "boolean": lambda value: by_hand.typed_or_none(value, bool),
    }
    for line in feed(tables, "ticks"):
        if (record := by_hand.parse_json_object(line["line_text"])) is not None:
            row = {
                key.lower(): parsers[data_type](record.get(key))
                for key, data_type in TICK_COLUMN_TYPES.items()
            }
            if all(
                row[key.lower()] is not None or record.get(key) is None
                for key in TICK_COLUMN_TYPES
            ):
                yield {
                    "line_id": line["line_id"],
                    **row,
                    "timestamp": row["timestamp"] or LOAD_TIME,
                }


def test_loads_valid_ticks(spark, tables):
    assert_same_rows(ingestion.tick_load_job(spark, tables.folder), good_ticks(tables))


def test_every_rejected_line_has_a_reason(spark, tables):
    loaded_ids = {row["line_id"] for row in good_ticks(tables)}
    rejected = group_rows(
        [line for line in feed(tables, "ticks") if line["line_id"] not in loaded_ids],
        "file_name",
    )
    reasons = group_rows(
        rows_of(ingestion.tick_reject_reasons(spark, tables.folder)),
        "file_name",
        "first_line_id",
    )
    assert reasons.keys() == rejected.keys()
    for file_name, lines in rejected.items():
        assert sum(reason["lines"] for reason in reasons[file_name]) == len(lines)
        assert reasons[file_name][0]["first_line_id"] == lines[0]["line_id"]


def assert_published_in_order(result, tables):
    result = rows_of(result)
    expected = [
        {
            "line_id": line["line_id"],
            "message_key": record["steamid"],
            "message_value": line["line_text"],
        }
        for line in feed(tables, "ticks")
        if isinstance(
            (record := by_hand.parse_json_object(line["line_text"]) or {}).get(
                "steamid"
            ),
            str,
        )
    ]
    assert_same_rows(
        select_columns(result, "line_id message_key message_value"), expected
    )
    assert all(
        len(group_rows(rows, "partition_no")) == 1
        for rows in group_rows(result, "message_key").values()
    )
    for partition, rows in group_rows(result, "partition_no", "line_id").items():
        assert partition in range(8)
        assert [row["msg_offset"] for row in rows] == list(range(len(rows)))


def test_publishes_ticks_in_order(spark, tables):
    assert_published_in_order(
        ingestion.tick_topic_publish(spark, tables.folder), tables
    )


def test_tick_audit_summarises_each_chunk(spark, tables):
    expected = []
    for file_name, lines in group_rows(feed(tables, "ticks"), "file_name").items():
        records = [by_hand.parse_json_object(line["line_text"]) for line in lines]
        raw_timestamps = [
            record.get("timestamp") for record in records if record is not None
        ]
        timestamps = [
            iso_time(text) for text in raw_timestamps if text is None or iso_time(text)
        ]
        for chunk_no, start in enumerate(range(0, len(timestamps), 50)):
            chunk = timestamps[start : start + 50]
            filled_timestamps = [timestamp or LOAD_TIME for timestamp in chunk]
            counts = {"total_records": len(chunk), "stamped_records": chunk.count(None)}
            bounds = {
                "min_timestamp": min(filled_timestamps),
                "max_timestamp": max(filled_timestamps),
            }
            expected.append(
                {"file_name": file_name, "chunk_no": chunk_no, **counts, **bounds}
            )
    assert_same_rows(ingestion.tick_write_audit(spark, tables.folder), expected)


def shipped_lines(tables):
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line["line_text"],
            "host": parse_host(line["line_text"]),
        }
        for file_name, lines in group_rows(feed(tables, "access"), "file_name").items()
        for line_no, line in enumerate(lines)
    ]


def test_log_shipping(spark, tables):
    assert_same_rows(
        ingestion.log_shipping_job(spark, tables.folder), shipped_lines(tables)
    )


def test_extracts_access_log_hosts(spark, tables):
    expected = [
        {
            **message["position"],
            "message_key": message["key"],
            "host": parse_host(by_hand.parse_json_value(message["msg_value"])),
        }
        for message in by_hand.messages(tables, "access_log")
    ]
    assert_same_rows(ingestion.access_log_hosts(spark, tables.folder), expected)


def events(tables):
    for message in by_hand.messages(tables, "device_events"):
        body = by_hand.parse_json_object(message["msg_value"]) or {}
        event = {
            "ts_ns": by_hand.int_or_none(body.get("timestamp")),
            "event_name": by_hand.typed_or_none(body.get("id"), str),
            "event_value": by_hand.typed_or_none(body.get("value"), str),
        }
        if None not in event.values():
            yield {**message["position"], "stream_id": message["key"], **event}


def routed_events(tables):
    routes = {"UP": "Up event processed", "DOWN": "Down event processed"}
    routed = [
        {**event, "action": routes[event["event_value"]]}
        for event in events(tables)
        if event["event_value"] in routes
    ]
    return select_columns(
        routed, "partition_no msg_offset stream_id ts_ns event_name action"
    )


def test_event_handler_routes_by_value(spark, tables):
    assert_same_rows(
        ingestion.event_handler_job(spark, tables.folder), routed_events(tables)
    )


def test_keeps_first_event_per_bucket(spark, tables):
    bucket_width_ns = 7_791_291_230
    bucketed_events = [
        {
            **event,
            "bucket_start_ns": event["ts_ns"] // bucket_width_ns * bucket_width_ns,
        }
        for event in events(tables)
        if event["stream_id"] is not None
    ]
    buckets = group_rows(
        bucketed_events,
        "stream_id event_name bucket_start_ns",
        "ts_ns partition_no msg_offset",
    )
    expected = select_columns(
        [bucket[0] for bucket in buckets.values()],
        "stream_id event_name bucket_start_ns ts_ns event_value",
    )
    assert_same_rows(ingestion.event_first_per_bucket(spark, tables.folder), expected)


def assert_one_alert_per_post(result, tables):
    result, expected = rows_of(result), []
    for message in by_hand.messages(tables, "feed_posts"):
        title, tag, link = map(
            (by_hand.parse_json_object(message["msg_value"]) or {}).get,
            ["title", "TAG_MATCH", "id"],
        )
        if all(isinstance(field, str) for field in (title, tag, link)):
            lines = [
                "HEY! A new post is up on forum.example!",
                f"{title} ",
                f"matched tag '{tag}'",
                f"see more here {link}",
            ]
            expected.append({**message["position"], "alert_text": "\n".join(lines)})
    assert_same_rows(
        select_columns(result, "partition_no msg_offset alert_text"), expected
    )
    assert_distinct_uuids(result, "alert_id")


def test_emits_one_alert_per_feed_post(spark, tables):
    assert_one_alert_per_post(
        ingestion.feed_post_alert_job(spark, tables.folder), tables
    )


def assert_one_alert_per_spike(result, tables):
    result, expected = rows_of(result), []
    for row in tables.rows("sensor_samples"):
        if by_hand.is_finite(row["cpu_load"]) and row["cpu_load"] > 50:
            load = format(Decimal(repr(row["cpu_load"])), "f")
            expected.append(
                {
                    **row,
                    "alert_text": f"Warning! CPU spike of {load if '.' in load else load + '.0'} detected.",
                }
            )
    columns = "seq stream_id sampled_at cpu_load alert_text"
    assert_same_rows(select_columns(result, columns), select_columns(expected, columns))
    assert_distinct_uuids(result, "alert_id")


def test_emits_one_alert_per_cpu_spike(spark, tables):
    assert_one_alert_per_spike(
        sensors.cpu_spike_alert_job(spark, tables.folder), tables
    )


def assert_each_reading_polled_once(result, tables):
    result, expected = rows_of(result), []
    for row in tables.rows("machine_readings"):
        if (
            row["machine_id"] is not None
            and (ts := iso_time(row["time_recorded"]))
            and "." in row["time_recorded"]
        ):
            poll_time = ts.replace(
                second=ts.second // 30 * 30, microsecond=0
            ) + timedelta(seconds=30)
            event_time = ts.replace(microsecond=ts.microsecond // 1_000 * 1_000)
            expected.append(
                {
                    **row,
                    "poll_time": poll_time,
                    "message_key": row["machine_id"],
                    "event_time": event_time,
                }
            )
    columns = "seq poll_time message_key event_time barcode provider temperature machine_load power vibration"
    assert_same_rows(select_columns(result, columns), select_columns(expected, columns))
    assert_distinct_uuids(result, "uuid")


def test_polls_each_reading_once(spark, tables):
    assert_each_reading_polled_once(
        machines.machine_poll_job(spark, tables.folder), tables
    )


def test_flattens_health_messages(spark, tables):
    expected = []
    for message in by_hand.messages(tables, "machine_health"):
        if (body := by_hand.parse_json_object(message["msg_value"])) is None:
            continue
        metadata = by_hand.typed_or_none(body.get("metadata"), dict) or {}
        entries = [
            entry
            for entry in by_hand.typed_or_none(body.get("data"), list) or []
            if isinstance(entry, dict)
        ]
        fields = {name: value for entry in entries for name, value in entry.items()}
        headers = {
            header["key"]: header["value"] for header in message["headers"] or []
        }
        expected.append(
            {
                **message["position"],
                "broker_time": message["broker_time"],
                **{
                    column: by_hand.typed_or_none(metadata.get(name), str)
                    for column, name in machines.HEALTH_TAGS.items()
                },
                **{
                    column: by_hand.int_or_none(fields.get(name))
                    for column, name in machines.HEALTH_FIELDS.items()
                },
                "uuid": (
                    None if headers.get("uuid") is None else headers["uuid"].decode()
                ),
            }
        )
    assert_same_rows(machines.machine_health_flatten(spark, tables.folder), expected)
