"""Tests for the file, word list, measurement and Kafka readers."""

import gzip
from datetime import datetime, timedelta

import pytest

from tests.support import by_hand
from tests.support.awkward_tables import WORD_LIST
from tests.support.tables import (
    assert_same_rows,
    column,
    group_rows,
    get_physical_plan,
    rows_of,
)
from tideweir.functions.columns import to_schema
from tideweir.plans.catalog import load
from tideweir.session import overridden
from tideweir.sources.files import read_csv, read_json_lines
from tideweir.sources.lines import read_text_lines
from tideweir.sources.measurements import scan_recent
from tideweir.sources.schemas import TOPIC_MESSAGES
from tideweir.sources.topics import parse_kafka_records, build_kafka_consumer_options
from tideweir.sources.word_lists import read_word_list


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path, tiny_slices):
    lines = [f"line {number}\r" if number % 7 else "" for number in range(500)] + [
        "last"
    ]
    (tmp_path / "plain.log").write_bytes("\n".join(lines).encode())
    (tmp_path / "packed.log.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows_by_file = group_rows(
            rows_of(read_text_lines(spark, tmp_path)), "file_name", "line_id"
        )
    assert len(rows_by_file) == 2
    for rows in rows_by_file.values():
        assert [(row["line_id"], row["line_text"]) for row in rows] == list(
            enumerate(lines)
        )


def test_word_list_is_decoded_with_source_encoding(spark, tmp_path, awkward):
    (tmp_path / "terms.txt").write_bytes(b"\n".join(WORD_LIST))
    terms = read_word_list(spark, tmp_path / "terms.txt")
    assert column(terms.orderBy("position"), "term") == by_hand.load_banned_terms(
        awkward
    )
    assert (
        read_word_list(
            spark, tmp_path / "terms.txt", header_lines=len(WORD_LIST)
        ).count()
        == 0
    )


def test_csv_types_are_inferred(spark, tmp_path):
    (tmp_path / "lines.csv").write_bytes(
        'name,count,price\n"7"" café, red",2,1.5\n'.encode("latin-1")
    )
    assert rows_of(read_csv(spark, tmp_path, encoding="ISO-8859-1")) == [
        {"name": '7" café, red', "count": 2, "price": 1.5}
    ]


def test_csv_header_must_match_declared_schema(spark, tmp_path):
    (tmp_path / "points.csv").write_text("longitude,latitude\n1,2\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv(spark, tmp_path, "latitude double, longitude double").collect()


def test_json_lines_reader_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "good.jsonl").write_text('{"tick": 1}\n{}\n')
    assert column(read_json_lines(spark, tmp_path, "tick int"), "tick") == [1, None]
    (tmp_path / "bad.jsonl").write_text('{"tick": \n')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_json_lines(spark, tmp_path, "tick int").collect()


def test_scan_recent_uses_half_open_interval_and_predicate_pushdown(spark, awkward):
    recent_df = scan_recent(
        load(spark, awkward.folder, "machine_readings"),
        datetime(2024, 3, 10, 2, 40),
        timedelta(minutes=3),
    )
    expected = awkward.sql(
        "SELECT seq FROM machine_readings WHERE time_recorded SIMILAR TO '2024-03-10T02:3[789].*'"
    )
    assert_same_rows(recent_df.select("seq"), expected)
    assert "GreaterThanOrEqual(time_recorded,2024-03-10T02:37:00)" in get_physical_plan(
        recent_df, "formatted"
    )


def test_parsed_kafka_records_match_topic_schema(spark):
    kafka_schema = """
        key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
        timestampType int, headers array<struct<key: string, value: binary>>
    """
    assert parse_kafka_records(
        spark.createDataFrame([], kafka_schema)
    ).schema == to_schema(TOPIC_MESSAGES)
    assert (
        build_kafka_consumer_options("broker:9092", "ticks", "latest")["subscribe"]
        == "ticks"
    )
    assert "subscribePattern" in build_kafka_consumer_options(
        "broker:9092", None, "earliest"
    )
