"""Tests that incremental batches find all new input and scan only the stored rows they affect. Chat data is synthetic."""

import os
import random
import time
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.awkward_tables import HOUR, MS
from tests.support.tables import (
    Tables,
    assert_same_rows,
    column,
    create_df,
    get_physical_plan,
)
from tests.test_streaming import run_to_parquet, send_chat
from tideweir.functions.columns import to_schema
from tideweir.jobs import chat, machines
from tideweir.operators.drafts import edits_to_bursts, merge_bursts
from tideweir.plans import chat_sql, drafts_sql
from tideweir.sinks.tables import KeyedTable, read_table
from tideweir.sources.files import stream_files, stream_json_lines
from tideweir.sources.schemas import CHAT_EVENTS, CHAT_SCORES, MACHINE_READINGS
from tideweir.sources.topics import stream_topic
from tideweir.streaming.revisions import BurstMerger, EventLog

STREAMS = {
    "csv": lambda spark, path: stream_files(
        spark, path, "topic string", file_format="csv"
    ),
    "json": lambda spark, path: stream_json_lines(spark, path, "topic string"),
    "text": lambda spark, path: stream_files(
        spark, path, "topic string", file_format="text"
    ),
    "parquet": stream_topic,
}


@pytest.mark.parametrize("file_format", STREAMS)
def test_new_file_with_old_mtime_is_read_exactly_once(spark, tmp_path, file_format):
    input_dir = tmp_path / "inbox"
    one_year_ago = time.time() - 365 * 86_400
    for name in ("fresh", "old"):
        spark.sql(f"SELECT '{name}' AS topic").write.save(
            f"{input_dir}/{name}", file_format, header=True
        )
        for file in input_dir.glob("old/*"):
            os.utime(file, (one_year_ago, one_year_ago))
        run_to_parquet(STREAMS[file_format](spark, str(input_dir)), tmp_path)
    assert sorted(
        column(
            run_to_parquet(STREAMS[file_format](spark, str(input_dir)), tmp_path),
            "topic",
        )
    ) == ["fresh", "old"]


def write(path, schema, rows):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(to_schema(schema))), path)


@contextmanager
def results_of(owner, method):
    results, original = [], getattr(owner, method)

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    with mock.patch.object(owner, method, spy):
        yield results


def test_open_windows_scan_only_affected_date_partitions(spark, tmp_path):
    for run, days in enumerate([(1, 2, 3), (2,)]):
        rows = [
            {
                "machine_id": "a",
                "temperature": run,
                "time_recorded": f"2024-03-0{day}T10:00:00.0",
            }
            for day in days
        ]
        write(tmp_path / f"inbox/{run}.parquet", MACHINE_READINGS, rows)
        with results_of(KeyedTable, "_scan") as scans:
            windows = machines.downsample_open_windows(
                spark, f"{tmp_path}/inbox", f"{tmp_path}/output"
            )
    assert {
        Path(file).parent.name for scan in scans[:-1] for file in scan.inputFiles()
    } == {"date=2024-03-02"}
    assert column(windows.orderBy("time"), "temperature") == [0, 0.5, 0]


def generate_long_sessions():
    """Generate three days of overlapping sessions that last up to several minutes and cross an hour boundary."""
    rng, events, scores = random.Random(3), [], []
    for day, user in [
        (day, user) for day in range(3) for user in ("ann", "bob", "cat")
    ]:
        ts_ns = (24 * day + 5) * HOUR - 200_000 * MS
        for _ in range(200):
            ts_ns += rng.choice([0, 1_000, 2_000, 3_000] * 12 + [3_001, 70_000]) * MS
            row = {
                "seq": len(events),
                "room": "lobby",
                "ts_ns": ts_ns,
                "user_name": user,
                "chat_message": "hello",
            }
            events.append(row | {"topic": rng.choice(["drafts"] * 40 + ["messages"])})
            if rng.random() < 0.1 or events[-1]["topic"] == "messages":
                scores.append(
                    events[-1]
                    | {
                        "model_label": rng.choice(["POSITIVE", "NEGATIVE"]),
                        "score": 0.75,
                    }
                )
    return {"chat_events": (CHAT_EVENTS, events), "chat_scores": (CHAT_SCORES, scores)}


def is_delayed(row):
    return abs(row["ts_ns"] - 5 * HOUR) < 50_000 * MS and (
        row["seq"] % 3 == 0 or row["topic"] == "messages"
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            chat.match_sentiment,
            chat_sql.CHAT_ATTACH_SENTIMENT_STREAM,
            id="match_sentiment",
        ),
        pytest.param(
            chat.keep_mood_panel, drafts_sql.TYPING_MOOD_LIVE_JOB, id="keep_mood_panel"
        ),
    ],
)
def test_late_events_reprocess_only_affected_time_range(spark, tmp_path, job, sql):
    input_dirs = [f"{tmp_path}/{name}" for name in generate_long_sessions()]
    for is_late_batch in (False, True):
        for name, (schema, rows) in generate_long_sessions().items():
            write(tmp_path / f"{name}.parquet", schema, rows)
            batch = [row for row in rows if is_delayed(row) == is_late_batch]
            write(tmp_path / f"{name}/{is_late_batch}.parquet", schema, batch)
        with results_of(EventLog, "during") as scans:
            result = job(spark, *input_dirs, f"{tmp_path}/output")
    assert_same_rows(result, Tables(tmp_path).sql(sql))
    if job is chat.keep_mood_panel:
        sessions = read_table(spark, f"{tmp_path}/output/sessions").drop("hour")
        assert_same_rows(sessions, Tables(tmp_path).sql(drafts_sql.TYPING_SESSION_MOOD))

    (scan,) = scans
    pushed_filters = (
        get_physical_plan(scan, "formatted")
        .partition("PushedFilters")[2]
        .splitlines()[0]
    )
    assert "GreaterThanOrEqual(ts_ns" in pushed_filters
    assert "LessThanOrEqual(ts_ns" in pushed_filters
    assert all(abs(ts_ns - 5 * HOUR) < 600_000 * MS for ts_ns in column(scan, "ts_ns"))
    assert {
        partition.name for partition in tmp_path.glob("output/*/commit=*1-*-1/hour=*")
    } <= {"hour=4", "hour=5"}


def test_late_event_is_sorted_into_frame_scanning_only_its_hour_partition(
    spark, tmp_path
):
    first_batch = [
        (1, "drafts", "ann", 10),
        (5, "drafts", None, 150),
        (6, "drafts", "bob", 9 * HOUR // MS),
    ]
    for rows in (first_batch, [(3, "drafts", "cat", 150), (7, "drafts", "dan", 0)]):
        send_chat(spark, f"{tmp_path}/inbox", *rows)
        with results_of(KeyedTable, "_scan") as scans:
            frames = chat.buffer_chat(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")
    assert column(frames.orderBy("frame_start_ns"), "user_names") == [
        ["dan", "ann", "cat", None],
        ["bob"],
    ]
    assert {
        Path(file).parent.name for scan in scans[:-1] for file in scan.inputFiles()
    } == {"hour=0"}


def test_late_event_merges_bursts_across_hour_boundary_without_reading_others(
    spark, tmp_path
):
    hour_ms = HOUR // MS
    first_batch = [
        (seq, "drafts", "ann", hour_ms + ms)
        for seq, ms in enumerate([-1_401, -1_100, -900, -300, 0, 9 * hour_ms])
    ]
    for rows in (
        [*first_batch, (6, "drafts", "bob", hour_ms - 600)],
        [(7, "drafts", "ann", hour_ms - 600)],
    ):
        send_chat(spark, f"{tmp_path}/inbox", *rows)
        with results_of(BurstMerger, "_stored_near") as scans:
            bursts = chat.settle_drafts(
                spark, f"{tmp_path}/inbox", f"{tmp_path}/output"
            )
    actual = sorted(
        (row.seq, row.first_ts_ns // MS - hour_ms, row.edits)
        for row in bursts.collect()
    )
    assert actual == [(0, -1_401, 1), (4, -1_100, 5), (5, 9 * hour_ms, 1), (6, -600, 1)]
    assert [sorted(column(scan, "seq")) for scan in scans] == [[2, 4]]


def test_merging_overlapping_bursts_for_hot_key_matches_debouncing_raw_edits(
    spark, tmp_path, tiny_slices
):
    rng = random.Random(5)
    base_edit = {
        "topic": "drafts",
        "room": "lobby",
        "user_name": "ann",
        "chat_message": "hello",
    }
    edits = [
        base_edit | {"seq": seq, "ts_ns": rng.randrange(-200, 200) * 100 * MS}
        for seq in range(300)
    ]
    write(tmp_path / "chat_events.parquet", CHAT_EVENTS, edits)
    partial_bursts = [
        merge_bursts(edits_to_bursts(create_df(spark, edits[start::2]))).toArrow()
        for start in (0, 1)
    ]
    merged = merge_bursts(spark.createDataFrame(pa.concat_tables(partial_bursts)))
    assert_same_rows(merged, Tables(tmp_path).sql(drafts_sql.DRAFT_DEBOUNCE_STREAM))
