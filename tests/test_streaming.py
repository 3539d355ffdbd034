"""Tests for the stream runner, late data handling and user functions on streams. Chat events are synthetic."""

import json
import logging
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests.support.awkward_tables import MS, START
from tests.support.tables import (
    assert_same_rows,
    column,
    group_rows,
    select_columns,
    rows_of,
)
from tests.test_restarts import RETRY_OPTIONS, write_in_batches
from tideweir.jobs import cameras, chat, consumers, machines, sensors
from tideweir.operators.censoring import Censor
from tideweir.operators.downsampling import downsample, with_event_time
from tideweir.operators.keyed_functions import apply_per_key
from tideweir.operators.messages import encode_messages
from tideweir.plans import cameras_sql, mail_sql
from tideweir.plans.cameras import FIRST_OCCURRENCES
from tideweir.plans.mail import to_messages_with_length
from tideweir.session import overridden
from tideweir.sinks.tables import read_table
from tideweir.sinks.topics import TopicFolder
from tideweir.sinks.writers import ParquetChunkWriter
from tideweir.sources.files import stream_files, stream_json_lines
from tideweir.sources.schemas import (
    CAMERA_COUNTS,
    CHAT_EVENTS,
    CHAT_SCORES,
    EMAILS,
    MACHINE_READINGS,
    TOPIC_MESSAGES,
)
from tideweir.streaming.redelivery import deduplicate_messages
from tideweir.streaming.runner import (
    RunOptions,
    run_with_schedule,
    run_stream,
    start_stream,
)


def run_to_parquet(stream_df, output_dir):
    """Write a stream with Spark's built-in Parquet sink and return the output as a DataFrame."""
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{output_dir}/rows", checkpointLocation=f"{output_dir}/checkpoint"
    ).awaitTermination()
    return stream_df.sparkSession.read.parquet(f"{output_dir}/rows")


def send_chat(spark, input_dir, *rows, room="lobby"):
    """Append (seq, topic, user, milliseconds) tuples to the input directory as chat events."""
    events = [
        (seq, topic, room, ms * MS, user, None, None, None, "hello")
        for seq, topic, user, ms in rows
    ]
    spark.createDataFrame(events, CHAT_EVENTS).coalesce(1).write.mode("append").parquet(
        input_dir
    )


def test_failed_batch_retries_with_same_token_and_raises_after_max_attempts(
    spark, tmp_path
):
    (tmp_path / "ticks.jsonl").write_text('{"tick": 1}\n')
    attempts = []

    def fail_batch(batch):
        attempts.append((batch.token, time.monotonic()))
        raise ConnectionError("the table is away")

    options = RunOptions(attempts=2, retry_pause=timedelta(seconds=1))
    with pytest.raises(StreamingQueryException, match="the table is away"):
        run_stream(
            stream_json_lines(spark, tmp_path / "ticks.jsonl", "tick int"),
            fail_batch,
            f"{tmp_path}/checkpoint",
            options,
        )
    (first_token, first_time), (second_token, second_time) = attempts
    assert first_token == second_token
    assert second_time - first_time >= 1


def test_running_stream_processes_files_as_they_arrive(spark, tmp_path):
    input_dir, batches = tmp_path / "inbox", []
    input_dir.mkdir()
    ticks = stream_json_lines(spark, input_dir, "tick int", files_per_batch=1)
    query = start_stream(
        ticks,
        lambda batch: batches.append(column(batch.rows, "tick")),
        f"{tmp_path}/checkpoint",
        timedelta(milliseconds=50),
    )
    try:
        for tick in (1, 2):
            (tmp_path / "next.jsonl").write_text(f'{{"tick": {tick}}}\n')
            (tmp_path / "next.jsonl").rename(input_dir / f"{tick}.jsonl")
            query.processAllAvailable()
    finally:
        query.stop()
    assert batches == [[1], [2]]


def test_sessions_finalize_once_idle_users_are_evicted_and_late_rows_are_saved(
    spark, tmp_path, caplog
):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"

    def run_job(*rows):
        send_chat(spark, input_dir, *rows)
        chat.track_typing(spark, input_dir, output_dir, lateness=timedelta(0))
        return select_columns(
            read_table(spark, f"{output_dir}/settled"), "first_seq drafts end_ns"
        )

    assert (
        run_job(
            (1, "drafts", "ann", 0),
            (2, "drafts", "ann", 1_000),
            (3, "messages", "bob", 4_000),
        )
        == []
    )
    finalized = run_job(
        (4, "drafts", "ann", 4_000),
        (5, "drafts", "ann", 3_999),
        (6, "drafts", "bob", 60_000),
    )
    assert finalized == [{"first_seq": 1, "drafts": 3, "end_ns": 7_000 * MS}]
    assert column(read_table(spark, f"{output_dir}/held"), "user_name") == ["bob"]
    assert column(read_table(spark, f"{output_dir}/late"), "seq") == [5]
    assert "1 rows came too late" in caplog.text


def test_future_timestamp_does_not_close_sessions_in_other_rooms(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"
    send_chat(spark, input_dir, (1, "drafts", "ann", 0))
    send_chat(spark, input_dir, (2, "drafts", "eve", 1_900_000_000_000), room="attic")
    chat.track_typing(spark, input_dir, output_dir)
    send_chat(spark, input_dir, (3, "drafts", "ann", 1_000))
    sessions = select_columns(
        chat.track_typing(spark, input_dir, output_dir), "first_seq drafts"
    )
    assert_same_rows(
        sessions, [{"first_seq": 1, "drafts": 2}, {"first_seq": 2, "drafts": 1}]
    )


def test_echo_suppression_and_draft_ids_persist_across_runs(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"
    batches = [
        [(1, "messages", "ann", 0), (2, "messages", "bob", 900)],
        [
            (3, "drafts", "ann", 1_000),
            (4, "drafts", "ann", 2_000),
            (5, "messages", "bob", 2_900),
        ],
        [(6, "drafts", "ann", 3_000)],
    ]
    for rows in batches:
        send_chat(spark, input_dir, *rows)
        result = chat.publish_drafts(
            spark, input_dir, output_dir, lateness=timedelta(0)
        )
    draft_ids = {row["seq"]: row["draft_id"] for row in rows_of(result)}
    assert sorted(draft_ids) == [1, 2, 4, 5, 6]
    assert draft_ids[4] == draft_ids[6] is not None
    assert read_table(spark, f"{output_dir}/drafts").count() == 1


def test_late_readings_for_closed_window_are_counted_and_saved(spark, tmp_path, caplog):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"
    for times in (["00:10", "01:10"], ["00:20", "00:30", "01:20", "02:00"]):
        readings = [
            (0, "m", None, None, 10, None, None, None, f"2024-01-01T00:{time}.0")
            for time in times
        ]
        spark.createDataFrame(readings, MACHINE_READINGS).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        points = machines.downsample_to_points(spark, input_dir, output_dir)
    assert points.count() == 2
    assert select_columns(
        read_table(spark, f"{output_dir}/late"), "readings total"
    ) == [{"readings": 2, "total": 20}]
    assert "2 readings came after their window had closed" in caplog.text


def test_scheduled_step_retries_and_repeats_until_interrupted():
    step = mock.Mock(
        side_effect=[None, OSError(), None, OSError(), None, KeyboardInterrupt()]
    )
    with pytest.raises(KeyboardInterrupt):
        run_with_schedule(
            step, RunOptions(every=timedelta(0), attempts=2, retry_pause=timedelta(0))
        )
    assert step.call_count == 6


def test_censor_masks_stream_with_large_word_list(spark, tmp_path):
    send_chat(spark, f"{tmp_path}/inbox", (1, "messages", "ann", 0))
    terms = [f"term{number}" for number in range(5_000)] + ["hello"]
    censor = Censor(
        spark.createDataFrame(list(enumerate(terms)), "position long, term string"),
        25_000,
    )
    masked_df = censor.apply(
        stream_files(spark, f"{tmp_path}/inbox", CHAT_EVENTS), "chat_message", "masked"
    )
    assert column(run_to_parquet(masked_df, tmp_path), "masked") == ["*****"]


def test_messages_join_scores_across_restarts(spark, tmp_path):
    events_dir, scores_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("events", "scores", "output")
    )

    def run_job(messages, seq, user):
        send_chat(spark, events_dir, *messages)
        score_row = (seq, "messages", "lobby", 1_000 * MS, user, "POSITIVE", 0.5)
        spark.createDataFrame([score_row], CHAT_SCORES).coalesce(1).write.mode(
            "append"
        ).parquet(scores_dir)
        matched_df = chat.match_sentiment(spark, events_dir, scores_dir, output_dir)
        return {row["seq"]: row["score_seq"] for row in rows_of(matched_df)}

    assert run_job([(1, "messages", "ann", 1_000)], 11, "bob") == {1: None}
    assert run_job(
        [(2, "external", "bob", 1_000), (3, "messages", "ann", 60_000)], 12, "ann"
    ) == {1: 12, 2: 11, 3: None}
    assert run_job([(4, "messages", "ann", 86_400_000)], 13, "ann") == {
        1: 13,
        2: 11,
        3: None,
        4: None,
    }


def test_downsampling_in_update_mode_emits_open_window_updates(spark, tmp_path):
    input_dir, means = tmp_path / "inbox", []
    input_dir.mkdir()
    for second, heat in enumerate([10, 20]):
        reading = {
            "machine": "m",
            "heat": heat,
            "time_recorded": f"2024-01-01T00:00:0{second}.0",
        }
        (input_dir / f"{second}.jsonl").write_text(json.dumps(reading))
        readings = stream_json_lines(
            spark, input_dir, "machine string, heat int, time_recorded string"
        )
        writer = downsample(with_event_time(readings), "machine", "heat").writeStream
        writer = writer.outputMode("update").foreachBatch(
            lambda batch_df, _: means.extend(column(batch_df, "heat"))
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert means == [10, 15]


def test_forwarding_distributes_keys_across_tasks_and_preserves_per_key_order(
    spark, tmp_path
):
    df = spark.range(200).withColumn("key", col("id") % 20)
    TopicFolder(spark, tmp_path / "ticks", partitions=1).publish(
        encode_messages(df, "key", "id"), "id"
    )
    original_save = DataFrameWriter.save
    with (
        mock.patch.object(
            DataFrameWriter,
            "save",
            lambda writer: original_save(writer, f"{tmp_path}/sent", "parquet"),
        ),
        overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
    ):
        consumers.forward_to_kafka(
            spark,
            f"{tmp_path}/ticks",
            f"{tmp_path}/output",
            servers="broker:9092",
            topic="t",
        )
    sent_df = spark.read.parquet(f"{tmp_path}/sent")
    assert sent_df.columns == ["key", "value", "headers"]
    assert len(sent_df.inputFiles()) > 1
    for key, records in group_rows(rows_of(sent_df), "key").items():
        assert [int(value) for value in column(records, "value")] == list(
            range(int(key), 200, 20)
        )


def test_deduplicates_redelivered_messages_across_batches(spark, tmp_path):
    input_dir, batch_offsets = f"{tmp_path}/inbox", []
    for offsets in ([1, 2], [3], [0, 3], [5], [1, 4, 5, 5]):
        messages = [
            (offset, "events", 0, None, None, START + timedelta(minutes=offset), None)
            for offset in offsets
        ]
        spark.createDataFrame(messages, TOPIC_MESSAGES).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)

    def collect_offsets(batch):
        batch_offsets.append(sorted(column(deduplicate_messages(batch), "msg_offset")))

    run_stream(
        stream_files(spark, input_dir, TOPIC_MESSAGES, files_per_batch=1),
        collect_offsets,
        f"{tmp_path}/checkpoint",
    )
    assert batch_offsets == [[1, 2], [3], [0], [5], [4]]


def test_row_functions_on_stream_match_batch_results(spark, awkward, tmp_path):
    messages = to_messages_with_length(
        stream_files(spark, awkward.path("emails"), EMAILS)
    )
    assert_same_rows(
        run_to_parquet(messages, tmp_path), awkward.sql(mail_sql.USER_ROW_FUNCTION)
    )


def test_apply_per_key_rejects_streaming_input(spark, awkward):
    frames = stream_files(spark, awkward.path("camera_counts"), CAMERA_COUNTS)
    with pytest.raises(ValueError, match="carries state across batches"):
        apply_per_key(frames, "stream_id", "seq", FIRST_OCCURRENCES)


def test_keyed_function_without_merge_processes_hot_key_in_small_batches(
    spark, awkward, tmp_path, tiny_slices
):
    sequential_fn = replace(FIRST_OCCURRENCES, merge=None)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for _ in write_in_batches(
            awkward, "camera_counts", "seq", tmp_path / "inbox", parts=2
        ):
            result = cameras.apply_per_camera(
                spark, f"{tmp_path}/inbox", f"{tmp_path}/output", function=sequential_fn
            )
    assert_same_rows(result, awkward.sql(cameras_sql.USER_KEYED_FUNCTION_STREAM))


def test_writer_stores_each_row_exactly_once_after_partial_failure(
    spark, awkward, tmp_path
):
    chunks_dir = tmp_path / "chunks"
    failure_marker = str(tmp_path / "has-failed")
    chunk_writer = ParquetChunkWriter(chunks_dir.as_uri())

    def flaky_writer(chunk_id, chunk):
        if chunk_id.endswith("-2") and not Path(failure_marker).exists():
            Path(failure_marker).touch()
            raise ConnectionError("the store is away")
        chunk_writer(chunk_id, chunk)

    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "47"}):
        for _ in write_in_batches(
            awkward, "sensor_samples", None, tmp_path / "inbox", parts=2
        ):
            sensors.export_samples(
                spark,
                f"{tmp_path}/inbox",
                f"{tmp_path}/output",
                writer=flaky_writer,
                chunk_rows=30,
                options=RETRY_OPTIONS,
            )
    stored_df = spark.read.parquet(str(chunks_dir))
    assert Path(failure_marker).exists()
    assert max(map(len, group_rows(rows_of(stored_df), "chunk_id").values())) == 30
    assert_same_rows(stored_df.drop("chunk_id"), awkward.rows("sensor_samples"))


def test_milestone_is_logged_once_and_run_without_new_data_is_noop(
    spark, awkward, tmp_path, caplog
):
    def run_job():
        options = RunOptions(milestone=100)
        return rows_of(
            consumers.track_progress(
                spark, f"{tmp_path}/inbox", f"{tmp_path}/output", options=options
            )
        )

    with caplog.at_level(logging.INFO, "tideweir"):
        for _ in write_in_batches(
            awkward, "topic_messages", None, tmp_path / "inbox", parts=2
        ):
            progress = run_job()
    assert caplog.text.count("reached 100 processed records") == 1
    assert_same_rows(run_job(), progress)
