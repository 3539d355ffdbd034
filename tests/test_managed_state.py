"""Tests for user-defined functions with Spark-managed state, compared with a pure Python fold."""

from copy import deepcopy
from unittest import mock

import pytest
from pyspark import shuffle
from pyspark.sql import Row

from tests.support.crashes import delete_last_commit
from tests.support.tables import assert_same_rows, group_rows
from tests.test_restarts import write_in_batches
from tideweir.jobs import cameras
from tideweir.plans import cameras_sql
from tideweir.session import overridden
from tideweir.streaming import managed_state
from tideweir.streaming.managed_state import (
    MapStateSpec,
    ValueStateSpec,
    StatefulFunction,
    apply_per_key,
    saved_state,
)


@pytest.fixture(autouse=True)
def two_state_stores(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_state_toggler():
    """Build a stateful function that adds, mutates, removes, lists and replaces map entries and nulls a value state."""

    def process(frame, state):
        bucket = frame.seq % 7
        if bucket in state["open"] and len(state["open"][bucket]) > 1:
            del state["open"][bucket]
        else:
            state["open"].setdefault(bucket, []).append(frame.seq)
        if frame.seq % 31 == 0:
            state["open"] = {
                map_key: seqs for map_key, seqs in state["open"].items() if map_key % 2
            }
        if frame.seq % 5 == 0:
            yield {
                "seq": frame.seq,
                "entries": sorted(state["open"]),
                "before": state["last"],
            }
        state["last"] = frame.seq if frame.seq % 2 else None

    state_specs = {
        "open": MapStateSpec("bigint", "array<bigint>", {99: [1]}),
        "last": ValueStateSpec("bigint", -1),
    }
    return StatefulFunction(
        process, "seq bigint, entries array<bigint>, before bigint", state_specs
    )


def fold(stateful_fn, frames):
    emitted, states = [], {}
    for stream_id, rows in group_rows(frames, "stream_id", "seq").items():
        states[stream_id] = {
            name: deepcopy(spec.default) for name, spec in stateful_fn.states.items()
        }
        emitted += [
            result
            for row in rows
            for result in stateful_fn.process(Row(**row), states[stream_id])
        ]
    return emitted, states


def test_map_and_value_state_survive_restarts_and_match_reference(
    spark, awkward, tmp_path
):
    stateful_fn = make_state_toggler()
    output_dir = tmp_path / "output"
    expected_rows, states = fold(stateful_fn, awkward.rows("camera_counts"))
    for _ in write_in_batches(awkward, "camera_counts", "seq", tmp_path / "inbox"):
        results = cameras.keep_camera_state(
            spark, f"{tmp_path}/inbox", str(output_dir), function=stateful_fn
        )
    assert_same_rows(results, expected_rows)
    expected_map_state = [
        {"stream_id": stream_id, "entry": map_key, "value": value}
        for stream_id, state in states.items()
        for map_key, value in state["open"].items()
    ]
    assert_same_rows(
        saved_state(spark, f"{output_dir}/checkpoint", "open"), expected_map_state
    )
    expected_value_state = [
        {"stream_id": stream_id, "value": state["last"]}
        for stream_id, state in states.items()
    ]
    assert_same_rows(
        saved_state(spark, f"{output_dir}/checkpoint", "last"), expected_value_state
    )
    assert not list(output_dir.rglob("_table.json"))


def test_stateful_function_runs_on_batch_dataframe(spark, awkward):
    frames = spark.read.parquet(awkward.path("camera_counts"))
    stateful_fn = make_state_toggler()
    expected_rows, _ = fold(stateful_fn, awkward.rows("camera_counts"))
    assert_same_rows(
        apply_per_key(frames, "stream_id", "seq", stateful_fn), expected_rows
    )


def test_batch_replay_is_idempotent_and_state_export_reads_no_input_files(
    spark, awkward, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    for _ in write_in_batches(awkward, "camera_counts", "seq", input_dir, parts=2):
        cameras.export_peak_state(spark, str(input_dir), output_dir)
    delete_last_commit(f"{output_dir}/checkpoint")
    exported = cameras.export_peak_state(spark, str(input_dir), output_dir)
    assert not exported.inputFiles()
    assert_same_rows(exported, awkward.sql(cameras_sql.CAMERA_STATE_EXPORT_JOB))
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/results"),
        awkward.sql(cameras_sql.TRAFFIC_CAMERA_JOB),
    )


def test_external_sort_spills_to_disk_when_memory_limit_is_exceeded(
    tmp_path, monkeypatch
):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    rows = [Row(seq=i * 7 % 1_000 or None) for i in range(1_000)]
    spilled_bytes_before = shuffle.DiskBytesSpilled
    with mock.patch.object(shuffle, "get_used_memory", side_effect=[0, *[10**6] * 100]):
        sorted_seqs = [
            row.seq
            for row in managed_state.external_sort(iter(rows), ["seq"], megabytes=1)
        ]
    assert sorted_seqs == [None, *range(1, 1_000)]
    assert shuffle.DiskBytesSpilled > spilled_bytes_before
