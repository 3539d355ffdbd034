"""Tests that the two-phase commit streaming sink publishes each batch atomically and exactly once."""

import os
from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.crashes import delete_last_commit
from tests.support.tables import assert_same_rows, group_rows, rows_of
from tests.test_restarts import write_in_batches
from tideweir.jobs import sensors
from tideweir.sinks.chunk_stream import ParquetChunkStore
from tideweir.streaming.runner import RUN_ONCE


def test_failed_task_publishes_no_chunks_and_replay_is_idempotent(
    spark, awkward, tmp_path
):
    source, output, chunks_dir, outage_flag = (
        tmp_path / name for name in ("inbox", "output", "chunks", "outage")
    )
    samples = awkward.rows("sensor_samples")
    last_seq = max(row["seq"] for row in samples)
    outage_path = str(outage_flag)

    @dataclass(frozen=True)
    class FlakyStore(ParquetChunkStore):
        def stage(self, attempt, chunk_index, chunk):
            ParquetChunkStore.stage(self, attempt, chunk_index, chunk)
            if last_seq in chunk["seq"].to_pylist() and os.path.exists(outage_path):
                raise ConnectionError(f"the store went away after chunk {chunk_index}")

    def run_export():
        sensors.export_chunks(
            spark,
            str(source),
            str(output),
            store=FlakyStore(chunks_dir.as_uri()),
            chunk_rows=20,
            options=RUN_ONCE,
        )
        return sorted(chunks_dir.glob("batch-*/*/*.parquet"))

    list(write_in_batches(awkward, "sensor_samples", "seq", source))
    outage_flag.touch()
    with pytest.raises(StreamingQueryException, match="after chunk [1-9]"):
        run_export()
    assert not list(chunks_dir.glob("batch-*"))

    outage_flag.unlink()
    published_files = run_export()
    all_files = sorted(chunks_dir.rglob("*.parquet"))
    delete_last_commit(output / "checkpoint")
    assert run_export() == published_files
    assert sorted(chunks_dir.rglob("*.parquet")) == all_files
    stored_df = spark.read.parquet(str(chunks_dir), recursiveFileLookup=True)
    assert_same_rows(stored_df.drop("chunk_id"), samples)
    assert max(map(len, group_rows(rows_of(stored_df), "chunk_id").values())) == 20
