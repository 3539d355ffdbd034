"""Tests for watermarked window aggregation across restarts. The readings are synthetic."""

from datetime import timedelta

import pytest

from tests.support.crashes import delete_last_commit
from tests.support.tables import rows_of
from tideweir.jobs.machines import downsample_live
from tideweir.sources.schemas import MACHINE_READINGS
from tideweir.streaming.runner import RunOptions


def test_open_windows_survive_restarts_and_closed_windows_are_written_exactly_once(
    spark, tmp_path
):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"

    def append_and_downsample(*readings):
        rows = [
            (
                0,
                machine_id,
                None,
                None,
                temperature,
                None,
                None,
                None,
                f"2024-01-01T00:{mm_ss}.0",
            )
            for machine_id, mm_ss, temperature in readings
        ]
        spark.createDataFrame(rows, MACHINE_READINGS).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        means = rows_of(
            downsample_live(
                spark, input_dir, output_dir, lateness=timedelta(seconds=30)
            )
        )
        return sorted(
            (row["machine_id"], row["time"].minute, row["readings"], row["temperature"])
            for row in means
        )

    assert (
        append_and_downsample(
            ("a", "00:10", 1), ("b", "01:29", 10), (None, "09:00", 0), ("a", "never", 0)
        )
        == []
    )
    assert append_and_downsample(
        ("a", "00:20", 3), ("a", "00:30", None), ("b", "01:30", 20)
    ) == [("a", 1, 3, 2)]
    delete_last_commit(f"{output_dir}/checkpoint")
    assert append_and_downsample(("a", "00:40", 99), ("a", "02:30", 5)) == [
        ("a", 1, 3, 2),
        ("b", 2, 2, 15),
    ]
    open_windows = spark.read.format("statestore").load(f"{output_dir}/checkpoint")
    assert [row.key.machine_id for row in open_windows.collect()] == ["a"]


def test_downsample_live_rejects_files_per_batch(spark, tmp_path):
    with pytest.raises(ValueError, match="drop readings"):
        downsample_live(
            spark,
            str(tmp_path),
            f"{tmp_path}/output",
            options=RunOptions(files_per_batch=1),
        )
