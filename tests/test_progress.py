"""Test that stream counters count each row exactly once, regardless of how the job processes a micro-batch."""

import logging

import pytest
from pyspark.sql.functions import col

from tests.support.crashes import delete_last_commit
from tests.support.tables import assert_same_rows
from tests.test_restarts import RETRY_OPTIONS, write_in_batches
from tideweir.jobs import cameras, sensors
from tideweir.plans import cameras_sql
from tideweir.sinks.tables import read_table
from tideweir.sources.files import stream_files
from tideweir.streaming.progress import ProgressLog, observe_record_count
from tideweir.streaming.runner import RunOptions, run_stream, start_writer


def test_multiple_actions_and_retry_count_rows_once_and_scan_input_once_per_attempt(
    spark, tmp_path
):
    spark.range(500, numPartitions=3).write.parquet(f"{tmp_path}/inbox")
    rows_read = spark.sparkContext.accumulator(0)
    attempts = []

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def process_batch(batch):
        attempts.append(
            (batch.rows.take(1), batch.rows.count(), batch.rows.where("id = 5").count())
        )
        if len(attempts) == 1:
            raise ConnectionError("the sink went away")

    progress = ProgressLog(spark, f"{tmp_path}/progress", milestone=500)
    df = progress.counted(
        stream_files(spark, f"{tmp_path}/inbox", "id long").mapInArrow(
            count_rows_read, "id long"
        ),
        "all",
    )
    df = progress.counted(
        progress.counted(df, "small", col("id") < 7).where("id % 5 = 0"), "fifths"
    )
    run_stream(df, process_batch, f"{tmp_path}/checkpoint", RETRY_OPTIONS, progress)
    expected = [
        (1, "all", 500, 500, True),
        (1, "fifths", 100, 100, False),
        (1, "small", 7, 7, False),
    ]
    assert sorted(progress.by_run().collect()) == expected
    assert rows_read.value == 500 * len(attempts) == 1_000
    with pytest.raises(ValueError, match="already"):
        progress.counted(df, "all")


def test_totals_persist_across_restarts_and_replays_and_milestone_is_logged_once(
    spark, awkward, tmp_path, caplog
):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"
    num_rows = len(awkward.rows("sensor_samples"))
    options = RunOptions(milestone=num_rows // 2 + 1)
    with caplog.at_level(logging.INFO, "tideweir"):
        for _ in write_in_batches(
            awkward, "sensor_samples", "seq", tmp_path / "inbox", parts=2
        ):
            sensors.forward_spikes(spark, input_dir, output_dir, options=options)
        delete_last_commit(f"{output_dir}/checkpoint")
        report_df = sensors.forward_spikes(
            spark, input_dir, output_dir, options=options
        )
    expected = [
        (1, num_rows // 2, num_rows // 2, False),
        (2, num_rows - num_rows // 2, num_rows, True),
        (3, 0, num_rows, False),
    ]
    assert (
        sorted(report_df.where("counter = 'input'").drop("counter").collect())
        == expected
    )
    assert caplog.text.count("input records") == 1
    spikes = awkward.sql(
        "SELECT * FROM sensor_samples WHERE isfinite(cpu_load) AND cpu_load > 50"
    )
    assert_same_rows(read_table(spark, f"{output_dir}/spikes"), spikes)
    assert report_df.where(
        "counter = 'spikes' AND run_no = 3"
    ).first().total_records == len(spikes)


def test_counter_option_counts_input_without_changing_output(spark, awkward, tmp_path):
    options = RunOptions(counter="in")
    maxima_df = cameras.watch_traffic(
        spark, awkward.path("camera_counts"), str(tmp_path), options=options
    )
    assert_same_rows(maxima_df, awkward.sql(cameras_sql.TRAFFIC_CAMERA_JOB))
    report_df = ProgressLog(spark, f"{tmp_path}/checkpoint/progress").by_run()
    assert report_df.select("counter", "records").collect() == [
        ("in", len(awkward.rows("camera_counts")))
    ]


def test_counter_appears_in_observed_metrics_for_any_sink(spark, tmp_path):
    spark.range(50).write.parquet(f"{tmp_path}/inbox")
    observed_df = observe_record_count(
        stream_files(spark, f"{tmp_path}/inbox", "id long"), "ids"
    )
    query = start_writer(
        observed_df.writeStream.format("noop"), f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    assert query.lastProgress.observedMetrics["ids"].records == 50
