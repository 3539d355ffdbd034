"""Jobs for processing sensor samples: pressure episodes, CPU spikes, and export to a custom writer or store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tideweir.folders import Location
from tideweir.operators.shaping import threshold_filter
from tideweir.sinks.chunk_stream import ChunkStore, ParquetChunkStore, write_stream_with
from tideweir.sinks.tables import AppendTable
from tideweir.sinks.writers import CHUNK_ROWS, Writer, write_with
from tideweir.sources.files import stream_files
from tideweir.sources.schemas import SENSOR_SAMPLES
from tideweir.streaming import stateful
from tideweir.streaming.progress import ProgressLog
from tideweir.streaming.runner import (
    RUN_ONCE,
    RUN_WITH_RETRIES,
    MicroBatch,
    RunOptions,
    run_stream,
    run_writer,
    stream_id,
)

PRESSURE_EVENT = "PressureState"


def to_pressure_events(transitions: DataFrame) -> DataFrame:
    """Convert ON/OFF state transitions to named pressure events."""
    event_name = lit(PRESSURE_EVENT).alias("event_name")
    return transitions.select(
        "seq",
        "stream_id",
        col("sampled_at").alias("event_time"),
        event_name,
        "event_value",
    )


def pressure_episodes(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    threshold: float = 0.0,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Write pressure ON and OFF events to ``events`` and each completed episode's mean to ``averages``.

    Samples are processed in arrival order. Returns the events, with ``pressure_average`` set on OFF events.
    """
    events = AppendTable(spark, f"{output}/events")
    averages = AppendTable(spark, f"{output}/averages")
    samples = stream_files(
        spark, source, SENSOR_SAMPLES, options.files_per_batch
    ).where("pressure IS NOT NULL")

    def process_batch(batch: MicroBatch) -> None:
        transitions = stateful.detect_episode_events(
            batch,
            batch.rows,
            "stream_id",
            "seq",
            "pressure",
            threshold,
            marks=["seq", "sampled_at"],
        )
        events.append(to_pressure_events(transitions), batch.token)
        completed_episodes = transitions.where("event_value = 'OFF'").withColumnRenamed(
            "mean", "pressure_average"
        )
        averages.append(completed_episodes.drop("event_value"), batch.token)

    run_stream(samples.drop("cpu_load"), process_batch, f"{output}/checkpoint", options)
    return events.read().join(
        averages.read().select("seq", "pressure_average"), "seq", "left"
    )


def export_samples(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    writer: Writer,
    chunk_rows: int = CHUNK_ROWS,
    options: RunOptions = RUN_WITH_RETRIES,
) -> None:
    """Send all samples to ``writer`` in chunks. If the writer fails, the batch is retried after a delay."""

    def process_batch(batch: MicroBatch) -> None:
        write_with(batch.rows, writer, "seq", batch.token, chunk_rows)

    samples = stream_files(spark, source, SENSOR_SAMPLES, options.files_per_batch)
    run_stream(samples, process_batch, f"{output}/checkpoint", options)


def export_chunks(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    store: ChunkStore | None = None,
    chunk_rows: int = CHUNK_ROWS,
    options: RunOptions = RUN_WITH_RETRIES,
) -> None:
    """Write each sample to ``store`` exactly once using a two-phase commit.

    The default store writes Parquet files under ``chunks``. Unlike with `export_samples`, readers never
    see a partial batch.
    """
    checkpoint = f"{output}/checkpoint"
    store = store or ParquetChunkStore((Location(spark, output) / "chunks").uri())
    samples = stream_files(spark, source, SENSOR_SAMPLES, options.files_per_batch)
    run_writer(
        spark,
        write_stream_with(samples, store, stream_id(spark, checkpoint), chunk_rows),
        checkpoint,
        options,
    )


def forward_spikes(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    above: float = 50.0,
    input_counter: str = "input",
    spike_counter: str = "spikes",
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Append samples whose CPU load exceeds ``above`` to ``spikes`` and log input and spike counts to ``progress``.

    Returns the record count, cumulative total and whether it reached the milestone, per run and counter.
    """
    spikes = AppendTable(spark, f"{output}/spikes", SENSOR_SAMPLES)
    progress = ProgressLog(spark, f"{output}/progress", options.milestone)
    samples = progress.counted(
        stream_files(spark, source, SENSOR_SAMPLES, options.files_per_batch),
        input_counter,
    )
    spike_samples = progress.counted(
        threshold_filter(samples, "cpu_load", above), spike_counter
    )

    def process_batch(batch: MicroBatch) -> None:
        spikes.append(batch.rows, batch.token)

    run_stream(spike_samples, process_batch, f"{output}/checkpoint", options, progress)
    return progress.by_run()
