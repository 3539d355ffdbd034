"""Queries on sensor data: pressure from presses and CPU load from servers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideweir.jobs import alerts, sensors
from tideweir.operators.episodes import (
    episode_stats,
    find_episodes,
    spike_frames,
    threshold_events,
)
from tideweir.operators.ordering import take_first_rows
from tideweir.plans.catalog import load, get_table_path
from tideweir.session import new_work_dir
from tideweir.sources.schemas import SENSOR_SAMPLES

SPIKE_LOAD = 50.0
CPU_FRAME_SPAN = timedelta(milliseconds=100)

_SAMPLES_TABLE = "sensor_samples"
_SAMPLED_ORDER = ["sampled_at", "seq"]
_EPISODE_TIME_RENAMES = {"on_sampled_at": "started_at", "off_sampled_at": "ended_at"}


def _load_samples(spark: SparkSession, tables: str, value_col: str) -> DataFrame:
    return load(spark, tables, _SAMPLES_TABLE).select(
        "seq", "stream_id", "sampled_at", value_col
    )


def sensor_stream_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five samples of each stream, to preview what a new device sends."""
    return take_first_rows(
        load(spark, tables, _SAMPLES_TABLE), _SAMPLED_ORDER, 5, "stream_id"
    )


def pressure_state_events(spark: SparkSession, tables: str) -> DataFrame:
    """Detect each press's ON and OFF transitions in event-time order."""
    transitions = threshold_events(
        _load_samples(spark, tables, "pressure"),
        "stream_id",
        _SAMPLED_ORDER,
        "pressure",
    )
    return sensors.to_pressure_events(transitions)


def pressure_episode_means(spark: SparkSession, tables: str) -> DataFrame:
    """Return the start time, end time, reading count and mean pressure of each completed episode."""
    episodes = episode_stats(
        _load_samples(spark, tables, "pressure"),
        "stream_id",
        _SAMPLED_ORDER,
        "pressure",
    )
    return episodes.withColumnsRenamed(_EPISODE_TIME_RENAMES).select(
        "stream_id",
        "episode_no",
        "started_at",
        "ended_at",
        "readings",
        col("mean").alias("pressure_average"),
    )


def pressure_episode_job(spark: SparkSession, tables: str) -> DataFrame:
    """Detect ON and OFF events in a streaming job. Each OFF event includes its episode's mean pressure."""
    return sensors.pressure_episodes(
        spark, get_table_path(tables, _SAMPLES_TABLE), new_work_dir(spark, "episodes")
    )


def cpu_spike_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Group consecutive CPU spikes into incidents, including incidents that are still open."""
    incidents = find_episodes(
        _load_samples(spark, tables, "cpu_load"),
        "stream_id",
        _SAMPLED_ORDER,
        "cpu_load",
        SPIKE_LOAD,
    )
    renamed = incidents.withColumnsRenamed(
        {**_EPISODE_TIME_RENAMES, "on_seq": "first_seq", "peak": "peak_load"}
    )
    return renamed.select(
        "first_seq", "stream_id", "started_at", "ended_at", "spikes", "peak_load"
    )


def cpu_spike_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Return all samples in the 100 ms tumbling windows whose first sample is a spike."""
    samples = _load_samples(spark, tables, "cpu_load")
    frames = spike_frames(
        samples, "stream_id", _SAMPLED_ORDER, "cpu_load", CPU_FRAME_SPAN, SPIKE_LOAD
    )
    return frames.select(
        "seq",
        "stream_id",
        "cpu_load",
        "frame_start",
        col("first_value").alias("first_load"),
    )


def cpu_spike_alert_job(spark: SparkSession, tables: str) -> DataFrame:
    """Queue one text alert per CPU spike and return the outbox."""
    outbox = alerts.queue_cpu_alerts(
        spark, get_table_path(tables, _SAMPLES_TABLE), new_work_dir(spark, "cpu-alerts")
    )
    return outbox.select(
        "seq", "stream_id", "sampled_at", "cpu_load", "alert_text", "alert_id"
    )


def sample_chunk_export_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the samples to a two-phase commit sink and read them back with their ``chunk_id``."""
    output_dir = new_work_dir(spark, "chunk-export")
    sensors.export_chunks(spark, get_table_path(tables, _SAMPLES_TABLE), output_dir)
    reader = spark.read.schema(f"{SENSOR_SAMPLES}, chunk_id string")
    return reader.parquet(f"{output_dir}/chunks", recursiveFileLookup=True)
