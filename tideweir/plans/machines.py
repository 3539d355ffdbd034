"""Queries on factory machine readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideweir.functions.times import to_epoch
from tideweir.jobs import machines
from tideweir.operators.downsampling import downsample, late_readings
from tideweir.operators.messages import header
from tideweir.operators.points import flatten_readings
from tideweir.plans.catalog import load, get_table_path
from tideweir.session import new_work_dir
from tideweir.sources.measurements import get_history_end, scan_recent
from tideweir.sources.schemas import MACHINE_FIELDS, MACHINE_TAGS
from tideweir.sources.topics import read_topic

# Map tag and field column names to their keys in health messages.
HEALTH_TAGS = {"machine_id": "machineID", "barcode": "barcode", "provider": "provider"}
HEALTH_FIELDS = {
    "temperature": "temperature",
    "machine_load": "load",
    "power": "power",
    "vibration": "vibration",
}

_READINGS_TABLE = "machine_readings"


def machine_poll_job(spark: SparkSession, tables: str) -> DataFrame:
    """Poll the full history at 30-second intervals and return the published readings."""
    history_end = get_history_end(
        load(spark, tables, _READINGS_TABLE), machines.POLL_INTERVAL
    )
    published_df = machines.poll_measurement(
        spark,
        get_table_path(tables, _READINGS_TABLE),
        new_work_dir(spark, "polls"),
        until=history_end,
    )
    return published_df.select(
        "seq",
        "poll_time",
        "message_key",
        "event_time",
        "barcode",
        "provider",
        *MACHINE_FIELDS,
        "uuid",
    )


def machine_downsample_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream each machine's mean temperature per closed one-minute window into a point table."""
    points_df = machines.downsample_to_points(
        spark,
        get_table_path(tables, _READINGS_TABLE),
        new_work_dir(spark, "downsampling"),
    )
    return points_df.select("tags.machine_id", "time", "fields.temperature")


def machine_poll_downsample_job(spark: SparkSession, tables: str) -> DataFrame:
    """Poll the full history into a topic, downsample it per machine and return the resulting points."""
    history_end = get_history_end(
        load(spark, tables, _READINGS_TABLE), machines.POLL_INTERVAL
    )
    points_df = machines.poll_and_downsample(
        spark,
        get_table_path(tables, _READINGS_TABLE),
        new_work_dir(spark, "polled"),
        until=history_end,
    )
    return points_df.select("tags.machine_id", "time", "fields.temperature")


def machine_downsample_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Compute one-minute means of all four fields per machine."""
    return downsample(
        machines.select_valid_readings(
            load(spark, tables, _READINGS_TABLE), MACHINE_FIELDS
        ),
        "machine_id",
        MACHINE_FIELDS,
    )


def machine_downsample_live_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the means of all four fields for one-minute windows closed by the watermark."""
    return machines.downsample_live(
        spark,
        get_table_path(tables, _READINGS_TABLE),
        new_work_dir(spark, "live-windows"),
    )


def machine_downsample_current_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest mean temperature emitted for each one-minute window, including open windows."""
    return machines.downsample_open_windows(
        spark,
        get_table_path(tables, _READINGS_TABLE),
        new_work_dir(spark, "open-windows"),
    )


def machine_downsample_strict_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the one-minute windows closed by each machine's own event time, dropping late readings."""
    return machines.downsample_strictly(
        spark,
        get_table_path(tables, _READINGS_TABLE),
        new_work_dir(spark, "strict-windows"),
    )


def machine_late_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Return temperature readings that arrived after their one-minute window closed, with their lateness."""
    readings_df = load(spark, tables, _READINGS_TABLE).where("temperature IS NOT NULL")
    late_df = late_readings(
        machines.select_valid_readings(readings_df, []), "machine_id", "seq"
    )
    return late_df.select("seq", "machine_id", "event_time", "window_end", "late_by_ms")


def machine_latest_reading_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert each machine's latest reading from the stream into a keyed table and return the table."""
    return machines.keep_latest_readings(
        spark,
        get_table_path(tables, _READINGS_TABLE),
        new_work_dir(spark, "latest-readings"),
    )


def machine_recent_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return the readings from the latest five-minute polling interval."""
    recent_df = scan_recent(load(spark, tables, _READINGS_TABLE))
    return recent_df.select(
        "seq",
        "machine_id",
        *MACHINE_FIELDS,
        "event_time",
        to_epoch("event_time", "ms").alias("event_ms"),
    )


def machine_points_store(spark: SparkSession, tables: str) -> DataFrame:
    """Store all readings as points with tags and fields, merging duplicates."""
    return machines.store_points(
        spark, get_table_path(tables, _READINGS_TABLE), new_work_dir(spark, "points")
    ).drop("date")


def machine_rollup_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Store mean temperatures per minute, hour and day as three measurements and read them back."""
    points_df = machines.store_rollup_tiers(
        spark, get_table_path(tables, _READINGS_TABLE), new_work_dir(spark, "tiers")
    )
    reading_count = col("fields.readings").cast("bigint").alias("readings")
    return points_df.select(
        "tags.tier", "tags.machine_id", "time", reading_count, "fields.temperature"
    )


def machine_health_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten each nested health message into one row of tags and fields."""
    messages_df = read_topic(
        spark, get_table_path(tables, "topic_messages"), "machine_health"
    )
    return flatten_readings(messages_df, HEALTH_TAGS, HEALTH_FIELDS).select(
        "partition_no",
        "msg_offset",
        "broker_time",
        *MACHINE_TAGS,
        *MACHINE_FIELDS,
        header("uuid").alias("uuid"),
    )
