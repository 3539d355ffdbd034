"""Queries that move telemetry, logs and events through topics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tideweir.jobs import alerts, consumers, logs, telemetry
from tideweir.operators.history import bucket_first
from tideweir.operators.lines import parse_json_lines
from tideweir.operators.messages import device_events
from tideweir.plans.catalog import load, get_table_path
from tideweir.session import new_work_dir
from tideweir.sources.lines import select_feed_lines
from tideweir.sources.schemas import TICK_COLUMN_TYPES

# A fixed load time keeps the results deterministic.
LOAD_TIME = datetime(2024, 3, 12, tzinfo=UTC)

_LANDING = "landing_lines"
_ARCHIVE = "topic_messages"


def tick_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load valid game telemetry lines into a typed table and return it."""
    source_path = get_table_path(tables, _LANDING)
    output_dir = new_work_dir(spark, "tick-load")
    return telemetry.load_ticks(
        spark, source_path, output_dir, feed="ticks", load_time=LOAD_TIME
    ).drop("file_name")


def tick_reject_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and first line ID of invalid telemetry lines per file and rejection reason."""
    parsed_df = parse_json_lines(
        select_feed_lines(load(spark, tables, _LANDING), "ticks"), TICK_COLUMN_TYPES
    )
    grouped_rejects = parsed_df.where("problem IS NOT NULL").groupBy(
        "file_name", "problem"
    )
    return grouped_rejects.agg(
        count("*").alias("lines"), F.min("line_id").alias("first_line_id")
    )


def tick_topic_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish telemetry records keyed by player and return the messages with their partitions and offsets."""
    source_path = get_table_path(tables, _LANDING)
    output_dir = new_work_dir(spark, "tick-topic")
    return telemetry.publish_ticks(spark, source_path, output_dir, feed="ticks").drop(
        "file_name"
    )


def tick_write_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count and time range of every 50-record chunk of each telemetry file."""
    return telemetry.audit_chunks(
        select_feed_lines(load(spark, tables, _LANDING), "ticks"), LOAD_TIME
    )


def log_shipping_job(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip access logs through a compressed topic and return each line with its number and host."""
    return logs.ship_logs(
        spark,
        get_table_path(tables, _LANDING),
        new_work_dir(spark, "log-shipping"),
        feed="access",
    )


def access_log_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the position, key and host of each archived access log message."""
    return logs.read_log_topic(
        spark, get_table_path(tables, _ARCHIVE), new_work_dir(spark, "log-hosts")
    )


def event_handler_job(spark: SparkSession, tables: str) -> DataFrame:
    """Handle UP and DOWN device events and return the action taken for each."""
    return consumers.handle_events(
        spark, get_table_path(tables, _ARCHIVE), new_work_dir(spark, "actions")
    ).drop("event_value")


def event_first_per_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first event per device, event name and chart bucket. Duplicate messages do not affect the result."""
    events_df = device_events(
        load(spark, tables, _ARCHIVE).where(
            "topic = 'device_events' AND msg_key IS NOT NULL"
        )
    )
    order_columns = ["ts_ns", "partition_no", "msg_offset"]
    return bucket_first(
        events_df,
        ["stream_id", "event_name"],
        order_columns,
        keep=["ts_ns", "event_value"],
    )


def feed_post_alert_job(spark: SparkSession, tables: str) -> DataFrame:
    """Queue one chat notification per matched feed post and return the outbox."""
    return alerts.queue_post_alerts(
        spark, get_table_path(tables, _ARCHIVE), new_work_dir(spark, "post-alerts")
    ).drop("body")
