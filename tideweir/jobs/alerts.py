"""Jobs that queue notifications in an ``outbox`` table, and the job that sends them.

Alerts are queued exactly once. They are sent only if a gateway is provided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tideweir.functions.json_values import json_record
from tideweir.functions.numbers import format_decimal
from tideweir.functions.text import render_template, stable_uuid
from tideweir.operators.messages import MESSAGE_ID, decode_complete, encode_messages
from tideweir.operators.shaping import threshold_filter
from tideweir.sinks.alerts import Gateway, deliver_alerts
from tideweir.sinks.tables import AppendTable
from tideweir.sinks.topics import TopicFolder
from tideweir.sources.files import stream_files
from tideweir.sources.schemas import SENSOR_SAMPLES
from tideweir.sources.topics import stream_topic
from tideweir.streaming.redelivery import deduplicate_messages
from tideweir.streaming.runner import RUN_ONCE, MicroBatch, RunOptions, run_stream

# Message templates for the two alert types.
CPU_SPIKE_TEMPLATE = "Warning! CPU spike of {load} detected."
FEED_POST_TEMPLATE = "HEY! A new post is up on {site}!\n{title} \nmatched tag '{tag}'\nsee more here {link}"


def build_spike_alerts(spikes: DataFrame, sender: str, recipient: str) -> DataFrame:
    """Build one text alert per CPU spike, with ``alert_id``, ``alert_text`` and a JSON ``body`` for the gateway."""
    alerts = spikes.withColumns(
        {
            "alert_text": render_template(
                CPU_SPIKE_TEMPLATE, load=format_decimal("cpu_load")
            ),
            "alert_id": stable_uuid(lit("cpu_spike"), "stream_id", "seq"),
            "sender": lit(sender),
            "recipient": lit(recipient),
        }
    )
    body_fields = {"from": "sender", "to": "recipient", "text": "alert_text"}
    return alerts.withColumn(
        "body",
        json_record(*[col(column).alias(key) for key, column in body_fields.items()]),
    )


def post_alerts(messages: DataFrame, site: str) -> DataFrame:
    """Build one chat notification per well-formed post, with ``alert_id``, ``alert_text`` and a webhook ``body``."""
    posts = decode_complete(
        messages, {"title": "string", "TAG_MATCH": "string", "id": "string"}
    )
    alerts = posts.select(
        "partition_no",
        "msg_offset",
        stable_uuid(*MESSAGE_ID).alias("alert_id"),
        render_template(
            FEED_POST_TEMPLATE,
            site=lit(site),
            title="title",
            tag="TAG_MATCH",
            link="id",
        ).alias("alert_text"),
    )
    return alerts.withColumn("body", json_record(col("alert_text").alias("text")))


def queue_cpu_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    threshold: float = 50.0,
    sender: str = "monitoring",
    recipient: str = "on-call",
    gateway: Gateway | None = None,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Publish CPU loads above ``threshold`` to the ``spikes`` topic and queue a text alert for each."""
    topic = TopicFolder(spark, f"{output}/spikes")
    outbox = AppendTable(spark, f"{output}/outbox")
    samples = stream_files(spark, source, SENSOR_SAMPLES, options.files_per_batch).drop(
        "pressure"
    )

    def process_batch(batch: MicroBatch) -> None:
        topic.publish(encode_messages(batch.rows, "stream_id"), "seq", batch.token)
        outbox.append(build_spike_alerts(batch.rows, sender, recipient), batch.token)
        if gateway is not None:
            send_alerts(spark, output, gateway=gateway)

    run_stream(
        threshold_filter(samples, "cpu_load", threshold),
        process_batch,
        f"{output}/checkpoint",
        options,
    )
    return outbox.read()


def queue_post_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    site: str = "forum.example",
    topic: str = "feed_posts",
    gateway: Gateway | None = None,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Queue a chat notification for each matched feed post on a topic."""
    outbox = AppendTable(spark, f"{output}/outbox")

    def process_batch(batch: MicroBatch) -> None:
        outbox.append(post_alerts(deduplicate_messages(batch), site), batch.token)
        if gateway is not None:
            send_alerts(spark, output, gateway=gateway)

    run_stream(
        stream_topic(spark, source, topic, options.files_per_batch),
        process_batch,
        f"{output}/checkpoint",
        options,
    )
    return outbox.read()


def send_alerts(
    spark: SparkSession, output: str, *, gateway: Gateway, max_attempts: int = 3
) -> DataFrame:
    """Send the pending alerts in a job's ``outbox`` and record each alert's status in ``deliveries``."""
    outbox = AppendTable(spark, f"{output}/outbox").read()
    return deliver_alerts(
        outbox, f"{output}/deliveries", gateway, max_attempts=max_attempts
    )
