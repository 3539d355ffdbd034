"""General-purpose topic consumers: dispatching device events, tracking progress and forwarding to Kafka."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tideweir.operators.messages import MESSAGE_ID, device_events
from tideweir.operators.shaping import route_events
from tideweir.sinks.tables import AppendTable, KeyedTable
from tideweir.sinks.topics import publish_to_kafka
from tideweir.sources.topics import stream_topic
from tideweir.streaming.redelivery import deduplicate_messages
from tideweir.streaming.runner import RUN_ONCE, MicroBatch, RunOptions, run_stream

# Map each event value to its action.
DEFAULT_ROUTES = {"UP": "Up event processed", "DOWN": "Down event processed"}


def handle_events(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    topic: str = "device_events",
    routes: Mapping[str, str] = DEFAULT_ROUTES,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Deduplicate events and append those whose value matches a route to ``actions``, ignoring the rest."""
    actions = AppendTable(spark, f"{output}/actions")

    def dispatch_events(batch: MicroBatch) -> None:
        actions.append(
            route_events(device_events(deduplicate_messages(batch)), routes),
            batch.token,
        )

    run_stream(
        stream_topic(spark, source, topic, options.files_per_batch),
        dispatch_events,
        f"{output}/checkpoint",
        options,
    )
    return actions.read()


def track_progress(
    spark: SparkSession, source: str, output: str, *, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Consume all topics, maintain per-partition counts and offsets in ``progress``, and log the milestone."""
    key_cols = ["topic", "partition_no"]
    progress = KeyedTable(spark, f"{output}/progress", key_cols)
    size = coalesce(octet_length("msg_value"), lit(0)).alias("value_bytes")
    deliveries = stream_topic(spark, source, None, options.files_per_batch).select(
        *MESSAGE_ID, "broker_time", size
    )

    def aggregate_progress(partials: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("messages", "redelivered")]
        offsets = [
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        ]
        return partials.groupBy(*key_cols).agg(
            *sums, *offsets, F.sum("value_bytes").alias("value_bytes")
        )

    def merge_batch(batch: MicroBatch) -> None:
        # Count every row as a redelivery, then subtract one for each message's first delivery.
        all_rows = batch.rows.withColumns(
            {"messages": lit(0), "redelivered": lit(1), "value_bytes": lit(0)}
        )
        deduplicated = deduplicate_messages(batch).withColumns(
            {"messages": lit(1), "redelivered": lit(-1)}
        )
        offsets = dict.fromkeys(["first_offset", "last_offset"], col("msg_offset"))
        progress.merge(
            all_rows.unionByName(deduplicated).withColumns(offsets),
            aggregate_progress,
            batch.token,
        )

    run_stream(
        deliveries,
        merge_batch,
        f"{output}/checkpoint",
        replace(options, counter=options.counter or "processed"),
    )
    return progress.read()


def forward_to_kafka(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    servers: str,
    topic: str,
    compression: str | None = None,
    options: RunOptions = RUN_ONCE,
) -> None:
    """Forward messages from a topic folder to Kafka with at-least-once delivery, preserving per-key order."""

    def forward_batch(batch: MicroBatch) -> None:
        publish_to_kafka(batch.rows, servers, topic, compression)

    run_stream(
        stream_topic(spark, source, None, options.files_per_batch),
        forward_batch,
        f"{output}/checkpoint",
        options,
    )
