"""Jobs that publish JSON access logs to a topic and consume them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tideweir.functions.json_values import quote_json
from tideweir.operators.messages import (
    encode_messages,
    extract_log_fields,
    header,
    message_key,
)
from tideweir.sinks.tables import AppendTable
from tideweir.sinks.topics import TopicFolder
from tideweir.sources.lines import stream_lines, with_line_ids
from tideweir.sources.topics import stream_topic
from tideweir.streaming import stateful
from tideweir.streaming.redelivery import deduplicate_messages
from tideweir.streaming.runner import RUN_ONCE, MicroBatch, RunOptions, run_stream

LOG_TOPIC = "access_log"


def ship_logs(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    feed: str | None = None,
    compression: str = "gzip",
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Publish each log line to the ``access_log`` topic, keyed by its line number within its file.

    ``source`` holds text files, or a landing table if ``feed`` is set. Set ``compression`` to 'none' to
    disable it. Returns the lines decoded from the topic, with their ``host``.
    """
    topic = TopicFolder(spark, f"{output}/{LOG_TOPIC}", compression=compression)

    def publish_batch(batch: MicroBatch) -> None:
        if feed is None:
            numbered = with_line_ids(batch.rows).withColumnRenamed("line_id", "line_no")
        else:
            # In a landing table, a file's lines have non-contiguous IDs and may span batches.
            numbered = stateful.add_sequence_numbers(
                batch, batch.rows, "line_id", "file_name", into="line_no"
            )
        messages = encode_messages(
            batch.keep(numbered),
            "line_no",
            quote_json("line_text"),
            {"file_name": "file_name"},
        )
        topic.publish(messages, ["file_name", "line_no"], batch.token)

    run_stream(
        stream_lines(spark, source, feed, options.files_per_batch),
        publish_batch,
        f"{output}/checkpoint",
        options,
    )
    return extract_log_fields(topic.read()).select(
        header("file_name").alias("file_name"),
        message_key().cast("bigint").alias("line_no"),
        "line_text",
        "host",
    )


def read_log_topic(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    topic: str = LOG_TOPIC,
    fields: Sequence[str] = ("host",),
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Append each log message, even if malformed, to ``requests`` with its partition, offset, key and ``fields``."""
    requests = AppendTable(spark, f"{output}/requests")

    def decode_batch(batch: MicroBatch) -> None:
        decoded = extract_log_fields(deduplicate_messages(batch), fields).withColumn(
            "message_key", message_key()
        )
        requests.append(
            decoded.select("partition_no", "msg_offset", "message_key", *fields),
            batch.token,
        )

    run_stream(
        stream_topic(spark, source, topic, options.files_per_batch),
        decode_batch,
        f"{output}/checkpoint",
        options,
    )
    return requests.read()
