"""Batch and streaming topic readers. Every source returns the `TOPIC_MESSAGES` schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideweir.operators.messages import MESSAGE_ID
from tideweir.sources.files import read_parquet, stream_files
from tideweir.sources.schemas import TOPIC_MESSAGES

KAFKA_SCHEME = "kafka://"


def stream_topic(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    files_per_batch: int | None = None,
    start: str = "earliest",
) -> DataFrame:
    """Stream messages from one topic or from all topics. Duplicates are possible; see `deduplicate_messages`.

    ``source`` is either a directory of archived or published messages, which is always read from the beginning,
    or ``kafka://host:port``, which is read from ``start`` and requires Spark's Kafka connector.
    """
    if str(source).startswith(KAFKA_SCHEME):
        options = build_kafka_consumer_options(
            source.removeprefix(KAFKA_SCHEME), topic, start
        )
        return parse_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    messages = stream_files(spark, source, TOPIC_MESSAGES, files_per_batch)
    return messages if topic is None else messages.where(col("topic") == topic)


def read_topic(spark: SparkSession, source: str, topic: str) -> DataFrame:
    """Read all of a topic's retained messages from a directory, deduplicated by message ID."""
    messages = read_parquet(spark, source, TOPIC_MESSAGES)
    return messages.where(col("topic") == topic).dropDuplicates(list(MESSAGE_ID))


def build_kafka_consumer_options(
    servers: str, topic: str | None, start: str
) -> dict[str, str]:
    subscription = {"subscribePattern": ".*"} if topic is None else {"subscribe": topic}
    return {
        "kafka.bootstrap.servers": servers,
        **subscription,
        "startingOffsets": start,
        "includeHeaders": "true",
    }


def parse_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").alias("partition_no"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("broker_time"),
        "headers",
    )
