"""Publish keyed messages to a file-backed topic or to Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tideweir.functions.columns import Names, to_name_list, evaluate_once
from tideweir.operators.ordering import with_sequence
from tideweir.sinks.tables import AppendTable
from tideweir.sources.schemas import TOPIC_MESSAGES

DEFAULT_PARTITIONS = 8
MESSAGES_PER_TASK = 100_000

# Producer settings for compressed topics: large batches with a long linger time compress best.
KAFKA_BATCH_BYTES = 10_485_760
KAFKA_LINGER_MS = 1_000


class TopicFolder(AppendTable):
    """A replayable message log stored as Parquet and read by `stream_topic`.

    Messages with the same key go to the same partition, and null-key messages are spread across all
    partitions. Within a partition, offsets start at 0 and are contiguous across batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = DEFAULT_PARTITIONS,
        compression: str | None = None,
    ):
        if partitions < 1:
            raise ValueError("a topic needs at least one partition")
        super().__init__(spark, path, TOPIC_MESSAGES, compression=compression)
        self.name = self.folder.path.rpartition("/")[2]
        self.partitions = partitions
        existing = self.notes().get("partitions", partitions)
        if existing != partitions:
            raise ValueError(
                f"{path} has {existing} partitions; another number would reorder its keys"
            )

    def publish(
        self,
        messages: DataFrame,
        order: Names,
        token: str | None = None,
        **metadata: object,
    ) -> DataFrame:
        """Append the output of `encode_messages`, ordered by ``order``, and return the messages as stored."""
        if not self.has(token):
            offsets = self._next_offsets()
            metadata |= {"partitions": self.partitions, "first_offsets": offsets}
            token = self.append(
                self._positioned(messages, to_name_list(order), offsets),
                token,
                metadata,
            )
        return self.read_commit(token)

    def _positioned(
        self, messages: DataFrame, order: list[str], first_offsets: list[int]
    ) -> DataFrame:
        key_hash = when(col("msg_key").isNull(), xxhash64(*order)).otherwise(
            xxhash64("msg_key")
        )
        sort_keys = {f"_order_{name}": col(name) for name in order}
        # Spark would otherwise constant-fold a literal key and then reshuffle the messages into fewer tasks.
        partition = evaluate_once(
            pmod(key_hash, lit(self.partitions)).cast("int")
        ).alias("partition_no")
        records = messages.withColumns(sort_keys).select(
            *sort_keys, partition, "msg_key", "msg_value", "headers"
        )
        offsets = None
        if any(first_offsets):
            offset_columns = posexplode(lit(first_offsets)).alias(
                "partition_no", "rows_before"
            )
            offsets = self.spark.range(1, numPartitions=1).select(offset_columns)
        numbered = with_sequence(
            records,
            list(sort_keys),
            "partition_no",
            into="msg_offset",
            carried=offsets,
            task_rows=MESSAGES_PER_TASK,
        )
        return numbered.withColumns(
            {"topic": lit(self.name), "broker_time": current_timestamp()}
        )

    def _next_offsets(self) -> list[int]:
        """Return each partition's next offset: the latest commit's maximum + 1, or its start offset if empty."""
        offsets = self.notes().get("first_offsets", [0] * self.partitions)
        if latest := next(self._newest_first(), None):
            for partition, last in (
                self.read_commit(latest.token)
                .groupBy("partition_no")
                .max("msg_offset")
                .collect()
            ):
                offsets[partition] = last + 1
        return offsets


def kafka_producer_options(
    servers: str, topic: str, compression: str | None = None
) -> dict[str, str]:
    options = {"kafka.bootstrap.servers": servers, "topic": topic}
    if compression is not None:
        options["kafka.compression.type"] = compression
        options["kafka.batch.size"] = str(KAFKA_BATCH_BYTES)
        options["kafka.linger.ms"] = str(KAFKA_LINGER_MS)
    return options


def publish_to_kafka(
    messages: DataFrame, servers: str, topic: str, compression: str | None = None
) -> None:
    """Publish messages with at-least-once delivery. Requires Spark's Kafka connector on the classpath.

    Per-key ordering holds only within a single producer, so messages are repartitioned by key.
    Null-key messages have no ordering requirement and are spread across all tasks.
    """
    null_key_salt = when(col("msg_key").isNull(), col("msg_offset"))
    ordered = messages.repartition(col("msg_key"), null_key_salt).sortWithinPartitions(
        "partition_no", "msg_offset"
    )
    records = ordered.select(
        col("msg_key").alias("key"), col("msg_value").alias("value"), "headers"
    )
    records.write.format("kafka").options(
        **kafka_producer_options(servers, topic, compression)
    ).save()
