"""Jobs for JSON Lines game telemetry. ``source`` contains text files, or a landing table if ``feed`` is set."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tideweir.functions.json_values import json_string, with_json_object
from tideweir.operators.lines import parse_json_lines, write_audit
from tideweir.operators.messages import encode_messages, header, message_key
from tideweir.operators.ordering import with_sequence
from tideweir.operators.shaping import with_processing_time
from tideweir.session import truncate_lineage
from tideweir.sinks.tables import AppendTable
from tideweir.sinks.topics import DEFAULT_PARTITIONS, TopicFolder
from tideweir.sources.lines import stream_lines, with_line_ids
from tideweir.sources.schemas import TICK_COLUMN_TYPES
from tideweir.streaming.runner import (
    RUN_ONCE,
    RUN_WITH_RETRIES,
    MicroBatch,
    RunOptions,
    run_stream,
)

PLAYER_KEY = "steamid"
AUDIT_CHUNK_ROWS = 50

_LINE_COLUMNS = ("file_name", "line_id", "line_text")
_STANDARD_COLUMNS = {
    "file_name": "string",
    "line_id": "bigint",
    "timestamp": "timestamp",
}

log = logging.getLogger(__name__)


def _with_player(lines: DataFrame) -> DataFrame:
    """Add a ``player`` column, null unless the line is a single JSON object with a string at ``PLAYER_KEY``."""
    parsed = with_json_object(lines, "_record", "line_text", [PLAYER_KEY])
    return parsed.withColumn("player", json_string(col("_record")[PLAYER_KEY])).drop(
        "_record"
    )


def _publish(
    topic: TopicFolder, batch: MicroBatch, feed: str | None, *, keep_unkeyed: bool
) -> DataFrame:
    """Publish a batch of lines verbatim, with the file name and line ID in the message headers."""
    lines = batch.keep(_with_player(with_line_ids(batch.rows)))
    if not keep_unkeyed:
        lines = lines.where("player IS NOT NULL")
    # Line IDs are globally ordered in a landing table, but restart for each text file.
    order_columns = ["file_name", "line_id"] if feed is None else ["line_id"]
    messages = encode_messages(
        lines, "player", "line_text", {"file_name": "file_name", "line_id": "line_id"}
    )
    return topic.publish(messages, order_columns, batch.token)


def _decode_messages(messages: DataFrame) -> DataFrame:
    return messages.select(
        header("line_id").cast("bigint").alias("line_id"),
        header("file_name").alias("file_name"),
        message_key().alias("message_key"),
        col("msg_value").cast("string").alias("line_text"),
        "partition_no",
        "msg_offset",
    )


def publish_ticks(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    feed: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Publish records that have a player key to the ``ticks`` topic, preserving per-player order."""
    topic = TopicFolder(spark, f"{output}/ticks", partitions)
    lines = stream_lines(spark, source, feed, options.files_per_batch)
    run_stream(
        lines,
        lambda batch: _publish(topic, batch, feed, keep_unkeyed=False),
        f"{output}/checkpoint",
        options,
    )
    return _decode_messages(topic.read()).withColumnRenamed(
        "line_text", "message_value"
    )


def load_ticks(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    feed: str | None = None,
    types: Mapping[str, str] = TICK_COLUMN_TYPES,
    load_time: datetime | None = None,
    options: RunOptions = RUN_WITH_RETRIES,
) -> DataFrame:
    """Load JSON Lines into the typed ``table`` via the ``ticks`` topic and write invalid lines to ``quarantine``.

    ``types`` maps JSON keys to column types and defines the schema when the table is created. A missing
    ``timestamp`` is filled with ``load_time``, which defaults to the batch's processing time.
    """
    topic = TopicFolder(spark, f"{output}/ticks")
    quarantine = AppendTable(spark, f"{output}/quarantine")
    schema = _STANDARD_COLUMNS | {
        key.lower(): type_name for key, type_name in types.items()
    }
    table = AppendTable(spark, f"{output}/table", schema)

    def process_batch(batch: MicroBatch) -> None:
        lines = _decode_messages(
            _publish(topic, batch, feed, keep_unkeyed=True)
        ).select(*_LINE_COLUMNS)
        records = batch.keep(parse_json_lines(lines, types))
        quarantine.append(
            records.where("problem IS NOT NULL").select(*_LINE_COLUMNS, "problem"),
            batch.token,
        )
        processing_time = load_time or datetime.now(UTC)
        valid_records = with_processing_time(
            records.where("problem IS NULL"),
            "timestamp",
            processing_time,
            only_if_missing=True,
        )
        table.append(valid_records, batch.token)
        log.info(
            "wrote %d records with timestamps from %s to %s",
            *write_audit(valid_records, "timestamp").first(),
        )

    run_stream(
        stream_lines(spark, source, feed, options.files_per_batch),
        process_batch,
        f"{output}/checkpoint",
        options,
    )
    return table.read()


def audit_chunks(
    lines: DataFrame,
    load_time: datetime | None = None,
    chunk_rows: int = AUDIT_CHUNK_ROWS,
) -> DataFrame:
    """Return the row count, time range and missing-timestamp count per ``chunk_rows`` records of each file."""
    valid_records = parse_json_lines(lines, {"timestamp": "timestamp"}).where(
        "problem IS NULL"
    )
    flagged = valid_records.select(
        "file_name",
        "line_id",
        "timestamp",
        col("timestamp").isNull().alias("is_stamped"),
    )
    # Truncate lineage: with_sequence scans its input more than once, and parsing is by far the most expensive step.
    records = truncate_lineage(
        with_processing_time(flagged, "timestamp", load_time, only_if_missing=True)
    )
    chunked = with_sequence(records, "line_id", "file_name", chunk_size=chunk_rows)
    return write_audit(
        chunked,
        "timestamp",
        ["file_name", "chunk_no"],
        stamped_records=count_if("is_stamped"),
    )
