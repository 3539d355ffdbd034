"""Jobs for processing online retail invoice lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideweir.functions.csv_fields import parse_decimal, parse_integer
from tideweir.functions.numbers import stable_sum
from tideweir.functions.times import US_DATETIME_FORMAT, parse_time
from tideweir.operators.chunks import CHUNK_ROWS
from tideweir.operators.invoices import (
    pack_invoice_lines,
    revenue_by_code,
    unpack_invoice_lines,
)
from tideweir.operators.lines import parse_csv_lines
from tideweir.operators.messages import encode_messages, message_key
from tideweir.session import spread
from tideweir.sinks.tables import AppendTable, KeyedTable
from tideweir.sinks.topics import TopicFolder
from tideweir.sources.files import stream_files
from tideweir.sources.lines import stream_lines, with_line_ids
from tideweir.sources.schemas import RETAIL_LINES
from tideweir.sources.topics import stream_topic
from tideweir.streaming.redelivery import deduplicate_messages
from tideweir.streaming.runner import RUN_ONCE, MicroBatch, RunOptions, run_stream

EXPORT_HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price"


def _identity(field: Column) -> Column:
    return field


_EXPORT_PARSERS = {
    "invoice_no": _identity,
    "stock_code": _identity,
    "description": _identity,
    "quantity": parse_integer,
    "invoice_time": lambda field: parse_time(field, US_DATETIME_FORMAT),
    "price": parse_decimal,
}


def revenue_per_chunk(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    chunk_rows: int = CHUNK_ROWS,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish CSV exports in chunks to the ``transactions`` topic and sum revenue by chunk and stock code.

    Each file is published once. All new files in a run form one export, and chunk numbering continues from
    the previous export. ``csv_options`` (e.g. ``encoding``) are passed to Spark's CSV reader.
    """
    topic = TopicFolder(spark, f"{output}/transactions")

    def process_batch(batch: MicroBatch) -> None:
        chunk_offset = topic.notes(before=batch.token).get("chunks", 0)
        chunks = batch.keep(
            pack_invoice_lines(
                batch.keep(batch.rows), chunk_rows, first_chunk=chunk_offset
            )
        )
        messages = encode_messages(chunks, "message_key", "message_value")
        topic.publish(
            messages, "chunk_no", batch.token, chunks=chunk_offset + chunks.count()
        )

    lines = stream_files(
        spark, source, RETAIL_LINES, file_format="csv", **(csv_options or {})
    )
    run_stream(lines, process_batch, f"{output}/checkpoint")
    published_lines = unpack_invoice_lines(spread(topic.read())).withColumn(
        "chunk_no", message_key().cast("bigint")
    )
    return revenue_by_code(
        published_lines.where("stock_code != ''"), within="chunk_no"
    ).drop("line_count")


def ingest_exports(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    feed: str | None = None,
    options: RunOptions = RUN_ONCE,
) -> dict[str, DataFrame]:
    """Load raw CSV exports into the typed ``lines`` table and write malformed lines to ``quarantine``.

    ``source`` contains text files, or a landing table if ``feed`` is set. Returns the two output tables
    under the keys 'ok' and 'bad'.
    """
    table = AppendTable(spark, f"{output}/lines")
    quarantine = AppendTable(spark, f"{output}/quarantine")

    def process_batch(batch: MicroBatch) -> None:
        parsed = batch.keep(
            parse_csv_lines(with_line_ids(batch.rows), EXPORT_HEADER, _EXPORT_PARSERS)
        )
        table.append(
            parsed.where("problem IS NULL").drop("line_text", "problem"), batch.token
        )
        quarantine.append(
            parsed.where("problem IS NOT NULL").drop(*_EXPORT_PARSERS), batch.token
        )

    run_stream(
        stream_lines(spark, source, feed, options.files_per_batch),
        process_batch,
        f"{output}/checkpoint",
        options,
    )
    return {"ok": table.read(), "bad": quarantine.read()}


def keep_revenue_totals(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    topic: str = "transactions",
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Maintain line count and revenue per stock code in the keyed ``totals`` table from a topic of chunks."""
    totals = KeyedTable(spark, f"{output}/totals", "stock_code")

    def aggregate_totals(partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("stock_code").agg(
            F.sum("line_count").alias("line_count"),
            stable_sum("revenue").alias("revenue"),
        )

    def process_batch(batch: MicroBatch) -> None:
        totals.merge(
            revenue_by_code(unpack_invoice_lines(deduplicate_messages(batch))),
            aggregate_totals,
            batch.token,
        )

    run_stream(
        stream_topic(spark, source, topic, options.files_per_batch),
        process_batch,
        f"{output}/checkpoint",
        options,
    )
    return totals.read()
