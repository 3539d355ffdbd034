"""Message serialization and revenue aggregation for online retail invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tideweir.functions.columns import Names, to_name_list
from tideweir.functions.numbers import finite_or_null, stable_sum
from tideweir.functions.times import (
    SQL_DATETIME_FORMAT,
    US_DATETIME_FORMAT,
    format_time,
    parse_time,
)
from tideweir.operators.chunks import CHUNK_ROWS, pack_chunks, unpack_chunks
from tideweir.operators.ordering import with_sequence

_MESSAGE_TYPES = {
    "Invoice": "string",
    "StockCode": "string",
    "Quantity": "bigint",
    "Price": "double",
    "InvoiceDate": "string",
}


def pack_invoice_lines(
    lines: DataFrame, chunk_rows: int = CHUNK_ROWS, first_chunk: int = 0
) -> DataFrame:
    """Serialize lines in ``line_id`` order as column-oriented, strict JSON messages numbered from ``first_chunk``.

    Unparseable dates and non-finite prices become null; no lines are dropped or reordered as a result.
    """
    columns = {
        "Invoice": "invoice_no",
        "StockCode": "stock_code",
        "Quantity": "quantity",
        "Price": finite_or_null("price"),
        "InvoiceDate": format_time(
            parse_time("invoice_date", US_DATETIME_FORMAT), SQL_DATETIME_FORMAT
        ),
    }
    numbered = with_sequence(lines, "line_id", chunk_size=chunk_rows)
    offset_cols = {
        "row_no": col("row_no") + first_chunk * chunk_rows,
        "chunk_no": col("chunk_no") + first_chunk,
    }
    return pack_chunks(numbered.withColumns(offset_cols), columns, first="line_id")


def unpack_invoice_lines(messages: DataFrame) -> DataFrame:
    """Parse column-oriented messages into typed invoice lines, with each message's partition, offset and key."""
    return unpack_chunks(messages, _MESSAGE_TYPES).select(
        "partition_no",
        "msg_offset",
        "msg_key",
        "row_index",
        col("Invoice").alias("invoice_no"),
        col("StockCode").alias("stock_code"),
        col("Quantity").alias("quantity"),
        finite_or_null("Price").alias("price"),
        parse_time("InvoiceDate", SQL_DATETIME_FORMAT).alias("invoice_time"),
    )


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add ``revenue`` as quantity times price. It is negative for cancellations and null if either input is missing."""
    return lines.withColumn("revenue", col("quantity") * finite_or_null("price"))


def revenue_by_code(lines: DataFrame, within: Names = ()) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` by stock code and any ``within`` columns, such as a message key.

    Lines with a null stock code are excluded. A group's revenue is 0 if all its lines have null revenue.
    """
    return (
        with_revenue(lines.where("stock_code IS NOT NULL"))
        .groupBy(*to_name_list(within), "stock_code")
        .agg(count("*").alias("line_count"), stable_sum("revenue").alias("revenue"))
    )
