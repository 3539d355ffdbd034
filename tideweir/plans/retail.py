"""Queries on online retail invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideweir.jobs import retail
from tideweir.operators.invoices import (
    pack_invoice_lines,
    revenue_by_code,
    unpack_invoice_lines,
    with_revenue,
)
from tideweir.operators.lines import infer_csv_types
from tideweir.operators.shaping import merge_topics
from tideweir.plans.catalog import load, get_table_path
from tideweir.session import new_work_dir
from tideweir.sources.lines import select_feed_lines
from tideweir.sources.topics import read_topic


def retail_revenue_by_code(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the line count and total revenue per stock code."""
    return revenue_by_code(
        load(spark, tables, "retail_lines").where("stock_code != ''")
    )


def retail_chunks_pack(spark: SparkSession, tables: str) -> DataFrame:
    """Pack invoice lines into column-oriented JSON messages of ten rows."""
    return pack_invoice_lines(load(spark, tables, "retail_lines"))


def retail_chunks_unpack(spark: SparkSession, tables: str) -> DataFrame:
    """Unpack archived column-oriented messages into typed invoice lines and add their revenue."""
    messages_df = read_topic(
        spark, get_table_path(tables, "topic_messages"), "transactions"
    )
    return with_revenue(unpack_invoice_lines(messages_df)).drop("msg_key")


def retail_revenue_totals_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the archived messages and return the final totals per stock code."""
    return retail.keep_revenue_totals(
        spark, get_table_path(tables, "topic_messages"), new_work_dir(spark, "revenue")
    )


def retail_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest raw CSV exports. Valid lines get typed values and status 'ok'; invalid lines get nulls and 'bad'."""
    output_dir = new_work_dir(spark, "exports")
    dfs_by_status = retail.ingest_exports(
        spark, get_table_path(tables, "landing_lines"), output_dir, feed="retail"
    )
    value_columns = [
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_time",
        "price",
    ]
    return merge_topics(dfs_by_status, "status").select(
        "line_id", "file_name", "status", *value_columns
    )


def csv_schema_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the column types of each raw CSV export from all of its lines."""
    return infer_csv_types(
        select_feed_lines(load(spark, tables, "landing_lines"), "retail")
    )
