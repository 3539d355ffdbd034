"""Test retail queries against the standard library's CSV and JSON parsers."""

import csv
import json
import math
import re

from tests.queries.test_ingestion import feed
from tests.support import by_hand
from tests.support.tables import assert_same_rows, group_rows, rows_of
from tideweir.jobs.retail import EXPORT_HEADER
from tideweir.plans import retail


def parse_csv_fields(line):
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return []


def as_integer(text):
    return by_hand.int_or_none(int(text)) if re.fullmatch("-?[0-9]+", text) else None


def as_decimal(text):
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def as_time(text):
    return by_hand.parse_time(text, "%m/%d/%Y %H:%M")


def test_packs_lines_into_json_chunks(spark, tables):
    lines = sorted(tables.rows("retail_lines"), key=lambda line: line["line_id"])
    getters = {
        "Invoice": lambda line: line["invoice_no"],
        "StockCode": lambda line: line["stock_code"],
        "Quantity": lambda line: line["quantity"],
        "Price": lambda line: (
            line["price"] if by_hand.is_finite(line["price"]) else None
        ),
        "InvoiceDate": lambda line: (invoice_time := as_time(line["invoice_date"]))
        and str(invoice_time),
    }
    expected = []
    for chunk_no, start in enumerate(range(0, len(lines), 10)):
        chunk = lines[start : start + 10]
        payload = {
            name: {str(idx): getter(line) for idx, line in enumerate(chunk, start)}
            for name, getter in getters.items()
        }
        metadata = {
            "chunk_no": chunk_no,
            "message_key": str(chunk_no),
            "row_count": len(chunk),
        }
        expected.append(
            {**metadata, "first_line_id": chunk[0]["line_id"], "message_value": payload}
        )
    result = rows_of(retail.retail_chunks_pack(spark, tables.folder))
    assert_same_rows(
        [{**row, "message_value": json.loads(row["message_value"])} for row in result],
        expected,
        tolerance=0,
    )


def reference_transaction_lines(tables):
    for message in by_hand.messages(tables, "transactions"):
        body = by_hand.parse_json_object(message["msg_value"], allow_nan=True) or {}
        columns = [
            body.get(name) or {}
            for name in ("Invoice", "StockCode", "Quantity", "Price", "InvoiceDate")
        ]
        if not all(isinstance(column, dict) for column in columns):
            continue
        for index in set().union(*columns):
            invoice, code, quantity, price, date = (
                column.get(index) for column in columns
            )
            quantity = by_hand.int_or_none(quantity)
            price = by_hand.number(price)
            yield {
                **message["position"],
                "row_index": int(index),
                "invoice_no": by_hand.typed_or_none(invoice, str),
                "stock_code": by_hand.typed_or_none(code, str),
                "quantity": quantity,
                "price": price,
                "invoice_time": by_hand.parse_time(date, "%Y-%m-%d %H:%M:%S"),
                "revenue": None if None in (quantity, price) else quantity * price,
            }


def test_unpacks_json_chunks_into_lines(spark, tables):
    assert_same_rows(
        retail.retail_chunks_unpack(spark, tables.folder),
        reference_transaction_lines(tables),
    )


def revenue_totals(tables):
    return [
        {
            "stock_code": code,
            "line_count": len(lines),
            "revenue": math.fsum(line["revenue"] or 0 for line in lines),
        }
        for code, lines in group_rows(
            reference_transaction_lines(tables), "stock_code"
        ).items()
        if code is not None
    ]


def test_revenue_totals(spark, tables):
    assert_same_rows(
        retail.retail_revenue_totals_stream(spark, tables.folder),
        revenue_totals(tables),
    )


def ingested_lines(tables):
    parsers = {
        "invoice_no": str,
        "stock_code": str,
        "description": str,
        "quantity": as_integer,
        "invoice_time": as_time,
        "price": as_decimal,
    }
    for line in feed(tables, "retail"):
        if line["line_text"] not in ("", EXPORT_HEADER):
            fields = parse_csv_fields(line["line_text"])
            values = {
                name: parse(text)
                for (name, parse), text in zip(parsers.items(), fields, strict=False)
                if text
            }
            is_valid = len(fields) == 6 and None not in values.values()
            meta = {
                "line_id": line["line_id"],
                "file_name": line["file_name"],
                "status": "ok" if is_valid else "bad",
            }
            yield {**meta, **dict.fromkeys(parsers), **(values if is_valid else {})}


def test_csv_ingest(spark, tables):
    assert_same_rows(
        retail.retail_csv_ingest(spark, tables.folder), ingested_lines(tables)
    )


def test_csv_schema_inference(spark, tables):
    expected = []
    for file_name, lines in group_rows(feed(tables, "retail"), "file_name").items():
        header, *rows = (parse_csv_fields(line["line_text"]) for line in lines)
        for position, name in enumerate(header):
            values = [
                row[position]
                for row in rows
                if len(row) == len(header) and row[position]
            ]
            compatible_types = [
                data_type
                for data_type, parse in (("bigint", as_integer), ("double", as_decimal))
                if values and None not in map(parse, values)
            ]
            column = {"file_name": file_name, "position": position, "column_name": name}
            expected.append(
                {
                    **column,
                    "value_count": len(values),
                    "inferred_type": [*compatible_types, "string"][0],
                }
            )
    assert_same_rows(retail.csv_schema_inference(spark, tables.folder), expected)
