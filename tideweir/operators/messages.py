"""Encode and decode broker messages, which store bytes in ``msg_key``, ``msg_value`` and ``headers``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    struct,
    try_element_at,
)

from tideweir.functions.columns import ColumnOrName, Schema, to_column, evaluate_once
from tideweir.functions.json_values import (
    json_record,
    json_string,
    json_typed,
    unquote_json,
    decode_utf8,
    with_json_object,
)

MESSAGE_ID = ("topic", "partition_no", "msg_offset")
HEADERS_TYPE = "array<struct<key: string, value: binary>>"


def encode_messages(
    df: DataFrame,
    key: ColumnOrName,
    value: ColumnOrName | None = None,
    headers: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add the message columns. The value is UTF-8 text and defaults to the whole row serialised as a JSON object."""

    def to_binary(column: ColumnOrName) -> Column:
        return to_column(column).cast("string").cast("binary")

    header_entries = [
        struct(lit(name), to_binary(column)) for name, column in (headers or {}).items()
    ]
    return df.withColumns(
        {
            "msg_key": to_binary(key),
            "msg_value": to_binary(
                json_record(*df.columns) if value is None else value
            ),
            "headers": array(*header_entries).cast(HEADERS_TYPE),
        }
    )


def message_key() -> Column:
    """Return the message key as a string, with replacement characters for invalid UTF-8 bytes."""
    return make_valid_utf8(col("msg_key").cast("string"))


def header(name: str) -> Column:
    """Return the value of the last header named ``name`` as a string, or null if there is none."""
    matching_headers = F.filter("headers", lambda entry: entry["key"] == name)
    return decode_utf8(try_element_at(matching_headers, lit(-1))["value"])


def decode_records(messages: DataFrame, schema: Schema) -> DataFrame:
    """Parse JSON values from a trusted producer, such as `encode_messages`, and add their fields as columns."""
    record = from_json(
        col("msg_value").cast("string"), schema, {"mode": "FAILFAST", "timeZone": "UTC"}
    )
    return messages.select("*", inline(array(record)))


def with_json_body(
    messages: DataFrame, keys: Iterable[str], *, allow_nan: bool = False
) -> DataFrame:
    """Parse untrusted message values into a ``body`` column using `with_json_object`.

    ``body`` is null unless the value is a single UTF-8 JSON object.
    """
    return with_json_object(
        messages, "body", decode_utf8("msg_value"), keys, allow_nan=allow_nan
    )


def decode_complete(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Extract ``fields`` (JSON key to SQL type) as columns and drop messages that are missing any of them."""
    field_columns = {
        key: json_typed(col("body")[key], type_name)
        for key, type_name in fields.items()
    }
    return (
        with_json_body(messages, fields)
        .withColumns(field_columns)
        .dropna(subset=list(fields))
        .drop("body")
    )


def device_events(messages: DataFrame) -> DataFrame:
    """Parse a topic's well-formed events into ``stream_id``, ``ts_ns``, ``event_name`` and ``event_value``."""
    return decode_complete(
        messages, {"timestamp": "bigint", "id": "string", "value": "string"}
    ).select(
        "partition_no",
        "msg_offset",
        message_key().alias("stream_id"),
        col("timestamp").alias("ts_ns"),
        col("id").alias("event_name"),
        col("value").alias("event_value"),
    )


def extract_log_fields(
    messages: DataFrame, fields: Sequence[str] = ("host",)
) -> DataFrame:
    """Decode double-encoded log messages into ``line_text``, then extract the string ``fields`` from it.

    No messages are dropped; values that cannot be decoded are null.
    """
    lines_df = messages.withColumn(
        "line_text", evaluate_once(unquote_json(decode_utf8("msg_value")))
    )
    parsed_df = with_json_object(lines_df, "_line", "line_text", fields)
    return parsed_df.withColumns(
        {field: json_string(col("_line")[field]) for field in fields}
    ).drop("_line")
