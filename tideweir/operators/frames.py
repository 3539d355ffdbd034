"""Encode and decode parameter frames: messages that batch the rows of one stream as parallel arrays."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from tideweir.functions.columns import Names, to_name_list, record
from tideweir.functions.json_values import (
    json_integer,
    json_list,
    json_member,
    json_number,
    json_record,
    json_string,
)
from tideweir.functions.numbers import floor_to_multiple, finite_or_null
from tideweir.functions.times import to_nanos
from tideweir.operators.messages import encode_messages, with_json_body

FRAME_SPAN = timedelta(milliseconds=200)


def pack_frames(
    df: DataFrame,
    key: Names,
    array_cols: Mapping[str, str],
    duration: timedelta = FRAME_SPAN,
) -> DataFrame:
    """Collect rows into one frame per key and epoch-aligned ``ts_ns`` window, sorted by ``ts_ns`` and ``seq``.

    Each frame has ``frame_start_ns``, ``timestamps`` and one array per entry of ``array_cols``
    (array name to source column). Nulls are preserved, so the arrays stay aligned.
    """
    key, array_cols = to_name_list(key), {"timestamps": "ts_ns", **array_cols}
    row_struct = struct(
        "ts_ns",
        "seq",
        *[col(column).alias(name) for name, column in array_cols.items()],
    )
    return (
        df.groupBy(
            *key, floor_to_multiple("ts_ns", to_nanos(duration)).alias("frame_start_ns")
        )
        .agg(sort_array(collect_list(row_struct)).alias("_rows"))
        .select(
            *key,
            "frame_start_ns",
            *[col("_rows")[name].alias(name) for name in array_cols],
        )
    )


def encode_frames(
    df: DataFrame,
    topic_col: str,
    stream_col: str,
    numbers: Mapping[str, str],
    strings: Mapping[str, str],
    tags: Mapping[str, str],
    duration: timedelta = FRAME_SPAN,
) -> DataFrame:
    """Apply `pack_frames` per topic and stream, and serialize the frames as JSON messages for `unpack_frames`.

    Messages are keyed by stream. ``numbers``, ``strings`` and ``tags`` map input columns to frame parameters.
    """
    sections = {"numericValues": numbers, "stringValues": strings, "tagValues": tags}
    value_cols = {
        f"_numericValues_{column}": finite_or_null(col(column).cast("double"))
        for column in numbers
    }
    for section in ("stringValues", "tagValues"):
        value_cols |= {
            f"_{section}_{column}": col(column).cast("string")
            for column in sections[section]
        }
    frames = pack_frames(
        df.withColumns(value_cols),
        [topic_col, stream_col],
        {name: name for name in value_cols},
        duration,
    )
    parameters = [
        record(
            **{name: col(f"_{section}_{column}") for column, name in mapping.items()}
        ).alias(section)
        for section, mapping in sections.items()
    ]
    body = json_record(
        col(topic_col).alias("topicId"),
        col(stream_col).alias("streamId"),
        "timestamps",
        *parameters,
    )
    return encode_messages(frames, stream_col, body).drop("timestamps", *value_cols)


def unpack_frames(
    messages: DataFrame,
    numbers: Mapping[str, str],
    strings: Mapping[str, str],
    tags: Mapping[str, str],
) -> DataFrame:
    """Explode each JSON frame into one row per timestamp, with ``position``, ``topic_id`` and ``stream_id``.

    ``numbers``, ``strings`` and ``tags`` map output columns to frame parameters. A value is null if
    its parameter is missing, too short or of the wrong type.
    """
    sections = {
        "numericValues": (numbers, json_number),
        "stringValues": (strings, json_string),
        "tagValues": (tags, json_string),
    }
    body = col("body")
    arrays = {"ts_ns": json_list(body["timestamps"])}
    parsers = {"ts_ns": json_integer}
    for section, (parameters, parser) in sections.items():
        for column, parameter in parameters.items():
            arrays[column], parsers[column] = (
                json_list(json_member(body[section], parameter)),
                parser,
            )

    zipped = arrays_zip(
        *[coalesce(values, array()).alias(column) for column, values in arrays.items()]
    )
    entries = F.slice(zipped, 1, array_size(arrays["ts_ns"]))
    return (
        with_json_body(messages, ["topicId", "streamId", "timestamps", *sections])
        .withColumns(
            {
                "topic_id": json_string(body["topicId"]),
                "stream_id": json_string(body["streamId"]),
            }
        )
        .select(
            "partition_no",
            "msg_offset",
            posexplode(entries).alias("position", "_entry"),
            "topic_id",
            "stream_id",
        )
        .withColumns(
            {
                column: parser(col("_entry")[column])
                for column, parser in parsers.items()
            }
        )
        .drop("_entry")
    )
