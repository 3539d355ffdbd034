"""Column-oriented JSON messages that encode a chunk of consecutive rows as ``{column: {row index: value}}``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    map_from_arrays,
    map_keys,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tideweir.functions.columns import ColumnOrName, to_column, evaluate_once
from tideweir.functions.csv_fields import parse_integer
from tideweir.functions.json_values import (
    json_is_missing,
    json_map,
    json_record,
    json_typed,
    decode_utf8,
    with_json_object,
)

CHUNK_ROWS = 10

# Captures everything up to the next NaN outside a JSON string.
_UP_TO_BARE_NAN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"N]++)*+)NaN'


def pack_chunks(
    df: DataFrame, columns: Mapping[str, ColumnOrName], first: str | None = None
) -> DataFrame:
    """Serialise each chunk of rows into one message keyed by ``chunk_no``.

    ``df`` must have ``row_no`` and ``chunk_no`` columns (see `add_sequence_numbers`). ``columns`` maps
    message field names to their values. If ``first`` names a column, its value in the chunk's first row
    is also returned as ``first_<name>``.
    """
    row = struct(
        "row_no", *[to_column(value).alias(name) for name, value in columns.items()]
    )
    rows = col("_rows")
    indices = rows["row_no"].cast("array<string>")
    payload = json_record(
        *[map_from_arrays(indices, rows[name]).alias(name) for name in columns]
    )
    first_value_aggs = (
        [min_by(first, "row_no").alias(f"first_{first}")] if first else []
    )
    return (
        df.groupBy("chunk_no")
        .agg(
            col("chunk_no").cast("string").alias("message_key"),
            count("*").cast("int").alias("row_count"),
            *first_value_aggs,
            sort_array(collect_list(row)).alias("_rows"),
        )
        .withColumn("message_value", payload)
        .drop("_rows")
    )


def unpack_chunks(messages: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Explode each message into one row per ``row_index`` found in any of ``columns`` (name to SQL type).

    Cells are aligned by index, not by position. Missing, null, unquoted ``NaN`` and wrongly typed values
    become null. Messages that do not have the expected structure produce no rows.
    """
    # Spark would parse an unquoted NaN as the string "NaN", which is a legitimate value in a string column.
    strict_json = regexp_replace(decode_utf8("msg_value"), _UP_TO_BARE_NAN, "$1null")
    body, index = col("_body"), col("_index")
    cells = {
        name: when(json_is_missing(body[name]), create_map()).otherwise(
            json_map(body[name])
        )
        for name in columns
    }
    # A column that is not a JSON object yields a null map, which makes the indices null and drops the whole message.
    indices = array_distinct(
        concat(*[map_keys(col("_cells")[name]) for name in columns])
    )
    return (
        with_json_object(messages, "_body", strict_json, columns)
        .withColumn(
            "_cells",
            evaluate_once(struct(*[cell.alias(name) for name, cell in cells.items()])),
        )
        .withColumn("_index", explode(indices))
        .select(
            "partition_no",
            "msg_offset",
            "msg_key",
            parse_integer(index).alias("row_index"),
            *[
                json_typed(col("_cells")[name][index], type_name).alias(name)
                for name, type_name in columns.items()
            ],
        )
        .where("row_index IS NOT NULL")
    )
