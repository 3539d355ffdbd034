"""Parse raw text lines (``file_name``, ``line_id``, ``line_text``) into typed records."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    struct,
    when,
)

from tideweir.functions.columns import Names, to_name_list, let, evaluate_once
from tideweir.functions.csv_fields import parse_decimal, parse_integer, split_csv
from tideweir.functions.json_values import json_is_missing, json_typed, with_json_object

FieldParser = Callable[[Column], Column]


def parse_json_lines(lines: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Add a column per entry of ``field_types`` (JSON key to SQL type) and a ``problem`` column for parse errors.

    A line is valid, with a null ``problem``, if it is a single JSON object in which each of those keys
    is missing, null or of the expected type. Extra keys and key order are ignored.
    """

    def validate_fields(body: Column, values: Column) -> Column:
        type_errors = [
            when(
                values[key].isNull() & ~json_is_missing(body[key]),
                f"{key} is not a valid {type_name}",
            )
            for key, type_name in field_types.items()
        ]
        return values.withField(
            "problem",
            coalesce(when(body.isNull(), "not one JSON object"), *type_errors),
        )

    def parse_fields(body: Column) -> Column:
        values = struct(
            *[
                json_typed(body[key], type_name).alias(key)
                for key, type_name in field_types.items()
            ]
        )
        return let(values, lambda bound_values: validate_fields(body, bound_values))

    # Parse into one struct: as separate columns, a wide record generates a method too large for the JVM to optimize.
    parsed = with_json_object(lines, "_body", "line_text", field_types)
    return parsed.select("*", inline(array(let(col("_body"), parse_fields)))).drop(
        "_body"
    )


def parse_csv_lines(
    lines: DataFrame, header: str, parsers: Mapping[str, FieldParser]
) -> DataFrame:
    """Add a column per entry of ``parsers``, in field order, and a ``problem`` column for parse errors.

    Empty lines and lines equal to ``header`` are dropped, and empty fields become null. A line is valid if
    it has one field per parser and every field parses. Invalid lines have null in every parsed column.
    """
    fields = col("_fields")
    raw_values = {
        name: nullif(get(fields, index), lit("")) for index, name in enumerate(parsers)
    }
    parse_error = coalesce(
        when(fields.isNull(), "a quoted field is not closed"),
        when(size(fields) != len(parsers), f"not {len(parsers)} fields"),
        *[
            when(col(name).isNull() & raw.isNotNull(), f"{name} is unreadable")
            for name, raw in raw_values.items()
        ],
    )
    return (
        lines.where(~col("line_text").isin("", header))
        .withColumn("_fields", evaluate_once(split_csv("line_text")))
        .select(
            "*",
            inline(
                array(
                    struct(
                        *[
                            parsers[name](raw).alias(name)
                            for name, raw in raw_values.items()
                        ]
                    )
                )
            ),
        )
        .withColumn("problem", parse_error)
        .withColumns(
            {name: when(col("problem").isNull(), col(name)) for name in parsers}
        )
        .drop("_fields")
    )


def infer_csv_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, and report its ``value_count``.

    The first line of a file is its header; lines with a different field count are ignored. The type is
    'bigint', 'double' or 'string'. Columns with no values default to 'string'.

    Values are counted by file, field count and position before any shuffle, which avoids joining
    every line to its header. The header is included in the counts and subtracted afterwards.
    """

    def explode_cells(df: DataFrame) -> DataFrame:
        tokenized = df.select(
            "file_name", evaluate_once(split_csv("line_text")).alias("_fields")
        )
        return tokenized.select(
            "file_name",
            size("_fields").alias("width"),
            posexplode("_fields").alias("position", "cell"),
        )

    cell = col("cell")
    checks = {
        "values": cell != "",
        "bigint": parse_integer(cell).isNotNull(),
        "double": parse_decimal(cell).isNotNull(),
    }
    key_cols = ["file_name", "width", "position"]
    type_counts = (
        explode_cells(lines)
        .groupBy(*key_cols)
        .agg(*[count_if(check).alias(name) for name, check in checks.items()])
    )
    headers = explode_cells(
        lines.groupBy("file_name").agg(
            min_by("line_text", "line_id").alias("line_text")
        )
    )
    data_counts = {
        name: col(name) - check.cast("int") for name, check in checks.items()
    }
    inferred_type = (
        when(data_counts["values"] == 0, "string")
        .when(data_counts["bigint"] == data_counts["values"], "bigint")
        .when(data_counts["double"] == data_counts["values"], "double")
        .otherwise("string")
    )
    return headers.join(type_counts, key_cols).select(
        "file_name",
        "position",
        cell.alias("column_name"),
        data_counts["values"].alias("value_count"),
        inferred_type.alias("inferred_type"),
    )


def write_audit(
    records: DataFrame, time_col: str, chunk_cols: Names = (), **extra_aggs: Column
) -> DataFrame:
    """Return ``total_records``, any extra aggregates and the time range, per chunk or over all records."""
    return records.groupBy(*to_name_list(chunk_cols)).agg(
        count("*").alias("total_records"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        F.min(time_col).alias("min_timestamp"),
        F.max(time_col).alias("max_timestamp"),
    )
