"""Strict parsing of untrusted JSON.

By default, ``from_json`` accepts single quotes, ignores trailing content after the first value and
coerces numbers to strings where a string is expected. This module parses the requested keys as variants,
which preserve their JSON type, and each ``json_*`` accessor returns null on a type mismatch.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from tideweir.functions.columns import ColumnOrName, to_column, let, evaluate_once
from tideweir.functions.times import parse_iso

# Randomized so that input cannot spoof the end-of-input sentinel. It never appears in output.
_END_KEY = f"end_{secrets.token_hex(12)}"
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
}


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes to a string. Return null if they are not valid UTF-8."""
    return try_validate_utf8(to_column(data).cast("string"))


def with_json_object(
    df: DataFrame,
    output_col: str,
    text: ColumnOrName,
    keys: Iterable[str],
    *,
    allow_nan: bool = False,
) -> DataFrame:
    """Add ``output_col``, a struct with one variant per key; null unless ``text`` is exactly one JSON object.

    Duplicate keys at any depth resolve to the last value. Spark supports this only through a config read
    at execution time, so this function enables ``spark.sql.variant.allowDuplicateKeys`` for the session.
    """
    schema = StructType([StructField(key, VariantType()) for key in [*keys, _END_KEY]])
    parsed = let(
        _parse_with_sentinel(text, schema, allow_nan),
        lambda pair: when(
            (size(pair) == 2) & get(pair, 1)[_END_KEY].isNotNull(), get(pair, 0)
        ),
    )
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(output_col, evaluate_once(parsed))


def unquote_json(text: ColumnOrName) -> Column:
    """Decode ``text`` if it is exactly one JSON string; otherwise return null."""

    def extract_string(pair: Column) -> Column:
        is_single_value = (size(pair) == 2) & json_member(
            get(pair, 1), _END_KEY
        ).isNotNull()
        return when(is_single_value, json_string(get(pair, 0)))

    return let(
        _parse_with_sentinel(text, VariantType(), allow_nan=False), extract_string
    )


def _parse_with_sentinel(
    text: ColumnOrName, item_type: DataType, allow_nan: bool
) -> Column:
    """Parse ``[text, sentinel]``. The sentinel is the second element only if there is no trailing content."""
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    return from_json(
        concat(lit("["), text, lit(f',{{"{_END_KEY}":0}}]')),
        ArrayType(item_type),
        options,
    )


def quote_json(text: ColumnOrName) -> Column:
    """Encode ``text`` as a JSON string."""
    return to_json(to_column(text).cast("variant"))


def json_record(*columns: ColumnOrName) -> Column:
    """Serialize columns to a JSON object, with explicit nulls and ISO timestamps in UTC."""
    return to_json(struct(*columns), _WRITE_OPTIONS)


def json_member(value: Column, key: str) -> Column:
    """Return the variant for ``key``, or null if ``value`` is not an object or lacks the key."""
    return try_variant_get(value, f'$["{key}"]', "variant")


def json_list(value: Column) -> Column:
    """Extract a JSON array as an array of variants."""
    return try_variant_get(value, "$", "array<variant>")


def json_map(value: Column) -> Column:
    """Extract a JSON object as a map of variants."""
    return try_variant_get(value, "$", "map<string,variant>")


def json_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_boolean(value: Column) -> Column:
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_integer(value: Column, type_name: str = "bigint") -> Column:
    """Extract a JSON number that has no fraction or exponent and fits in ``type_name``."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(type_name))


def json_number(value: Column) -> Column:
    """Extract any JSON number as a double."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_typed(value: Column, type_name: str) -> Column:
    """Extract ``value`` as the SQL type ``type_name``. Return null if its JSON type does not match."""
    match type_name.lower():
        case "string":
            return json_string(value)
        case "boolean":
            return json_boolean(value)
        case "tinyint" | "smallint" | "int" | "bigint":
            return json_integer(value, type_name)
        case "float" | "double":
            return json_number(value).cast(type_name)
        case "timestamp":
            return parse_iso(json_string(value))
    raise ValueError(f"no kind of JSON value matches the type {type_name!r}")


def json_is_missing(value: Column) -> Column:
    """Return true for a missing key or a JSON null."""
    return value.isNull() | is_variant_null(value)
