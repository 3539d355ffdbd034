"""Strict field splitting and numeric parsing for individual CSV lines.

``from_csv`` pads or truncates a line to fit its schema and accepts malformed numbers such as ``1,50``,
which masks the records that a load should quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

from tideweir.functions.columns import ColumnOrName, to_column, let

_FIELD_AND_COMMA = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def split_csv(line: ColumnOrName) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if a quoted field is not closed properly."""
    line = to_column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return let(
        raw_fields,
        lambda fields: when(
            array_join(fields, ",") == line, transform(fields, _unquote)
        ),
    )


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_integer(field: Column) -> Column:
    """Parse ``[-]digits`` as a bigint. Return null for any other format or on overflow."""
    return when(field.rlike(r"\A-?\d+\z"), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse ``[-]digits[.digits]`` as a double. Return null for any other format."""
    return when(field.rlike(r"\A-?\d+(?:\.\d+)?\z"), field.try_cast("double"))
