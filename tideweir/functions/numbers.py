"""Numeric column functions that tolerate dirty data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_string,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_replace,
    repeat,
    replace,
    rint,
    substr,
    substring_index,
    when,
)

from tideweir.functions.columns import ColumnOrName, to_column, let


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark otherwise orders NaN above every number."""
    return when(F.abs(value) < float("inf"), to_column(value))


def sanitize_count(value: ColumnOrName) -> Column:
    """Replace null, non-finite and negative detector counts with 0, meaning no detections."""
    return greatest(lit(0.0), finite_or_null(value))


def score_flag(score: ColumnOrName, threshold: float = 0.5) -> Column:
    """Return 1 if ``score`` exceeds ``threshold``, 0 if not, and null if it is null or non-finite."""
    return (finite_or_null(score) > threshold).cast("int")


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round the integer ``value`` down to the nearest multiple of ``step``."""
    return to_column(value) - pmod(value, lit(step))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, with full 64-bit precision."""
    return call_function("div", floor_to_multiple(value, divisor), lit(divisor))


def stable_sum(value: ColumnOrName) -> Column:
    """Return a numerically stable sum of doubles, or 0 if there are no values.

    Integer parts sum exactly in a double, so rounding error affects only the small sum of fractional parts.
    Unlike a decimal sum it cannot overflow.
    """
    integer_part = coalesce(rint(finite_or_null(value)), lit(0.0))
    return coalesce(
        F.sum(integer_part) + F.sum(to_column(value) - integer_part), lit(0.0)
    )


def format_decimal(value: ColumnOrName) -> Column:
    """Format a finite double as the shortest round-trip string with no exponent and at least one decimal place."""
    value = to_column(value)
    default_text = value.cast("string")
    magnitude = F.abs(value)
    # Spark's string cast is the shortest representation up to 15 digits; beyond that it may add an extra digit.
    candidates = [
        format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    ]
    scientific = coalesce(
        *[when(text.cast("double") == magnitude, text) for text in candidates]
    )
    sign = when(value < 0, "-").otherwise("")
    use_default = (length(default_text) <= 16) & ~default_text.contains("E")
    return when(use_default, default_text).otherwise(
        concat(sign, let(scientific, _expand_scientific_notation))
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    zero = lit("0")
    exponent = substring_index(scientific, "e", -1).cast("int")
    mantissa = replace(substring_index(scientific, "e", 1), lit("."))
    digits = concat(repeat(zero, -exponent), mantissa, repeat(zero, exponent))
    integer_length = greatest(exponent, lit(0)) + 1
    text = concat(
        left(digits, integer_length), lit("."), substr(digits, integer_length + 1)
    )
    return regexp_replace(text, r"(?<=\d)0+\z", "")
