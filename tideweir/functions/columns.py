"""Utilities for normalizing column arguments and building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, struct, transform
from pyspark.sql.types import StructType

ColumnOrName = Column | str
Names = str | Sequence[str]
Schema = StructType | str


def to_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_name_list(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def to_schema(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def record(**fields: Column) -> Column:
    return struct(*[col.alias(name) for name, col in fields.items()])


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return transform(array(expr), lambda x: func(x))[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter once per reference, which is
    expensive for parsing expressions. Spark does not do this through a generator. Use this as
    the top-level expression of a ``withColumn`` or ``select`` item.
    """
    return explode(array(expr))
