"""Operators for time-series points, which have a ``measurement``, a ``time``, string ``tags`` and numeric ``fields``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    create_map,
    lit,
    map_filter,
    max_by,
    transform,
    try_element_at,
    when,
)

from tideweir.functions.columns import evaluate_once
from tideweir.functions.json_values import (
    json_integer,
    json_list,
    json_member,
    json_string,
)
from tideweir.operators.messages import with_json_body


def flatten_readings(
    messages: DataFrame, tags: Mapping[str, str], fields: Mapping[str, str]
) -> DataFrame:
    """Flatten JSON messages of the form ``{"metadata": {tag: text}, "data": [{field: integer}, ...]}``.

    ``tags`` and ``fields`` map output columns to JSON keys. If a field appears in several entries, the last
    one is used. Missing or mistyped values are null. Messages that are not JSON objects are dropped.
    """

    def get_last_value(name: str) -> Column:
        values = array_compact(
            transform("_entries", lambda entry: json_member(entry, name))
        )
        return json_integer(try_element_at(values, lit(-1)))

    return (
        with_json_body(messages, ["metadata", "data"])
        .where("body IS NOT NULL")
        .withColumn("_entries", evaluate_once(json_list(col("body.data"))))
        .withColumns(
            {
                column: json_string(json_member(col("body.metadata"), name))
                for column, name in tags.items()
            }
        )
        .withColumns({column: get_last_value(name) for column, name in fields.items()})
        .drop("body", "_entries")
    )


def to_points(df: DataFrame, tags: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Combine the given columns into the map columns ``tags`` and ``fields``, omitting nulls and missing columns."""

    def get_columns(names: Sequence[str]) -> dict[str, Column]:
        return {name: col(name) for name in sorted(names) if name in df.columns}

    maps = {
        "tags": build_sparse_map(get_columns(tags), "string"),
        "fields": build_sparse_map(get_columns(fields), "double"),
    }
    return df.withColumns(maps).drop(*tags, *fields)


def merge_readings(
    readings: DataFrame, key_columns: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Merge readings with the same ``key_columns``, keeping the latest non-null value of each field.

    ``ranks`` maps each field to an expression that orders its values by recency. The rank of the selected
    value is returned as ``<field>_rank``. ``seq`` is the maximum within the group.
    """
    aggregates = [F.max("seq").alias("seq")]
    for field, rank in ranks.items():
        rank_if_present = when(col(field).isNotNull(), rank)
        aggregates += [
            max_by(field, rank_if_present).alias(field),
            F.max(rank_if_present).alias(f"{field}_rank"),
        ]
    return readings.groupBy(*key_columns).agg(*aggregates)


def build_sparse_map(values: Mapping[str, Column], type_name: str) -> Column:
    """Build a map column from the non-null ``values``."""
    entries = [
        part
        for name, value in values.items()
        for part in (lit(name), value.cast(type_name))
    ]
    return map_filter(
        create_map(*entries).cast(f"map<string, {type_name}>"),
        lambda _, value: value.isNotNull(),
    )
