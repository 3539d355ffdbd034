"""Lookup joins and aggregations by key. Null is treated as a regular key value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from tideweir.functions.columns import Names, to_name_list


def lookup(
    rows: DataFrame, table: DataFrame, key: Names, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    Spark broadcasts the table if it is small enough. Otherwise the null-safe condition forces a
    separate shuffle on each side, even if the table was just aggregated by the same key. Adaptive
    query execution needs those shuffles to split the skewed partition of a hot key.
    """
    key_aliases = {name: f"_lookup_{name}" for name in to_name_list(key)}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def latest_by_key(rows: DataFrame, key: Names, order: Names) -> DataFrame:
    """Return the latest row per key by ``order``, using partial aggregation before the shuffle."""
    key = to_name_list(key)
    value_cols = [name for name in rows.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*to_name_list(order)))
    return (
        rows.groupBy(*key)
        .agg(latest.alias("_latest"))
        .select(*key, "_latest.*")
        .select(*rows.columns)
    )


def split_new_existing(
    batch: DataFrame, existing: DataFrame, key: Names, *, null_keys: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split ``batch`` into rows with new keys and rows whose keys are already in ``existing``.

    Pass ``null_keys=False`` if ``existing`` has no null keys: only plain equality can use bucketing to avoid a shuffle.
    """
    key = to_name_list(key)
    join_fn = lookup if null_keys else type(batch).join
    return join_fn(batch, existing.select(*key), key, "left_anti"), join_fn(
        batch, existing.select(*key), key, "left_semi"
    )
