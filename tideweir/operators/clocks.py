"""Track a stream's event-time progress from its records, independently of wall-clock time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from tideweir.functions.columns import Names, to_name_list
from tideweir.operators.keyed import lookup


def advance_max_event_times(
    df: DataFrame,
    key: Names,
    ts: str,
    sender: str,
    previous: DataFrame | None = None,
    max_jump: int | None = None,
) -> DataFrame:
    """Return the maximum integer event time ``ts`` per key, across ``df`` and the ``previous`` result.

    By default, clock skew on one device can make all other devices' rows late. With ``max_jump``, a timestamp is
    accepted only if it is at most that far ahead of the previous maximum, or of a time reached by two of the key's
    senders. The result is null until two senders have been seen. Pass rejected rows again so that a second sender
    can confirm them. Null is a valid key and sender, and duplicate rows do not count as confirmation.
    """
    key, state = to_name_list(key), [] if previous is None else [previous]

    def max_per_key(*dfs: DataFrame) -> DataFrame:
        event_times = reduce(
            DataFrame.union, [input_df.select(*key, ts) for input_df in dfs]
        )
        return event_times.groupBy(*key).agg(F.max(ts).alias(ts))

    if max_jump is None:
        return max_per_key(df, *state)
    sender_max_times = df.groupBy(*key, sender).agg(F.max(ts).alias(ts))
    # Spark applies the rank limit before the shuffle, so each task emits at most two rows per key.
    rank = row_number().over(Window.partitionBy(*key).orderBy(desc(ts)))
    confirmed = max_per_key(
        sender_max_times.withColumn("_place", rank).where("_place = 2"), *state
    )
    joined = lookup(
        df.select(*key, ts), confirmed.withColumnRenamed(ts, "_confirmed"), key
    )
    return max_per_key(
        joined.withColumn(ts, when(col(ts) <= col("_confirmed") + max_jump, col(ts))),
        *state,
    )
