"""Staging tables and join helpers for multi-pass operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tideweir.folders import Location
from tideweir.functions.columns import Names, to_name_list
from tideweir.session import new_work_dir

Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def staging(spark: SparkSession, name: str) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame as Parquet and reads it back.

    Tables are written to a new subdirectory of the shared work directory, so they survive executor loss.
    Unlike checkpoints, they are compressed, support column pruning and give the optimizer accurate size
    statistics. The directory is deleted on exit, so staged DataFrames are only valid inside the context.
    """
    staging_dir = Location(spark, new_work_dir(spark, name))
    table_ids = count()

    def stage(df: DataFrame) -> DataFrame:
        path = (staging_dir / f"table-{next(table_ids)}").path
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        staging_dir.remove()


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: Names, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key aggregate while allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which an
    aggregate already partitioned by the key does not. An extra join key forces that shuffle.
    """
    join_keys = to_name_list(on)
    hash_column = f"key_hash_{uuid.uuid4().hex}"
    left_df, right_df = (
        side.withColumn(hash_column, xxhash64(*join_keys)) for side in (df, summary_df)
    )
    return left_df.join(right_df, [*join_keys, hash_column], how).drop(hash_column)
