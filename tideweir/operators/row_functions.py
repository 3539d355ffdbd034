"""Apply user-defined Python functions to individual records of batch or streaming DataFrames.

Records are transferred to Python in Arrow batches, but the function is still called once per record. Prefer a
built-in column expression where possible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tideweir.functions.columns import ColumnOrName, Schema, to_schema

Record = Mapping[str, Any]


def apply_rows(
    df: DataFrame, function: Callable[[Record], Record], schema: Schema
) -> DataFrame:
    """Pass each record to ``function`` as a dict and replace it with the returned dict."""
    schema = to_schema(schema)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                function(record) for record in batch.to_pylist(maps_as_pydicts="strict")
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def apply_column(
    df: DataFrame,
    column: ColumnOrName,
    function: Callable[[Any], Any],
    result_type: DataType | str,
    into: str,
) -> DataFrame:
    """Add the column ``into`` by applying ``function`` to each value. Pass a struct to use multiple input columns."""
    result_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def map_values(values: pa.Array) -> pa.Array:
        return pa.array(
            [function(value) for value in values.to_pylist(maps_as_pydicts="strict")],
            arrow_type,
        )

    return df.withColumn(into, map_values(column))
