"""Helpers for reading tables without Spark and comparing results regardless of row order."""

import io
import math
from collections import defaultdict
from contextlib import redirect_stdout
from datetime import UTC, datetime
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


class Tables:
    """A directory of Parquet tables."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    def path(self, name):
        return f"{self.folder}/{name}.parquet"

    def rows(self, name):
        return _to_dicts(pq.read_table(self.path(name)))

    def sql(self, query):
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for file in Path(self.folder).glob("*.parquet"):
                connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
            result = connection.sql(query)
            return [
                dict(zip(result.columns, map(_to_naive_utc, row), strict=True))
                for row in result.fetchall()
            ]


def _to_naive_utc(value):
    is_aware = isinstance(value, datetime) and value.tzinfo is not None
    return value.astimezone(UTC).replace(tzinfo=None) if is_aware else value


def _to_dicts(table):
    """Convert an Arrow table to a list of dicts with naive UTC timestamps."""
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist(maps_as_pydicts="strict")
    ]


def create_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def get_physical_plan(frame, mode="simple"):
    with redirect_stdout(io.StringIO()) as stdout:
        frame.explain(mode)
    return stdout.getvalue()


def rows_of(frame):
    return _to_dicts(frame.toArrow()) if isinstance(frame, DataFrame) else list(frame)


def column(frame, name):
    return [row[name] for row in rows_of(frame)]


def select_columns(rows, columns):
    """Project each row onto ``columns``, a space-separated string of column names."""
    return [{name: row[name] for name in columns.split()} for row in rows_of(rows)]


def group_rows(rows, key, order=None):
    """Group rows by ``key`` and sort each group by ``order``. Both are space-separated column names."""
    groups = defaultdict(list)
    for row in rows if order is None else sorted(rows, key=itemgetter(*order.split())):
        groups[itemgetter(*key.split())(row)].append(row)
    return groups


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows in any order, comparing floats within ``tolerance``."""

    def sort_key(row):
        return repr(
            [
                row[name]
                for name in sorted(row)
                if not isinstance(row[name], float | dict | list)
            ]
        )

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float | int):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance) or (
                math.isnan(left) and math.isnan(right)
            )
        if isinstance(left, dict) and isinstance(right, dict):
            return left.keys() == right.keys() and all(
                is_close(left[name], right[name]) for name in left
            )
        return left == right

    actual = sorted(rows_of(actual), key=sort_key)
    expected = sorted(rows_of(expected), key=sort_key)
    assert (
        expected
    ), "the expected result is empty, so the comparison would prove nothing"
    for row, exp_row in zip(actual, expected, strict=False):
        assert is_close(
            row, exp_row
        ), f"got {row}, expected {exp_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
