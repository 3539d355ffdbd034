"""Test that every query with reference SQL matches the result of running that SQL in DuckDB."""

import importlib
import pkgutil

import pytest

from tests.support.tables import assert_same_rows
from tideweir import plans


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql"):
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, sql in vars(importlib.import_module(module_info.name)).items():
                if name.isupper() and not name.startswith("_"):
                    yield pytest.param(
                        getattr(query_module, name.lower()), sql, id=name.lower()
                    )


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, tables, query, sql):
    expected = tables.sql(sql)
    result = query(spark, tables.folder)
    assert_same_rows(result, expected)
    assert result.columns == list(expected[0])
