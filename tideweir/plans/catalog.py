"""Registry of built-in queries and the schemas of their input tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tideweir import plans
from tideweir.sources import schemas
from tideweir.sources.files import read_parquet

SCHEMAS = {
    "benchmark": schemas.QUERY_TEXTS,
    "books": schemas.BOOKS,
    "camera_counts": schemas.CAMERA_COUNTS,
    "chat_events": schemas.CHAT_EVENTS,
    "chat_scores": schemas.CHAT_SCORES,
    "documents": schemas.DOCUMENTS,
    "emails": schemas.EMAILS,
    "embeddings": schemas.EMBEDDINGS,
    "landing_lines": schemas.LANDING_LINES,
    "machine_readings": schemas.MACHINE_READINGS,
    "retail_lines": schemas.RETAIL_LINES,
    "sensor_samples": schemas.SENSOR_SAMPLES,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "track_points": schemas.TRACK_POINTS,
    "vector_queries": schemas.VECTOR_QUERIES,
    "word_list": schemas.WORD_LIST,
}


def get_table_path(tables: str, table_name: str) -> str:
    return f"{str(tables).rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    return read_parquet(spark, get_table_path(tables, table_name), SCHEMAS[table_name])


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions with the signature ``(spark, tables)``, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "tables"]
    }
