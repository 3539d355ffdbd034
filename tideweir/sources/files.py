"""Batch and streaming readers for Parquet, CSV and JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideweir.folders import Location
from tideweir.functions.columns import Schema, to_schema

# Standard CSV with a header: quotes are escaped by doubling, and the header must match a declared schema.
# Fields with line breaks require the multiLine option, which prevents Spark from splitting a file across tasks.
CSV_DIALECT = {"header": "true", "escape": '"', "enforceSchema": "false"}

MAX_FILE_AGE_SETTING = "spark.tideweir.maxFileAge"
_UNLIMITED_FILE_AGE = "3650000d"


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory. The explicit schema avoids a job to infer it from the footers."""
    read_schema = to_schema(schema)
    return (
        spark.read.schema(read_schema)
        .parquet(str(path))
        .select(*read_schema.fieldNames())
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream a single file, or the files in a directory tree as they arrive.

    Without ``files_per_batch``, a micro-batch reads all pending files. With it, files are read oldest
    first, so order-sensitive jobs require each file to continue where the previous one ended.

    New files are read regardless of modification time, so the stream tracks every file name. To bound that
    state, set `MAX_FILE_AGE_SETTING` (e.g. ``7d``): files that much older than the newest are then ignored.
    """
    if Location(spark, path).is_file():
        # The file stream source treats a plain path as a directory, but accepts a glob that matches one file.
        parent, separator, file_name = str(path).rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    if file_format == "csv":
        options = CSV_DIALECT | options
    options = {
        "maxFileAge": spark.conf.get(MAX_FILE_AGE_SETTING, _UNLIMITED_FILE_AGE)
    } | options
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup="true", **options)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(str(path))


def read_csv(
    spark: SparkSession, path: str, schema: Schema | None = None, **options: str
) -> DataFrame:
    """Read CSV files using `CSV_DIALECT`. Without a ``schema``, types are inferred with a full scan."""
    return spark.read.options(**CSV_DIALECT | options).csv(
        str(path), schema, inferSchema=schema is None
    )


def read_json_lines(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON Lines, failing on malformed records. Use `parse_json_lines` to quarantine them instead."""
    return spark.read.options(mode="FAILFAST", timeZone="UTC").json(str(path), schema)


def stream_json_lines(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream JSON Lines files with the same parsing options as `read_json_lines`."""
    return stream_files(
        spark, path, schema, files_per_batch, "json", mode="FAILFAST", timeZone="UTC"
    )
