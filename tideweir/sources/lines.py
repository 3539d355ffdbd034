"""Read raw lines as ``line_id`` (increasing within a file), ``file_name`` and ``line_text``.

Lines come from text files, or from one feed of a landing table that already has one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tideweir.operators.ordering import with_sequence
from tideweir.session import truncate_lineage
from tideweir.sources.files import stream_files
from tideweir.sources.schemas import LANDING_LINES

_COLUMNS = ("line_id", "file_name", "line_text")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from text files, numbered from 0 within each file."""
    return with_line_ids(
        _with_file_metadata(
            spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)
        )
    )


def stream_lines(
    spark: SparkSession,
    path: str,
    feed: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines from the text files at ``path``, or from one ``feed`` of the landing table at that path.

    Pass each micro-batch through `with_line_ids`, since lines cannot be numbered on a streaming DataFrame.
    """
    if feed is None:
        return _with_file_metadata(
            stream_files(
                spark, path, "value string", files_per_batch, "text", lineSep="\n"
            )
        )
    return select_feed_lines(
        stream_files(spark, path, LANDING_LINES, files_per_batch), feed
    )


def select_feed_lines(landing_df: DataFrame, feed: str) -> DataFrame:
    return landing_df.where(col("feed") == feed).select(*_COLUMNS)


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add ``line_id`` to lines read directly from text files. Landing table rows already have one."""
    if "line_id" in lines.columns:
        return lines
    # Each task reads its input split sequentially. Splits depend on the current cluster size,
    # so checkpoint the generated IDs to keep them stable before anything relies on them.
    indexed_lines = truncate_lineage(
        lines.withColumn("_place", monotonically_increasing_id())
    )
    return with_sequence(
        indexed_lines, ["_split_start", "_place"], "file_name", into="line_id"
    ).select(*_COLUMNS)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_split_start"),
        col("value").alias("line_text"),
    )
