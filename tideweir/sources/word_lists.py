"""Read and parse the list of banned terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    btrim,
    col,
    decode,
    lit,
    posexplode,
    size,
    split,
    transform,
)

from tideweir.operators.timeline import Timeline, running_count, running_sum
from tideweir.sources.files import read_parquet
from tideweir.sources.lines import read_text_lines
from tideweir.sources.schemas import WORD_LIST

# Word list file format.
HEADER_LINES = 9
ENCODING = "ISO-8859-1"
SEPARATOR = ", "

_ASCII_WHITESPACE = " \t\n\r\f\v"


def parse_word_list(
    lines_df: DataFrame, header_lines: int = HEADER_LINES, encoding: str = ENCODING
) -> DataFrame:
    """Parse lines (``line_no``, ``line_bytes``) into one row per ``term``, with its zero-based ``position``.

    Each line after the header is split independently, and its terms are trimmed of whitespace.
    Empty terms are dropped; duplicates are kept.
    """
    raw_terms = split(decode("line_bytes", encoding), SEPARATOR)
    terms = array_remove(
        transform(raw_terms, lambda term: btrim(term, lit(_ASCII_WHITESPACE))), ""
    )
    return (
        Timeline.of(lines_df, (), "line_no")
        .scan(lines_so_far=running_count())
        .where(col("lines_so_far") > header_lines)
        .with_columns(terms=terms)
        .scan(terms_so_far=running_sum(size("terms")))
        .rows.select("*", posexplode("terms").alias("place", "term"))
        .select(
            (col("terms_so_far") - size("terms") + col("place"))
            .cast("int")
            .alias("position"),
            "term",
        )
    )


def read_word_list(
    spark: SparkSession,
    path: str,
    header_lines: int = HEADER_LINES,
    encoding: str = ENCODING,
) -> DataFrame:
    """Read the terms from a word list text file, or from a ``.parquet`` table of its lines."""
    if str(path).rstrip("/").endswith(".parquet"):
        lines_df = read_parquet(spark, path, WORD_LIST)
    else:
        # The text source does not validate bytes, so they can still be decoded with their original encoding.
        lines_df = read_text_lines(spark, path).select(
            col("line_id").alias("line_no"),
            col("line_text").cast("binary").alias("line_bytes"),
        )
    return parse_word_list(lines_df, header_lines, encoding)
