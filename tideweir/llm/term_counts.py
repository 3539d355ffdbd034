"""Term frequencies by language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from tideweir.llm.batches import to_binary_array, to_byte_buffer, release_memory, slices
from tideweir.llm.words import split_words

_TALLIES_AT_ONCE = 1_500_000
# Byte translation table: keep non-ASCII bytes, lowercase ASCII letters, and map all other ASCII to a space.
_SPELLING = np.uint8(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
        for byte in range(256)
    ]
)


def count_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return the nonzero ``count`` per ``lang``, ``term`` and ``source``, with the term's total in ``lang_count``.

    ``docs`` must have non-null ``lang``, ``source`` and ``text`` columns. A term is kept if it appears in at
    least ``min_documents`` documents of its language. Each task pre-aggregates millions of words at a time
    into one row per language and term, so very frequent terms do not skew the shuffle.
    """
    schema = "lang string, term string, documents long, total long, source array<string>, count array<long>"
    term_window = Window.partitionBy("lang", "term")
    term_totals = {
        "documents": F.sum("documents").over(term_window),
        "lang_count": F.sum("total").over(term_window),
    }
    return (
        docs.mapInArrow(_count_partition_terms, schema)
        .withColumns(term_totals)
        .where(col("documents") >= min_documents)
        .select("lang", "term", "lang_count", inline(arrays_zip("source", "count")))
        .groupBy("lang", "term", "lang_count", "source")
        .agg(F.sum("count").alias("count"))
    )


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered_counts = []
    for docs in (
        batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
    ):
        buffered_counts.append(_count_document_terms(docs))
        if sum(map(len, buffered_counts)) >= _TALLIES_AT_ONCE:
            yield from _flush_counts(buffered_counts)
    if buffered_counts:
        yield from _flush_counts(buffered_counts)
    release_memory()


def _count_document_terms(docs: pa.RecordBatch) -> pa.Table:
    data, offsets = to_byte_buffer(docs["text"])
    terms, counts = split_words(
        to_binary_array(_SPELLING[data], offsets).cast(pa.string())
    ).distinct()
    group_keys = pa.table(docs.select(["lang", "source"])).take(terms.owners())
    return group_keys.append_column(
        "term", terms.vocabulary.take(terms.codes)
    ).append_column("count", pa.array(counts))


def _flush_counts(buffered_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    """Aggregate buffered per-document counts into one row per language and term, and clear the buffer."""
    grouped = pa.concat_tables(buffered_counts).group_by(
        ["lang", "term", "source"], use_threads=False
    )
    buffered_counts.clear()
    grouped = grouped.aggregate([("count", "sum"), ([], "count_all")]).group_by(
        ["lang", "term"], use_threads=False
    )
    terms = grouped.aggregate(
        [
            ("count_all", "sum"),
            ("count_sum", "sum"),
            ("source", "list"),
            ("count_sum", "list"),
        ]
    )
    return terms.rename_columns(
        ["lang", "term", "documents", "total", "source", "count"]
    ).to_batches(50_000)
