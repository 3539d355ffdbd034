"""Mask banned terms in text.

Terms are applied sequentially in list order, each to the output of the previous one. Matching is literal
and case-insensitive, and requires a word boundary at both ends. Each matched character is replaced with ``*``.

To avoid one pass per term, an Aho-Corasick automaton (Aho and Corasick, 1975) finds all candidate terms in a
single pass over the text, and only those are applied. Word boundaries are marked in both terms and texts, so
the automaton skips the many terms that occur only as substrings of longer words.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    inline,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type

from tideweir.functions.columns import ColumnOrName, to_column, to_schema, evaluate_once
from tideweir.session import truncate_lineage

# An automaton uses up to about 60 bytes per character.
MAX_BROADCAST_CHARS = 2_000_000

_CHARS_PER_TERM = 4
_BOUNDARY = re.compile(r"\b")
_MARK = "\x01"
_STAR = "*"
_HITS = "array<struct<position: bigint, matches: bigint>>"


class Censor:
    """Masks banned terms in batch or streaming DataFrames. ``terms`` has ``position`` and ``term`` columns.

    To support lists of any size, terms are broadcast in chunks of about ``max_broadcast_chars`` and applied in
    order. Batch DataFrames are checkpointed between chunks, so executors hold one chunk at a time. Streaming
    queries hold all chunks at once, unless masking is applied per micro-batch.
    """

    def __init__(
        self, terms: DataFrame, max_broadcast_chars: int = MAX_BROADCAST_CHARS
    ):
        sorted_terms = (
            terms.where(col("term") != "")
            .select("position", "term")
            .orderBy("position", "term")
        )
        chunks = _parts(sorted_terms.toLocalIterator(), max_broadcast_chars)
        # Broadcast plain tuples, since this package may not be importable on executors.
        self._parts = [
            terms.sparkSession.sparkContext.broadcast(tuple(_Matcher.of(chunk)))
            for chunk in chunks
        ]

    def apply(
        self,
        df: DataFrame,
        text: ColumnOrName,
        output_col: str,
        hits: str | None = None,
    ) -> DataFrame:
        """Add the masked ``text`` as ``output_col``, preserving nulls.

        If ``hits`` is set, add a column of that name listing each matched term's ``position`` and ``matches`` count.
        """
        temp_col = f"_masked_{uuid.uuid4().hex}"
        masked_text = make_valid_utf8(to_column(text))
        term_hits = array().cast(_HITS)
        for index, broadcast_matcher in enumerate(self._parts):
            if index and not df.isStreaming:
                df = truncate_lineage(df)
            df = df.withColumn(
                temp_col,
                evaluate_once(_mask(masked_text, term_hits, broadcast_matcher)),
            )
            masked_text = col(temp_col)["text"]
            term_hits = col(temp_col)["hits"]
        return df.withColumns(
            {output_col: masked_text} | ({hits: term_hits} if hits else {})
        ).drop(temp_col)


def term_usage(
    terms: DataFrame, masked_df: DataFrame, hits: str, group_col: str
) -> DataFrame:
    """Count each term's ``matches`` in ``masked_df``, and the ``texts`` and ``groups`` containing it (0 if none)."""
    per_group = masked_df.select(group_col, inline(hits)).groupBy("position", group_col)
    counts = per_group.agg(
        F.sum("matches").alias("matches"), count("*").alias("texts")
    ).groupBy("position")
    counts = counts.agg(
        *[F.sum(name).alias(name) for name in ("matches", "texts")],
        count("*").alias("groups"),
    )
    return (
        terms.select("position", "term")
        .join(counts, "position", "left")
        .fillna(0, counts.columns[1:])
    )


def _parts(
    terms: Iterable[tuple[int, str]], max_chars: int
) -> Iterator[list[tuple[int, str]]]:
    chunk, num_chars = [], 0
    for position, term in terms:
        if chunk and num_chars + len(term) > max_chars:
            yield chunk
            chunk, num_chars = [], 0
        chunk.append((position, term))
        num_chars += len(term) + _CHARS_PER_TERM
    if chunk:
        yield chunk


def _mask(text: Column, previous_hits: Column, broadcast_matcher: Broadcast) -> Column:
    schema = to_schema(f"text string, hits {_HITS}")
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def mask(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        matcher = _Matcher(*broadcast_matcher.value)
        distinct = encoded.dictionary.to_pylist()
        return pa.array(
            list(map(matcher.mask, distinct, _mark_boundaries(distinct))), arrow_type
        ).take(encoded.indices)

    result = mask(text)
    return struct(
        result["text"].alias("text"),
        concat(previous_hits, result["hits"]).alias("hits"),
    )


class _Matcher(NamedTuple):
    automaton: ahocorasick.Automaton
    """Maps each boundary-marked term to its indices in ``positions`` and ``folded_terms``."""
    positions: list[int]
    folded_terms: list[str]
    has_stars: bool
    """Whether any term contains ``*``, in which case masking one term can create a match for another."""

    @classmethod
    def of(cls, chunk: Sequence[tuple[int, str]]) -> _Matcher:
        positions, terms = map(list, zip(*chunk, strict=True))
        automaton = ahocorasick.Automaton()
        indices_by_term = {}
        for index, term in enumerate(_mark_boundaries(terms)):
            indices_by_term.setdefault(term, []).append(index)
            automaton.add_word(term, indices_by_term[term])
        automaton.make_automaton()
        return cls(
            automaton,
            positions,
            _fold_case(terms),
            any(_STAR in term for term in terms),
        )

    def mask(self, text: str, marked_text: str) -> tuple[str, list[tuple[int, int]]]:
        """Return the masked text and a (position, match count) pair for each matched term."""
        candidates = self._found_in(marked_text, 0)
        hits = []
        folded = candidates and (
            _fold_case([text])[0] if _MARK in text else marked_text.replace(_MARK, "")
        )
        while candidates:
            index = candidates.pop()
            term = self.folded_terms[index]
            if starts := list(_find_matches(text, folded, term)):
                text = _mask_matches(text, starts, len(term))
                folded = _mask_matches(folded, starts, len(term))
                hits.append((self.positions[index], len(starts)))
                if self.has_stars:
                    candidates = self._found_in(_mark_boundaries([text])[0], index + 1)
        return text, hits

    def _found_in(self, marked_text: str, min_index: int) -> list[int]:
        """Return the indices (at least ``min_index``) of the terms in ``marked_text``, in descending order."""
        indices = {
            index
            for _, indices in self.automaton.iter(marked_text)
            for index in indices
            if index >= min_index
        }
        return sorted(indices, reverse=True)


def _fold_case(texts: Sequence[str]) -> list[str]:
    """Case-fold texts while preserving length: unlike Python, Arrow maps characters one-to-one."""
    return pc.utf8_lower(pc.utf8_upper(pa.array(texts, pa.large_string()))).to_pylist()


def _mark_boundaries(texts: Sequence[str]) -> list[str]:
    return _fold_case([_BOUNDARY.sub(_MARK, text) for text in texts])


def _find_matches(text: str, folded: str, term: str) -> Iterator[int]:
    start = folded.find(term)
    while start >= 0:
        is_match = _BOUNDARY.match(text, start) and _BOUNDARY.match(
            text, start + len(term)
        )
        if is_match:
            yield start
        start = folded.find(term, start + (len(term) if is_match else 1))


def _mask_matches(text: str, starts: list[int], length: int) -> str:
    ends = [0, *[start + length for start in starts]]
    return (_STAR * length).join(
        text[end:start] for end, start in zip(ends, [*starts, len(text)], strict=True)
    )
