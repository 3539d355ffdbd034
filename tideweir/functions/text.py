"""String functions for tokenization, name casing, ID generation and message templates."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    crc32,
    format_string,
    left,
    lit,
    lower,
    md5,
    overlay,
    regexp_extract_all,
    split,
    substr,
    transform,
    upper,
)

from tideweir.functions.columns import ColumnOrName, to_column
from tideweir.functions.json_values import json_record

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: ColumnOrName) -> Column:
    """Tokenize ``text`` into lowercase runs of Unicode letters and digits. Null input yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)


def has_words(text: ColumnOrName) -> Column:
    return to_column(text).rlike(_WORD_PATTERN)


def word_buckets(text: ColumnOrName, num_buckets: int) -> Column:
    """Hash each word to a bucket index: the CRC-32 of its UTF-8 bytes modulo ``num_buckets``."""
    return transform(
        words(text), lambda word: (crc32(word.cast("binary")) % num_buckets).cast("int")
    )


def title_case(name: ColumnOrName) -> Column:
    """Uppercase the first character of each space-separated word and lowercase the rest."""

    def capitalize(word: Column) -> Column:
        return concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))

    return array_join(transform(split(name, " "), capitalize), " ")


def render_template(template: str, **values: ColumnOrName) -> Column:
    """Fill the ``{name}`` placeholders in ``template``. Values are inserted verbatim, including any braces."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(to_column(values[name]).cast("string"))
    return concat(*parts)


def document_key(doc_id: ColumnOrName) -> Column:
    """Return ``A`` followed by the ID zero-padded to at least ten digits, so that keys sort in numeric order."""
    return format_string("A%010d", doc_id)


def stable_uuid(*columns: ColumnOrName) -> Column:
    """Return a deterministic (version 3) UUID of ``columns``, so that task retries produce the same IDs."""
    uuid_str = md5(
        json_record(
            *[to_column(col).alias(str(pos)) for pos, col in enumerate(columns)]
        )
    )
    # Working right to left, insert the dashes and overwrite the variant and version digits.
    for pos, replacement in ((21, "-"), (17, "-8"), (13, "-3"), (9, "-")):
        uuid_str = overlay(uuid_str, lit(replacement), pos, len(replacement) - 1)
    return uuid_str
