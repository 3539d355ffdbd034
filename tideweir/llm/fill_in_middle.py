"""Fill-in-the-middle (FIM) transform: moves the middle of each text to the end to train causal models on infilling.

Based on Bavarian et al., "Efficient training of language models to fill in the middle" (2022). Each text is
split into prefix, middle and suffix at unit boundaries, such as words or lines. The split is vectorized with
Arrow compute kernels: a batch's units are flattened into one array, assigned to a segment by position, and
concatenated per segment. No shuffle is needed, and all random values derive from a hash of the id, so task
retries produce the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, conv, lit, sha2, substring

from tideweir.llm.batches import sanitize_text, with_arrow_columns

WORDS = "[A-Za-z]+|[^A-Za-z]"
CHARACTERS = "(?s)."
LINES = "[^\n]*\n|[^\n]+"

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# This byte never occurs in valid UTF-8.
_UNIT_DELIMITER = b"\xff"
_PREFIX, _MIDDLE, _SUFFIX = range(3)
_LAYOUTS = {
    PREFIX_FIRST: (_PREFIX, _SUFFIX, _MIDDLE),
    SUFFIX_FIRST: (_SUFFIX, _PREFIX, _MIDDLE),
}


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the texts, using suffix-first order for ``suffix_first_percent`` of those.

    Each match of the RE2 pattern ``unit`` ends a unit, and any text after the last match forms a final unit.
    ``sentinels`` mark the start of the prefix, middle and suffix. Changing ``seed`` changes the split points.
    """

    unit: str = WORDS
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    seed: int = 1

    def __post_init__(self) -> None:
        nested = any(inner in outer for inner, outer in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if nested or any(
            second.startswith(first[i:])
            for first, second in pairs
            for i in range(1, len(first))
        ):
            raise ValueError(
                "sentinels that contain or overlap one another could not be found again"
            )

    def apply(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, computed on each full text.

        A text stays `PLAIN`, with null lengths, if it is not sampled, is empty or contains a sentinel. Null
        texts and ids are treated as empty. Equal split points produce an empty middle. All rows are kept,
        duplicate rows get identical results, and existing output columns are overwritten. A very long text
        is processed on its own and needs about 30 bytes of memory per unit.
        """
        schema = "n_units long, form string, prefix_chars long, middle_chars long, output string"
        return with_arrow_columns(
            docs,
            [sanitize_text(text), *self._draws(id_column)],
            schema,
            self._rearrange,
        )

    def restore(
        self, df: DataFrame, output: str = "output", form: str = "form"
    ) -> DataFrame:
        """Invert `apply`: add ``restored``, the original text rebuilt from only ``output`` and ``form``.

        A null output is treated as empty. Outputs with a non-FIM form or missing sentinels are left unchanged.
        """
        return with_arrow_columns(
            df,
            [sanitize_text(output), sanitize_text(form)],
            "restored string",
            self._put_back,
        )

    def _draws(self, id_column: str) -> list[Column]:
        digest = sha2(concat(lit(f"{self.seed}:"), sanitize_text(id_column)), 256)
        return [
            conv(substring(digest, start, 8), 16, 10).cast("long")
            for start in (1, 9, 17, 25)
        ]

    def _rearrange(self, texts: pa.Array, *draws: pa.Array) -> list[pa.Array]:
        units = split_units(texts, self.unit)
        n_units = pc.list_value_length(units)
        split_points = [
            _remainder(draw, pc.add(n_units, 1)).cast(pa.int32()) for draw in draws[:2]
        ]
        segments = join_pieces(
            units,
            pc.min_element_wise(*split_points),
            pc.max_element_wise(*split_points),
        )

        skip_masks = [
            pc.equal(n_units, 0),
            pc.greater_equal(_remainder(draws[2], 100), self.percent),
        ]
        is_plain = reduce(
            pc.or_,
            skip_masks
            + [pc.match_substring(texts, sentinel) for sentinel in self.sentinels],
        )
        layouts = pc.if_else(
            pc.less(_remainder(draws[3], 100), self.suffix_first_percent),
            SUFFIX_FIRST,
            PREFIX_FIRST,
        )
        forms = pc.if_else(is_plain, PLAIN, layouts)
        outputs = texts
        for form, segment_order in _LAYOUTS.items():
            parts = [
                part
                for idx in segment_order
                for part in (self.sentinels[idx], segments[idx])
            ]
            outputs = pc.if_else(
                pc.equal(forms, form), pc.binary_join_element_wise(*parts, ""), outputs
            )
        lengths = [
            pc.if_else(is_plain, None, pc.utf8_length(segments[idx]))
            for idx in (_PREFIX, _MIDDLE)
        ]
        return [n_units, forms, *lengths, outputs]

    def _put_back(self, outputs: pa.Array, forms: pa.Array) -> list[pa.Array]:
        texts = outputs = outputs.cast(pa.string())
        for form, segment_order in _LAYOUTS.items():
            parts = [outputs]
            for idx in segment_order:
                splits = pc.split_pattern(
                    parts.pop(), self.sentinels[idx], max_splits=1
                )
                splits = pc.list_slice(splits, 0, 2, return_fixed_size_list=True)
                parts += [pc.list_element(splits, 0), pc.list_element(splits, 1)]
            segments = [
                parts[segment_order.index(idx) + 1] for idx in sorted(segment_order)
            ]
            restored = pc.coalesce(pc.binary_join_element_wise(*segments, ""), outputs)
            texts = pc.if_else(pc.equal(forms, form), restored, texts)
        return [texts]


def split_units(texts: pa.Array, unit_pattern: str) -> pa.ListArray:
    """Split each text into units, as bytes. Concatenating the units reproduces the text."""
    delimited = pc.replace_substring_regex(
        texts, unit_pattern, b"\\0" + _UNIT_DELIMITER
    )
    parts = pc.split_pattern(delimited.cast(pa.binary()), _UNIT_DELIMITER)
    flat = pc.list_flatten(parts)
    return _filter_lists(
        flat,
        parts.offsets,
        pc.greater(pc.binary_length(flat), pa.scalar(0, pa.int32())),
    )


def join_pieces(
    units: pa.ListArray, prefix_ends: pa.Array, middle_ends: pa.Array
) -> list[pa.Array]:
    """Concatenate units into prefixes, middles and suffixes, given the unit offsets where the first two end."""
    flat = pc.list_flatten(units)
    parents = pc.list_parent_indices(units).cast(pa.int32())
    positions = pc.cumulative_sum(pa.repeat(pa.scalar(1, pa.int32()), len(flat)))
    ordinals = pc.subtract(positions, units.offsets.take(parents))
    labels = pc.add(
        *[
            pc.greater(ordinals, ends.take(parents)).cast(pa.int8())
            for ends in (prefix_ends, middle_ends)
        ]
    )
    masks = [
        pc.equal(labels, pa.scalar(label, pa.int8()))
        for label in (_PREFIX, _MIDDLE, _SUFFIX)
    ]
    return [
        pc.binary_join(_filter_lists(flat, units.offsets, mask), b"").cast(pa.string())
        for mask in masks
    ]


def _filter_lists(values: pa.Array, offsets: pa.Array, mask: pa.Array) -> pa.ListArray:
    """Build a list array from ``values`` and ``offsets``, keeping only the elements selected by ``mask``."""
    cumulative_counts = pc.cumulative_sum(
        pa.concat_arrays([pa.array([False]), mask]).cast(pa.int32())
    )
    return pa.ListArray.from_arrays(
        cumulative_counts.take(offsets), values.filter(mask)
    )


def _remainder(values: pa.Array, divisors: pa.Array | int) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisors), divisors))
