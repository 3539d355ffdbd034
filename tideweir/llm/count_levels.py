"""Sum a function of two sources' term frequencies over a vocabulary, without iterating over its terms.

Within a source, a term's frequency depends only on its count, and there are few distinct counts. Each source is
therefore stored as one bitset of term ids per count, called a *level*. The popcount of two levels' intersection
is the number of terms with that pair of counts, so the function is evaluated once for all of them. The
zero-count level, by far the largest, is never stored: it is the complement of the others.

Term ids are local to hash-partitioned *blocks* of the vocabulary, and sources are hash-partitioned into *panels*.
A task processes two panels of one block at a time, regardless of the total number of terms and sources.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    dense_rank,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tideweir.llm.batches import list_lengths, is_run_start

Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""An element-wise function that maps two frequency arrays to an integer array."""


def level_bitsets(counts: DataFrame) -> DataFrame:
    """Aggregate per-``term`` rows into one bitset per ``lang``, ``block``, ``source`` and ``count``.

    ``bitset`` maps the index of each non-zero 64-bit word to its bits, and ``ids_needed`` is the highest
    term id in the bitset plus one.
    """
    term_id = dense_rank().over(Window.partitionBy("lang", "block").orderBy("term")) - 1
    level_keys = ["lang", "block", "source", "count"]
    return (
        counts.select(*level_keys, term_id.alias("id"))
        .groupBy(*level_keys, shiftright("id", 6).alias("word"))
        .agg(
            bit_or(expr("shiftleft(1L, id % 64)")).alias("bits"),
            F.max("id").alias("id"),
        )
        .groupBy(*level_keys)
        .agg(
            map_from_entries(collect_list(struct("word", "bits"))).alias("bitset"),
            (F.max("id") + 1).alias("ids_needed"),
        )
    )


def sum_over_terms(levels: DataFrame, measure: Measure) -> DataFrame:
    """Sum ``measure`` over all terms, returning one ``value`` per ``lang``, ``source`` and ``other`` source.

    ``levels`` contains the rows from `level_bitsets` with their ``frequency`` and their language's number of
    ``panels``. Each source must also have one zero-count row per block, with no bitset and with
    ``ids_needed`` set to the block size.
    """
    panel = pmod(xxhash64("source"), "panels")
    replicated = levels.withColumn(
        "met", explode(sequence(lit(0).cast("long"), col("panels") - 1))
    )
    tiles = replicated.withColumns(
        {"panel": panel, "first": least(panel, "met"), "second": greatest(panel, "met")}
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_sources(tile, measure)

    by_tile = tiles.drop("met", "panels").groupBy("lang", "block", "first", "second")
    partial_sums = by_tile.applyInArrow(
        compare_tile, "lang string, source string, other string, value long"
    )
    return partial_sums.groupBy("lang", "source", "other").agg(
        F.sum("value").alias("value")
    )


def count_intersections(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of two word matrices that hold one bitset per column."""
    counts = np.zeros((left.shape[1], right.shape[1]), np.int32)
    for left_words, right_words in zip(left, right, strict=True):
        counts += np.bitwise_count(left_words[:, None] & right_words)
    return counts


def _compare_sources(tile: pa.Table, measure: Measure) -> pa.Table:
    """Compare all source pairs in a single-panel tile, or all cross-panel pairs in a two-panel tile."""
    tile = tile.sort_by([(name, "ascending") for name in ("panel", "source", "count")])
    starts = np.flatnonzero(tile["count"].to_numpy() == 0)
    bounds = np.append(starts, len(tile))
    frequencies = tile["frequency"].to_numpy()
    bitsets = _bitsets(tile, starts)
    if tile["first"][0] == tile["second"][0]:
        first_right_indices = range(1, len(starts))
    else:
        second_panel_start = np.flatnonzero(
            is_run_start(tile["panel"].to_numpy()[starts])
        )[-1]
        first_right_indices = [second_panel_start] * second_panel_start

    sums = [np.empty((3, 0), np.int64)]
    for i, j in enumerate(first_right_indices):
        left = slice(bounds[i], bounds[i + 1])
        right = slice(bounds[j], None)
        right_rows = starts[j:]
        overlaps = count_intersections(bitsets[:, right], bitsets[:, left])
        right_idx, left_idx = np.nonzero(overlaps)
        num_terms = overlaps[right_idx, left_idx]
        p = frequencies[left][left_idx]
        q = frequencies[right][right_idx]
        offsets = np.searchsorted(right_idx, bounds[j:] - bounds[j])
        left_rows = np.full(len(right_rows), starts[i])
        for pair, values in (
            ((left_rows, right_rows), measure(p, q)),
            ((right_rows, left_rows), measure(q, p)),
        ):
            sums.append(
                np.array(
                    [
                        *pair,
                        np.diff(np.append(0, np.cumsum(num_terms * values))[offsets]),
                    ]
                )
            )
    source_rows, other_rows, values = np.hstack(sums)
    pairs = (
        tile.select(["lang", "source"])
        .take(source_rows)
        .append_column("other", tile["source"].take(other_rows))
    )
    return pairs.append_column("value", pa.array(values))


def _bitsets(tile: pa.Table, source_starts: np.ndarray) -> np.ndarray:
    """Build a dense word matrix with one bitset column per level.

    Each source's zero-count level, at ``source_starts``, is set to the complement of its other levels.
    """
    block_size = tile["ids_needed"][0].as_py()
    entries = (
        tile["bitset"]
        .combine_chunks()
        .cast(pa.list_(pa.struct({"key": pa.int32(), "value": pa.int64()})))
    )
    words, bits = pc.list_flatten(entries).flatten()
    bitsets = np.zeros((block_size // 64 + 1, len(tile)), np.uint64)
    bitsets[
        words.to_numpy(), np.repeat(np.arange(len(tile)), list_lengths(entries))
    ] = bits.to_numpy().view(np.uint64)
    all_terms = np.packbits(
        np.arange(64 * len(bitsets)) < block_size, bitorder="little"
    ).view("<u8")
    bitsets[:, source_starts] = all_terms[:, None] & ~np.bitwise_or.reduceat(
        bitsets, source_starts, axis=1
    )
    return bitsets
