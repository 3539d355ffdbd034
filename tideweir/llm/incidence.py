"""Builds the sparse matrix of documents by word n-grams, pruned to the entries that can contribute to a match.

Most columns occur in only one document and so add nothing to any overlap. They are identified by exact
counting: row blocks send their column counts to column blocks and receive the totals, as packed arrays in
both directions. Even a column that occurs in a third of all documents costs only one count per row block.

The number of row and column blocks grows with the corpus, which would shrink these arrays to single n-grams. On a
large corpus, counts are therefore pre-aggregated in pools, each covering a range of row blocks and of column blocks.
This limits a block's fan-out to the square root of the number of blocks without changing the totals.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from tideweir.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    positions_in_lists,
    release_memory,
    iter_runs,
    is_run_start,
    unpack,
)
from tideweir.llm.staging import Stage, join_summary
from tideweir.llm.words import shingle_sets
from tideweir.session import get_shuffle_partitions

MAX_UNPOOLED_BLOCKS = 16_384

_BLOCKS_PER_TASK = 8
_ROW_OVERHEAD_BYTES = 64
_LEVELS_PER_DOUBLING = 4
_DOUBLINGS_PER_TIER = 4
_COUNTS = "row_block long, column_block long, keys binary, counts binary"
_LEVELS = "row_block long, column_block long, levels binary"


def incidence_matrix(
    texts: DataFrame,
    n: int,
    threshold: Fraction,
    block_bytes: int,
    max_rare_frequency: int,
    stage: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate documents (``id``, ``text``) and return the id mapping and the matrix of distinct texts.

    The mapping gives each id's ``original``, the smallest id with the same text. Each matrix row has ``id``,
    ``size`` (its n-gram count) and ``columns`` (the n-grams it shares with other rows, in a global order of
    ascending frequency). A match requires an overlap of at least ``threshold`` times the size, so a row that
    shares fewer n-grams gets no columns.

    Matching rows must share one of the leading columns, the ``prefix``, because the rest are too few to reach
    the threshold. Columns are bucketed into tiers by document frequency: one up to ``max_rare_frequency``,
    and another for each 16x increase. For each prefix column, ``homes`` holds the row's smallest column hash
    in the same tier, a min-hash that similar rows share but that is not much more frequent than the column
    itself. ``anchors`` holds the smallest and largest column hash in the prefix's last tier.
    """
    texts = texts.withColumn("digest", text_digest(col("text")))
    digests = stage(texts.select("id", "digest", octet_length("text").alias("bytes")))
    total_bytes = digests.agg(F.sum(col("bytes") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    blocks = max(
        math.ceil(total_bytes / block_bytes), get_shuffle_partitions(texts.sparkSession)
    )
    id_digests = digests.groupBy("id").agg(F.min("digest").alias("digest"))
    originals = id_digests.groupBy("digest").agg(F.min("id").alias("original"))
    members = stage(
        join_summary(id_digests, originals, "digest").select("id", "original")
    )

    # Rows with null text act as tombstones for duplicate ids within a block, avoiding a second shuffle of the texts.
    tombstones = members.where(col("id") != col("original")).select("id")
    rows = texts.unionByName(tombstones, allowMissingColumns=True)

    def group_by_row_block() -> GroupedData:
        return _group_by_block(
            rows.withColumn("row_block", pmod(xxhash64("id"), lit(blocks))),
            blocks,
            "row_block",
        )

    span = 1 if blocks <= MAX_UNPOOLED_BLOCKS else math.isqrt(blocks)
    counts = group_by_row_block().applyInArrow(
        lambda block: _count_columns(block, n, blocks, span), _COUNTS
    )
    levels = (
        _compute_levels(counts, blocks)
        if span == 1
        else _compute_pooled_levels(counts, blocks, span)
    )
    matrix = (
        group_by_row_block()
        .cogroup(_group_by_block(levels, blocks, "row_block"))
        .applyInArrow(
            lambda block, cells: _shared_columns(
                block, cells, n, blocks, threshold, max_rare_frequency
            ),
            "id long, size long, columns array<long>, prefix array<long>, homes array<long>, anchors array<long>",
        )
    )
    return members, matrix


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 digest."""
    return unhex(sha2(text, 256).substr(1, 32))


def _group_by_block(rows: DataFrame, blocks: int, *key: str) -> GroupedData:
    """Group by ``key``, repartitioning first if the session's shuffle partitions would each get too many blocks."""
    n_tasks = math.ceil(blocks / _BLOCKS_PER_TASK)
    return (
        rows.repartition(n_tasks, *key)
        if n_tasks > get_shuffle_partitions(rows.sparkSession)
        else rows
    ).groupBy(*key)


def _compute_levels(counts: DataFrame, blocks: int) -> DataFrame:
    return _group_by_block(counts, blocks, "column_block").applyInArrow(
        lambda cells: _frequency_levels(cells), _LEVELS
    )


def _compute_pooled_levels(counts: DataFrame, blocks: int, span: int) -> DataFrame:
    """Run `_compute_levels` for cells covering ``span`` column blocks, pre-aggregating every ``span`` row blocks."""

    def group_by_pool(cells: DataFrame, row_expr: str, col_expr: str) -> GroupedData:
        return _group_by_block(
            cells.withColumn("pool", expr(f"({row_expr}) * {blocks} + {col_expr}")),
            blocks,
            "pool",
        )

    def group_counts() -> GroupedData:
        return group_by_pool(counts, f"row_block div {span}", "column_block")

    levels = _compute_levels(
        group_counts().applyInArrow(
            lambda cells: _sum_pooled_counts(cells, span), _COUNTS
        ),
        blocks,
    )
    cogrouped = group_counts().cogroup(
        group_by_pool(levels, "row_block", f"column_block div {span}")
    )
    return cogrouped.applyInArrow(
        lambda cells, level_cells: _map_levels_to_cells(cells, level_cells), _LEVELS
    )


def _shingle_block(
    block: pa.Table, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted ids, n-gram hashes and n-gram counts of a block's deduplicated documents."""
    order = pc.sort_indices(
        block, [("id", "ascending"), ("digest", "ascending")], null_placement="at_start"
    ).to_numpy()
    ids = block["id"].to_numpy()
    lengths = pc.binary_length(block["text"]).fill_null(-1).to_numpy()
    original_idx = order[is_run_start(ids[order]) & (lengths[order] >= 0)]
    texts = block["text"].combine_chunks()
    batches = list(iter_runs(np.cumsum(lengths[original_idx]) // SLICE_BYTES)) or [
        slice(0)
    ]
    hashes, sizes = zip(
        *[shingle_sets(texts.take(original_idx[batch]), n) for batch in batches]
    )
    release_memory()
    return ids[original_idx], np.concatenate(hashes), np.concatenate(sizes)


def _column_keys(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """Pack each column's block number and the low 32 bits of its hash into one key.

    Only these bits are shuffled. Collisions inflate a column's frequency, which adds work but never loses a match.
    """
    shift = np.uint64(32)
    return (
        (hashes >> shift) * np.uint64(blocks) >> shift << shift
        | hashes & np.uint64(0xFFFFFFFF)
    ).view(np.int64)


def _count_columns(block: pa.Table, n: int, blocks: int, span: int) -> pa.Table:
    keys, counts = np.unique(
        _column_keys(_shingle_block(block, n)[1], blocks), return_counts=True
    )
    return _as_cells(block["row_block"][0].as_py(), keys, counts, span)


def _as_cells(
    row_block: int, keys: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Pack sorted keys and counts into one cell per ``span`` column blocks. Keys omit the block if ``span`` is 1."""
    target_blocks = (keys >> 32) // span
    starts = np.flatnonzero(is_run_start(target_blocks))
    offsets = np.append(starts, len(keys))
    cells = {
        "row_block": np.full(len(starts), row_block),
        "column_block": target_blocks[starts],
        "keys": to_binary_array(
            keys.astype(np.uint32) if span == 1 else keys, offsets
        ).cast(pa.binary()),
        "counts": to_binary_array(counts.astype(np.uint32), offsets).cast(pa.binary()),
    }
    return pa.table(cells)


def _sum_pooled_counts(cells: pa.Table, span: int) -> pa.Table:
    """Sum a pool's counts by key and return one cell per column block."""
    keys, inverse = np.unique(unpack(cells["keys"], np.int64), return_inverse=True)
    sums = np.bincount(inverse, unpack(cells["counts"], np.uint32))
    return _as_cells(cells["row_block"][0].as_py() // span, keys, sums, 1)


def _map_levels_to_cells(cells: pa.Table, level_cells: pa.Table) -> pa.Table:
    return _with_levels(
        cells, _lookup_levels(unpack(cells["keys"], np.int64), level_cells)
    )


def _lookup_levels(keys: np.ndarray, level_cells: pa.Table) -> np.ndarray:
    """Look up each key's frequency level in ``level_cells``, which holds one level per distinct key."""
    return unpack(level_cells.sort_by("column_block")["levels"], np.uint8)[
        np.unique(keys, return_inverse=True)[1]
    ]


def _frequency_levels(cells: pa.Table) -> pa.Table:
    """Quantize the total count of every key in every cell to a one-byte log-scale level. A count of 1 is level 0."""
    _, inverse = np.unique(unpack(cells["keys"], np.uint32), return_inverse=True)
    totals = np.bincount(inverse, unpack(cells["counts"], np.uint32))
    return _with_levels(
        cells, (_LEVELS_PER_DOUBLING * np.log2(totals)).astype(np.uint8)[inverse]
    )


def _with_levels(cells: pa.Table, levels: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(pc.binary_length(cells["counts"]).to_numpy() // 4)
    return cells.select(["row_block", "column_block"]).append_column(
        "levels", to_binary_array(levels, offsets).cast(pa.binary())
    )


def _shared_columns(
    block: pa.Table,
    cells: pa.Table,
    n: int,
    blocks: int,
    threshold: Fraction,
    max_rare_frequency: int,
) -> pa.Table:
    ids, hashes, sizes = _shingle_block(block, n)
    levels = _lookup_levels(_column_keys(hashes, blocks), cells)
    row_idx = np.repeat(np.arange(len(ids)), sizes)
    n_shared = np.bincount(row_idx[levels > 0], minlength=len(ids))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    can_match = (n_shared >= min_overlap) & (sizes > 0)
    shared_idx = np.flatnonzero((levels > 0) & can_match[row_idx])
    # Each row's hashes are already sorted, so a stable sort keeps columns of equal frequency in hash order.
    shared_idx = shared_idx[
        np.argsort(row_idx[shared_idx] << 8 | levels[shared_idx], kind="stable")
    ]
    columns = hashes[shared_idx].view(np.int64)
    lengths = n_shared * can_match
    prefix_lengths = (n_shared - min_overlap + 1) * can_match

    doublings = np.maximum(
        levels[shared_idx] / _LEVELS_PER_DOUBLING - math.log2(max_rare_frequency), 0
    )
    is_tier_start = is_run_start(row_idx[shared_idx]) | is_run_start(
        np.ceil(doublings / _DOUBLINGS_PER_TIER)
    )
    tier_bounds = np.stack(
        [
            op.reduceat(columns, np.flatnonzero(is_tier_start))
            for op in (np.minimum, np.maximum)
        ],
        1,
    )
    in_prefix = positions_in_lists(lengths) < np.repeat(prefix_lengths, lengths)
    tiers = (np.cumsum(is_tier_start) - 1)[in_prefix]
    last_tiers = tiers[np.cumsum(prefix_lengths)[can_match] - 1]
    list_arrays = {
        "columns": to_list_array(columns, lengths),
        "prefix": to_list_array(columns[in_prefix], prefix_lengths),
        "homes": to_list_array(tier_bounds[tiers, 0], prefix_lengths),
        "anchors": to_list_array(tier_bounds[last_tiers].ravel(), 2 * can_match),
    }
    return pa.table({"id": ids, "size": sizes, **list_arrays})
