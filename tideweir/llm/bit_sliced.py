"""Exact top-k inner product search over a bit-sliced index of quantised vectors.

The index is a DataFrame with one row per block of vectors and can be stored like any other table. A search
hash-partitions index blocks and queries into bounded-size tiles, so neither side is broadcast or collected.
Each tile returns at most k rows per query, regardless of ties.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from tideweir.llm import bitmaps
from tideweir.llm.batches import list_lengths, positions_in_lists
from tideweir.session import truncate_lineage, get_shuffle_partitions

INDEX_SCHEMA = "ids binary, floors binary, slices binary"

_BLOCKS_PER_TILE = 32
_WORDS_PER_BATCH = 1 << 17
_LONG_LIMIT = 2**63
_SCORE_OVERFLOW = "one of the best inner products does not fit in 64 bits; quantise with a smaller scale"
_LEVEL_OVERFLOW = (
    "a quantised component does not fit in 64 bits; quantise with a smaller scale"
)
_HIT_COLUMNS = ["query_id", "vec_id", "score"]


def quantise(
    df: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    scale: float = 256,
) -> DataFrame:
    """Return ``id`` and ``levels`` for indexing or querying, quantising each component x to floor(``scale`` * x).

    Only rows with a null id, a null vector, or a null or non-finite component are dropped.
    A quantised component with a magnitude of 2**63 or more raises an error.
    """

    def to_level(component: Column) -> Column:
        in_range = F.abs(component * scale) < float(_LONG_LIMIT)
        return when(in_range, floor(component * scale)).otherwise(
            raise_error(_LEVEL_OVERFLOW)
        )

    cast_df = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("levels"),
    )
    is_finite = forall("levels", lambda component: F.abs(component) < math.inf)
    return cast_df.where(col("id").isNotNull() & is_finite).withColumn(
        "levels", transform("levels", to_level)
    )


def build_index(vectors: DataFrame, block_rows: int = 5_000) -> DataFrame:
    """Build a bit-sliced index from `quantise` output, in blocks of up to ``block_rows`` vectors, without a shuffle.

    Each attribute is stored as an offset from its minimum in the block, so it is unsigned and needs few
    slices. Rows within a block are sorted by id, so ties can be broken by bitmap position.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                ids, levels = _to_padded_matrix(batch.slice(start, block_rows))
                minima = levels.min(axis=0)
                slices = bitmaps.to_slices((levels - minima).view(np.uint64))
                arrays = {"ids": ids, "floors": minima, "slices": slices}
                yield pa.record_batch(
                    {name: [values.tobytes()] for name, values in arrays.items()}
                )

    return vectors.select("id", "levels").mapInArrow(encode_blocks, INDEX_SCHEMA)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    skip_own_id: bool = True,
    tile_queries: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` inner products for each row of ``queries`` as query_id, rank, vec_id and score.

    ``queries`` must come from `quantise`. Ties are broken by ascending id, and a query with fewer than ``k``
    candidates returns all of them. Rows with the same id are treated as duplicates and counted once. Shorter
    vectors are zero-padded. The result is empty if there are no queries or no vectors. A score with a
    magnitude of 2**63 or more raises an error only if it is in a query's top ``k``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    index = truncate_lineage(index)
    queries = truncate_lineage(queries.select("id", "levels"))
    num_partitions = get_shuffle_partitions(index.sparkSession)
    num_blocks = index.count()
    num_groups = max(1, math.ceil(queries.count() / tile_queries))
    num_shards = max(
        1,
        math.ceil(num_blocks / _BLOCKS_PER_TILE),
        min(num_blocks, num_partitions // num_groups),
    )
    num_tasks = max(num_partitions, min(num_groups * num_shards, 16 * num_partitions))

    def group_by_tile(
        df: DataFrame,
        key: str,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed_df = df.withColumn(
            bucket_col, pmod(xxhash64(key), lit(num_buckets)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated_df.repartition(num_tasks, "group", "shard").groupBy(
            "group", "shard"
        )

    def search_tile(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        hits = np.empty((3, 0), np.int64)
        if len(query_table):
            query_ids, weights = _to_padded_matrix(query_table)
            for block in index_table.to_pylist():
                hits = _top_k_hits(
                    np.hstack(
                        [
                            hits,
                            *_search_block(block, query_ids, weights, k, skip_own_id),
                        ]
                    ),
                    k,
                )
        return pa.table(list(np.ascontiguousarray(hits)), names=_HIT_COLUMNS)

    hits_df = (
        group_by_tile(index, "ids", "shard", num_shards, "group", num_groups)
        .cogroup(group_by_tile(queries, "id", "group", num_groups, "shard", num_shards))
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k_df = (
        hits_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )
    in_range = col("score") > -_LONG_LIMIT
    return top_k_df.withColumn(
        "score", when(in_range, col("score")).otherwise(raise_error(_SCORE_OVERFLOW))
    )


def _to_padded_matrix(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their vectors, zero-padded to the same length."""
    lengths = list_lengths(batch["levels"])
    levels = np.zeros((len(batch), lengths.max(initial=1)), np.int64)
    levels[np.arange(levels.shape[1]) < lengths[:, None]] = pc.list_flatten(
        batch["levels"]
    ).to_numpy()
    ids, first_indices = np.unique(batch["id"].to_numpy(), return_index=True)
    return ids, levels[first_indices]


def _search_block(
    block: dict, query_ids: np.ndarray, weights: np.ndarray, k: int, skip_own_id: bool
) -> Iterator[np.ndarray]:
    """Yield the hits in one index block, batching queries so that the bitmaps fit in the CPU cache."""
    ids = np.frombuffer(block["ids"], np.int64)
    minima = np.frombuffer(block["floors"], np.int64)
    num_dims = min(len(minima), weights.shape[1])
    slices = np.frombuffer(block["slices"], "<u8").reshape(
        -1, len(minima), math.ceil(len(ids) / 64)
    )[:, :num_dims]
    batch_size = max(1, _WORDS_PER_BATCH // slices[0].size)
    max_norm = np.linalg.norm(np.abs(minima[:num_dims]) + 2.0 ** len(slices))
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch_weights = weights[start : start + batch_size, :num_dims]
        sums, constants = bitmaps.weighted_sums(slices, batch_weights)
        eligible = bitmaps.to_bitmaps((ids != batch_ids[:, None]) | (not skip_own_id))
        queries, rows = bitmaps.top_k_rows(sums, eligible, k)
        scores = (
            bitmaps.read_sums(sums, queries, rows)
            + (constants + batch_weights @ minima[:num_dims])[queries]
        )
        # Scores are exact modulo 2**64 and bounded by the product of the norms.
        may_overflow = (
            np.linalg.norm(batch_weights, axis=1) * max_norm >= _LONG_LIMIT / 2
        )[queries]
        for hit in np.flatnonzero(may_overflow):
            levels = (
                bitmaps.read_sums(
                    slices, np.arange(num_dims), np.full(num_dims, rows[hit])
                )
                + minima[:num_dims]
            )
            scores[hit] = _checked_score(batch_weights[queries[hit]], levels)
        yield np.stack([batch_ids[queries], ids[rows], scores])


def _checked_score(weights: np.ndarray, levels: np.ndarray) -> int:
    """Compute an inner product with arbitrary-precision integers, raising on positive int64 overflow.

    Negative overflow is clamped to the int64 minimum, because better hits may still displace this one.
    """
    score = sum(
        weight * level for weight, level in zip(weights.tolist(), levels.tolist())
    )
    if score >= _LONG_LIMIT:
        raise OverflowError(_SCORE_OVERFLOW)
    return max(score, -_LONG_LIMIT)


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Deduplicate hits and return the top ``k`` for each query."""
    query_ids, ids, scores = hits
    # Sort descending with bitwise NOT, since negation overflows for the int64 minimum.
    sorted_hits = hits[:, np.lexsort([ids, ~scores, query_ids])]
    is_first = np.ones(sorted_hits.shape[1], bool)
    is_first[1:] = (sorted_hits[:, 1:] != sorted_hits[:, :-1]).any(axis=0)
    sorted_hits = sorted_hits[:, is_first]
    return sorted_hits[
        :, positions_in_lists(np.unique(sorted_hits[0], return_counts=True)[1]) < k
    ]
