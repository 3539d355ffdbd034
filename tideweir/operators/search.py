"""Exact top-k cosine similarity search.

Both inputs are DataFrames with ``id`` and ``vector`` columns; every vector must pass
`is_valid_vector`. Tasks use blocked matrix multiplication and keep the top ``k`` hits per query, so the
cross product is never materialised as rows. Hits are ranked by score rounded to nine decimals, then by id.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideweir.functions.vectors import flatten_lists, to_matrix, normalize_rows
from tideweir.session import truncate_lineage, shuffled

TOP_K = 10
MAX_BROADCAST_ENTRIES = 8_000_000
MAX_HELD_HITS = 250_000
MAX_CELLS = 32_768
TILE_ROWS = 16_384
LEAST_SCORE = "least_score"

_SCORES_AT_ONCE = 1_000_000
_SCORE_SCALE = 10**9
_RUN_COLUMNS = 64
_BUNDLE_CELLS = 64
_VECTORS_PER_TASK = 250_000
_HITS_PER_TASK = 1_500_000


def similarity_search(
    vectors: DataFrame,
    queries: DataFrame,
    dimension: int,
    k: int = TOP_K,
    *,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return the ``k`` most similar vectors per query, as ``query_id``, ``rank``, ``hit_id`` and ``score``.

    If the queries total at most ``max_broadcast_entries`` elements and `MAX_HELD_HITS` hits, they are broadcast
    and the vectors are scanned once, without a shuffle. Larger query sets fall back to a tiled search.
    """
    vectors = vectors.select("id", "vector")
    queries = queries.select("id", "vector")
    max_queries = min(max_broadcast_entries // dimension, MAX_HELD_HITS // max(k, 1))
    collected_queries = queries.limit(max_queries + 1).toArrow()
    if len(collected_queries) > max_queries:
        # Avoid recomputation: both inputs are counted before tiling and may be expensive to compute.
        return search_cells(
            *[
                truncate_lineage(df).withColumn("cell", lit(0))
                for df in (vectors, queries)
            ],
            k,
        )
    return _ranked(
        top_k_per_task(
            vectors, collected_queries, _build_hit_schema(vectors, queries), k
        ),
        k,
    )


def top_k_per_task(
    vectors: DataFrame, queries: pa.Table, schema: StructType, k: int
) -> DataFrame:
    """Broadcast ``queries`` and return at most ``k`` hits per query from each task, regardless of partition size."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        queries.combine_chunks()
    )
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = arrow_schema.empty_table()
        for batch in batches:
            batch_hits = _search_top_k(
                pa.table(batch), broadcast_queries.value, k, arrow_schema
            )
            top_hits = (
                _keep_top_k_hits(pa.concat_tables([top_hits, batch_hits]), k)
                if len(top_hits)
                else batch_hits
            )
        yield from top_hits.to_batches()

    return vectors.mapInArrow(search_partition, schema)


def search_cells(
    vectors: DataFrame, queries: DataFrame, k: int = TOP_K, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Search like `similarity_search`, but compare each query only with vectors in the same ``cell``.

    Cell ids range from 0 to at most `MAX_CELLS`. A query may probe several cells; a vector belongs to one.
    A cell with more than about ``tile_rows`` rows on either side is split into a grid of tiles, so no task
    loads a whole large cell. Task counts scale with the total rows across tiles and the hits they can produce.

    Queries that probe many cells should have an ascending ``cells`` array instead of ``cell``. Small cells with
    consecutive ids are then tiled together as a bundle, and a query is replicated per bundle, not per cell.

    If the queries have a `LEAST_SCORE` column, hits below that minimum score are filtered out within each tile.
    """
    has_cell_lists = "cell" not in queries.columns
    cell_sizes = dict(vectors.groupBy("cell").count().collect())
    cell_to_bundle = (
        _assign_cells_to_bundles(cell_sizes, tile_rows) if has_cell_lists else None
    )
    inputs = {"vector": vectors, "query": queries}
    bundle_sizes = {
        "vector": Counter(),
        "query": dict(
            _explode_by_bundle(queries, cell_to_bundle)
            .groupBy("bundle")
            .count()
            .collect()
        ),
    }
    for cell, size in cell_sizes.items():
        bundle_sizes["vector"][cell_to_bundle[cell] if has_cell_lists else cell] += size
    num_splits = {
        side: _splits_per_bundle(bundle_sizes[side], tile_rows) for side in inputs
    }
    search_tasks, ranking_tasks = _estimate_task_counts(
        bundle_sizes["vector"], bundle_sizes["query"], k, tile_rows
    )
    tile_key = ["bundle", "vector_part", "query_part"]

    def group_by_tile(side: str, other_side: str) -> GroupedData:
        df = inputs[side]
        is_replicated = (
            "cell" not in df.columns
            or max(bundle_sizes[other_side].values(), default=0) > tile_rows
        )
        if is_replicated and search_tasks > 1:
            # Repartition before exploding, because each task buffers all the rows it replicates.
            df = shuffled(df, search_tasks)
        df = _explode_by_bundle(df, cell_to_bundle)
        columns = [
            name
            for name in ("id", "vector", "bundle", "cell", "cells", LEAST_SCORE)
            if name in df.columns
        ]
        tiled_df = df.select(
            # Both sides may share a source table; re-alias the columns so they are unambiguous in the cogroup.
            *[col(name).alias(name) for name in columns],
            pmod(F.hash("id"), num_splits[side]).alias(f"{side}_part"),
            explode(sequence(lit(0), num_splits[other_side] - 1)).alias(
                f"{other_side}_part"
            ),
        )
        return shuffled(tiled_df, search_tasks, *tile_key).groupBy(*tile_key)

    schema = _build_hit_schema(vectors, queries)
    arrow_schema = to_arrow_schema(schema)
    search_fn = _search_top_k_in_probed_cells if has_cell_lists else _search_top_k

    def search_tile(stored: pa.Table, asked: pa.Table) -> pa.Table:
        return search_fn(stored, asked, k, arrow_schema)

    hits = (
        group_by_tile("vector", "query")
        .cogroup(group_by_tile("query", "vector"))
        .applyInArrow(search_tile, schema)
    )
    return _ranked(shuffled(hits, ranking_tasks, "query_id"), k)


def get_probed_cells(queries: DataFrame) -> list[int]:
    """Return the distinct cells that `search_cells` probes for ``queries``."""
    cell = col("cell") if "cell" in queries.columns else explode("cells")
    return queries.select(cell.alias("cell")).distinct().toArrow()["cell"].to_pylist()


def _assign_cells_to_bundles(cell_sizes: dict[int, int], tile_rows: int) -> list[int]:
    """Map cells to bundles of consecutive cells that fit in one tile. The last entry covers all higher cell ids."""
    cell_to_bundle = []
    bundle = 0
    row_count = 0
    cell_count = 0
    for cell in range(max(cell_sizes, default=0) + 1):
        size = cell_sizes.get(cell, 0)
        if row_count + size > tile_rows or cell_count == _BUNDLE_CELLS:
            bundle, row_count, cell_count = bundle + 1, 0, 0
        row_count = row_count + size
        cell_count = cell_count + 1
        cell_to_bundle.append(bundle)
    return [*cell_to_bundle, bundle + 1]


def _explode_by_bundle(rows: DataFrame, cell_to_bundle: list[int] | None) -> DataFrame:
    """Emit each row once per ``bundle`` of its ``cell`` or ``cells``. With no mapping, each cell is its own bundle."""
    if cell_to_bundle is None:
        return rows.withColumn("bundle", col("cell"))
    if "cell" in rows.columns:
        return rows.withColumn("bundle", _lookup_by_index(cell_to_bundle, "cell"))
    bundle_lookup = np.array(cell_to_bundle, dtype=np.int32)

    @arrow_udf("array<struct<bundle: int, cells: array<int>>>")
    def split_by_bundle(cell_lists: pa.Array) -> pa.Array:
        row_indices, cells = flatten_lists(cell_lists)
        bundle_ids = bundle_lookup.take(cells, mode="clip")
        starts = np.flatnonzero(
            np.diff(row_indices, prepend=-1) | np.diff(bundle_ids, prepend=-1)
        )
        cell_groups = pa.ListArray.from_arrays(
            np.append(starts, len(cells)).astype(np.int32), cells
        )
        offsets = np.searchsorted(
            row_indices[starts], np.arange(len(cell_lists) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays(
                [bundle_ids[starts], cell_groups], ["bundle", "cells"]
            ),
        )

    return rows.select(
        *rows.drop("bundle", "cells").columns, inline(split_by_bundle("cells"))
    )


def _estimate_task_counts(
    stored: dict[int, int], asked: dict[int, int], k: int, tile_rows: int
) -> tuple[int, int]:
    """Estimate the number of search tasks and ranking tasks from the vector and query counts per bundle."""
    total_rows = total_hits = 0
    for bundle in stored.keys() | asked.keys():
        num_vectors = stored.get(bundle, 1)
        num_queries = asked.get(bundle, 1)
        query_copies = num_queries * math.ceil(num_vectors / tile_rows)
        total_rows += query_copies + num_vectors * math.ceil(num_queries / tile_rows)
        total_hits += min(query_copies * k, num_queries * num_vectors)
    return math.ceil(total_rows / _VECTORS_PER_TASK), math.ceil(
        total_hits / _HITS_PER_TASK
    )


def _splits_per_bundle(bundle_sizes: dict[int, int], tile_rows: int) -> Column:
    """Return a column with the number of splits for each row's ``bundle``."""
    num_splits = [
        math.ceil(bundle_sizes.get(bundle, 1) / tile_rows)
        for bundle in range(max(bundle_sizes, default=0) + 1)
    ]
    return coalesce(_lookup_by_index(num_splits, "bundle"), lit(1))


def _lookup_by_index(numbers: list[int], place: str) -> Column:
    """Index into ``numbers`` by the column ``place``, embedding the list as a single literal of bounded size."""
    return get(from_json(lit(json.dumps(numbers)), "array<int>"), place)


def _build_hit_schema(vectors: DataFrame, queries: DataFrame) -> StructType:
    id_schema = (
        StructType()
        .add("query_id", queries.schema["id"].dataType)
        .add("hit_id", vectors.schema["id"].dataType)
    )
    return id_schema.add("score", "double").add("closeness", "long")


def _search_top_k(
    stored: pa.Table, asked: pa.Table, k: int, schema: pa.Schema
) -> pa.Table:
    """Return the top ``k`` hits in ``stored`` for each query in ``asked``, in no particular order."""
    if not len(stored) or not len(asked):
        return schema.empty_table()
    stored = stored.sort_by("id")
    vector_matrix = to_matrix(stored["vector"])
    query_matrix = to_matrix(asked["vector"])
    vector_norms = np.linalg.norm(vector_matrix, axis=1)
    query_norms = np.linalg.norm(query_matrix, axis=1)
    min_scores = (
        asked[LEAST_SCORE].to_numpy() if LEAST_SCORE in asked.column_names else None
    )
    effective_k = min(k, len(vector_matrix))
    block_size = max(1, _SCORES_AT_ONCE // len(vector_matrix))
    hit_tables = []
    for start in range(0, len(query_matrix), block_size):
        scores = query_matrix[start : start + block_size] @ vector_matrix.T
        scores /= np.outer(query_norms[start : start + block_size], vector_norms)
        query_indices = np.arange(start, start + len(scores))
        if min_scores is not None:
            has_hits = scores.max(axis=1) >= min_scores[query_indices]
            scores = scores[has_hits]
            query_indices = query_indices[has_hits]
        scaled_scores, columns = _top_k_columns_blockwise(scores, effective_k)
        rows = np.repeat(np.arange(len(scores)), effective_k)
        top_scores = scores[rows, columns]
        hits = pa.table(
            [
                asked["id"].take(query_indices[rows]),
                stored["id"].take(columns),
                top_scores,
                scaled_scores,
            ],
            schema=schema,
        )
        hit_tables.append(
            hits
            if min_scores is None
            else hits.filter(top_scores >= min_scores[query_indices[rows]])
        )
    return pa.concat_tables(hit_tables)


def _search_top_k_in_probed_cells(
    stored: pa.Table, asked: pa.Table, k: int, schema: pa.Schema
) -> pa.Table:
    """Run `_search_top_k`, restricting each query to stored vectors whose ``cell`` is in its ``cells``."""
    top_hits = schema.empty_table()
    if not len(stored) or not len(asked):
        return top_hits
    probe_query_indices, probed_cells = flatten_lists(asked["cells"].combine_chunks())
    stored, asked = (
        stored.combine_chunks(),
        asked.drop_columns("cells").combine_chunks(),
    )
    vector_matrix, query_matrix = (
        normalize_rows(to_matrix(table["vector"])).astype(np.float32)
        for table in (stored, asked)
    )
    min_scores = (
        asked[LEAST_SCORE].to_numpy() if LEAST_SCORE in asked.column_names else None
    )
    vector_cells = stored["cell"].to_numpy()
    for cell in np.unique(vector_cells):
        vector_indices = np.flatnonzero(vector_cells == cell)
        query_indices = probe_query_indices[probed_cells == cell]
        if min_scores is not None:
            query_indices = query_indices[
                _score_upper_bounds(
                    query_matrix[query_indices], vector_matrix[vector_indices]
                )
                >= min_scores[query_indices]
            ]
        top_hits = pa.concat_tables(
            [
                top_hits,
                _search_top_k(
                    stored.take(vector_indices), asked.take(query_indices), k, schema
                ),
            ]
        )
        if len(top_hits) > 2 * k * len(asked):
            top_hits = _keep_top_k_hits(top_hits, k)
    return _keep_top_k_hits(top_hits, k) if len(top_hits) > k * len(asked) else top_hits


def _score_upper_bounds(
    query_matrix: np.ndarray, vector_matrix: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's scores, allowing for rounding error. Both inputs must be unit vectors."""
    block_size = max(1, _SCORES_AT_ONCE // len(vector_matrix))
    max_scores = np.empty(len(query_matrix))
    for start in range(0, len(query_matrix), block_size):
        max_scores[start : start + block_size] = (
            vector_matrix @ query_matrix[start : start + block_size].T
        ).max(axis=0)
    return max_scores + (vector_matrix.shape[1] + 2) * np.finfo(vector_matrix.dtype).eps


def _keep_top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    sorted_hits = hits.sort_by(
        [
            ("query_id", "ascending"),
            ("closeness", "descending"),
            ("hit_id", "ascending"),
        ]
    )
    group_starts = (
        pc.rank(sorted_hits["query_id"], tiebreaker="min").to_numpy().astype(np.int64)
        - 1
    )
    return sorted_hits.filter(np.arange(len(sorted_hits)) - group_starts < k)


def _top_k_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores (in integer billionths) and columns, flattened. Lower indices win ties."""
    num_columns = scores.shape[1]
    # Pack score and column index into one integer sort key that a double represents exactly.
    sort_keys = np.rint(scores * -_SCORE_SCALE)
    sort_keys *= num_columns
    sort_keys += np.arange(num_columns)
    sort_keys.partition(k - 1, axis=1)
    negated_scores, columns = np.divmod(
        sort_keys[:, :k].ravel().astype(np.int64), num_columns
    )
    return -negated_scores, columns


def _top_k_columns_blockwise(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `_top_k_columns` faster on wide rows by searching only the ``k`` blocks with the highest maxima."""
    num_rows, num_columns = scores.shape
    if num_columns < 4 * k * _RUN_COLUMNS:
        return _top_k_columns(scores, k)
    block_starts = np.arange(0, num_columns, _RUN_COLUMNS)
    _, top_blocks = _top_k_columns(np.maximum.reduceat(scores, block_starts, axis=1), k)
    top_block_starts = np.sort(block_starts[top_blocks].reshape(num_rows, k))
    columns = (top_block_starts[:, :, None] + np.arange(_RUN_COLUMNS)).reshape(
        num_rows, k * _RUN_COLUMNS
    )
    # Pad a partial last block with a score lower than any cosine similarity.
    candidate_scores = np.where(
        columns < num_columns,
        np.take_along_axis(scores, columns % num_columns, axis=1),
        -2.0,
    )
    scaled_scores, candidate_indices = _top_k_columns(candidate_scores, k)
    return scaled_scores, columns[np.repeat(np.arange(num_rows), k), candidate_indices]


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("closeness"), "hit_id")
    )
    return hits.select("query_id", rank.alias("rank"), "hit_id", "score").where(
        col("rank") <= k
    )
