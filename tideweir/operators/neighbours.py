"""Cluster vectors into cells and search only the cells that can contain a hit.

This is an inverted file (IVF) index (Jégou, Douze and Schmid, 2011) without compression, so scores are exact
cosine similarities. DataFrames have the columns ``id`` and ``vector``, as in `tideweir.operators.search`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    md5,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    to_json,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tideweir.functions.vectors import (
    dot,
    from_matrix,
    norm,
    to_matrix,
    normalize_rows,
    unit_vector,
)
from tideweir.operators.keyed import lookup
from tideweir.operators.search import (
    LEAST_SCORE,
    MAX_CELLS,
    TOP_K,
    search_cells,
    similarity_search,
)
from tideweir.operators.timeline import Timeline, overall_max, running_sum
from tideweir.session import cached, truncate_lineage, shuffled

_SCORES_AT_ONCE = 2_000_000
_LISTED_CELLS_PER_TASK = 25_000_000
# Number of cells probed to set each query's score threshold. This affects performance only, never the results.
_FIRST_CELLS = 3
# Tolerance that widens every bound by more than the score rounding error, so tied hits are not pruned.
_SLACK = 1e-6


def fit_centroids(
    vectors: DataFrame, cells: int, *, iterations: int = 100, careful_start: bool = True
) -> np.ndarray:
    """Fit up to ``cells`` unit-length centroids with spherical k-means, stopping at convergence or ``iterations``."""
    if not 2 <= cells <= MAX_CELLS:
        raise ValueError(f"the number of cells must be from 2 to {MAX_CELLS}")
    init_mode = "k-means||" if careful_start else "random"
    kmeans = KMeans(
        k=cells,
        distanceMeasure="cosine",
        initMode=init_mode,
        maxIter=iterations,
        tol=1e-6,
        seed=0,
    )
    with cached(
        vectors.select(array_to_vector("vector").alias("features"))
    ) as features:
        return normalize_rows(np.array(kmeans.fit(features).clusterCenters()))


def fit_coarse_centroids(vectors: DataFrame, size: int) -> np.ndarray:
    """Fit about ``sqrt(size)`` centroids with a few k-means iterations over all ``size`` vectors."""
    return fit_centroids(
        vectors,
        min(max(math.isqrt(size), 2), MAX_CELLS),
        iterations=6,
        careful_start=False,
    )


def order_by_similarity(centroids: np.ndarray) -> np.ndarray:
    """Return the centroids in greedy nearest-neighbour order, so that a query's cells span few bundles."""
    order = [0]
    is_unvisited = np.arange(len(centroids)) > 0
    while is_unvisited.any():
        order.append(
            np.where(is_unvisited, centroids @ centroids[order[-1]], -np.inf).argmax()
        )
        is_unvisited[order[-1]] = False
    return centroids[order]


def with_nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, probes: int = 1
) -> DataFrame:
    """Explode each row over its ``probes`` nearest centroids, adding the centroid index as ``cell``."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    probes = min(probes, len(centroids))

    @arrow_udf("array<int>")
    def find_nearest_cells(batch: pa.Array) -> pa.Array:
        blocks = np.array_split(
            to_matrix(batch),
            math.ceil(len(batch) * len(centroids_bc.value) / _SCORES_AT_ONCE),
        )
        cells = np.concatenate(
            [
                _nearest_centroid_indices(block, centroids_bc.value, probes)
                for block in blocks
            ]
        )
        return from_matrix(cells.astype(np.int32))

    return vectors.withColumn("cell", explode(find_nearest_cells("vector")))


def _nearest_centroid_indices(
    matrix: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    # Round so that identical vectors get the same cells regardless of their position in the matrix product.
    distances = -np.round(normalize_rows(matrix) @ centroids.T, 9)
    # Copy the slice; a view would keep the indices of all centroids in memory.
    return np.argpartition(distances, count - 1, axis=1)[:, :count].copy()


def cell_radii(members: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the maximum angle between each cell's centroid and any of its members."""
    centroids_bc = members.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("double")
    def angle_to_centroid(batch: pa.Array, cells: pa.Array) -> pa.Array:
        return pa.array(
            _angles(
                (
                    normalize_rows(to_matrix(batch))
                    * centroids_bc.value[cells.to_numpy()]
                ).sum(axis=1)
            )
        )

    angles = members.select("cell", angle_to_centroid("vector", "cell").alias("angle"))
    max_angle_by_cell = dict(angles.groupBy("cell").max("angle").collect())
    return np.array(
        [max_angle_by_cell.get(cell, 0.0) for cell in range(len(centroids))]
    )


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def search_index(
    queries: DataFrame,
    search_fn: Callable[[DataFrame, int], DataFrame],
    centroids: np.ndarray,
    radii: np.ndarray,
    k: int = TOP_K,
    probes: int | None = None,
) -> DataFrame:
    """Return the exact top ``k`` hits per query. ``search_fn`` must accept queries in the `search_cells` format.

    A first pass over the nearest cells sets each query's threshold to its ``k``-th best score. A second pass
    searches every cell that could contain a member with that score: few for clustered data, and up to all for
    unclustered data. The threshold is passed as `LEAST_SCORE`, so cells return only potential top hits.

    If ``probes`` is set, only that many nearest cells are searched; `recall_by_probes` measures the recall loss.
    """
    if probes is not None:
        return search_fn(with_nearest_cells(queries, centroids, probes), k)
    queries = truncate_lineage(queries.select("id", "vector"))
    hits = search_fn(with_nearest_cells(queries, centroids, _FIRST_CELLS), k)
    thresholds = hits.where(col("rank") == k).select(
        col("query_id").alias("id"), col("score").alias("to_beat")
    )
    bounded_queries = lookup(queries, thresholds, "id").fillna({"to_beat": -1.0})
    if (
        num_partitions := math.ceil(
            queries.count() * len(centroids) / _LISTED_CELLS_PER_TASK
        )
    ) > 1:
        bounded_queries = shuffled(bounded_queries, num_partitions, "id")
    return search_fn(
        _with_candidate_cells(truncate_lineage(bounded_queries), centroids, radii), k
    )


def _with_candidate_cells(
    queries: DataFrame, centroids: np.ndarray, radii: np.ndarray
) -> DataFrame:
    """Add the ``cells`` that could contain a vector scoring at least ``to_beat``, and that bound as `LEAST_SCORE`."""
    index_bc = queries.sparkSession.sparkContext.broadcast((centroids, radii))
    block_size = max(1, _SCORES_AT_ONCE // len(centroids))

    def find_candidate_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                block = batch.slice(start, block_size)
                max_angles = _angles(block["to_beat"].to_numpy() - _SLACK)
                in_range = (
                    _angle_lower_bounds(
                        normalize_rows(to_matrix(block["vector"])), *index_bc.value
                    )
                    <= max_angles[:, None]
                )
                offsets = np.append(0, in_range.sum(axis=1).cumsum()).astype(np.int32)
                cells = pa.ListArray.from_arrays(
                    offsets, np.nonzero(in_range)[1].astype(np.int32)
                )
                yield block.select(["id", "vector", "to_beat"]).append_column(
                    "cells", cells
                )

    schema = StructType([queries.schema[name] for name in ("id", "vector", "to_beat")])
    queries_with_cells = queries.mapInArrow(
        find_candidate_cells, schema.add("cells", ArrayType(IntegerType()))
    )
    min_score = (col("to_beat") - _SLACK).alias(LEAST_SCORE)
    return queries_with_cells.select("id", "vector", min_score, "cells")


def _angle_lower_bounds(
    units: np.ndarray, centroids: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the angle between each unit vector and any member of each cell.

    A member lies within the cell's radius, and beyond the bisecting hyperplane between the cell's centroid and
    the centroid nearest to the vector.
    """
    cosines = units @ centroids.T
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centroids[cosines.argmax(axis=1)] @ centroids.T, 0)
    )
    hyperplane_distances = (cosines.max(axis=1, keepdims=True) - cosines - _SLACK) / (
        centroid_distances + _SLACK
    )
    return np.maximum(_angles(cosines) - radii, hyperplane_distances)


def with_cell_similarity(members: DataFrame) -> DataFrame:
    """Add each vector's cosine ``similarity`` to the mean of the normalised vectors in its cell."""
    cell_means = (
        members.select("cell", posexplode(unit_vector("vector")).alias("axis", "entry"))
        .groupBy("cell", "axis")
        .agg(avg("entry").alias("entry"))
        .groupBy("cell")
        .agg(sort_array(collect_list(struct("axis", "entry")))["entry"].alias("mean"))
    )
    cosine = try_divide(dot("vector", "mean"), norm("vector") * norm("mean"))
    # Safe to broadcast: there are at most MAX_CELLS means.
    joined_df = members.join(broadcast(cell_means), "cell")
    return joined_df.withColumn("similarity", coalesce(cosine, lit(0.0))).drop("mean")


def approximate_neighbours(
    vectors: DataFrame, dimension: int, k: int = TOP_K, probes: int | None = None
) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours, excluding itself, in the `similarity_search` schema.

    The vectors are clustered into about ``sqrt(n)`` cells for `search_index`. Results are exact unless
    ``probes`` limits the number of cells searched per vector.

    Duplicate vectors are searched only once, and only their ``k + 1`` smallest ids are candidate
    neighbours, so a large group of duplicates costs no more than a small one.
    """
    vectors = truncate_lineage(_with_digest(vectors))
    duplicate_rank = row_number().over(Window.partitionBy("digest").orderBy("id"))
    candidates = truncate_lineage(
        vectors.withColumn("copy_no", duplicate_rank).where(col("copy_no") <= k + 1)
    )
    queries = candidates.where("copy_no = 1").select(
        col("digest").alias("id"), "vector"
    )

    size = queries.count()
    centroids = (
        order_by_similarity(fit_coarse_centroids(queries, size))
        if size
        else np.eye(1, dimension)
    )
    members = truncate_lineage(
        with_nearest_cells(candidates.select("id", "vector"), centroids)
    )
    hits = search_index(
        queries,
        partial(search_cells, members),
        centroids,
        cell_radii(members, centroids),
        k + 1,
        probes,
    )
    hits_by_digest = hits.groupBy(col("query_id").alias("digest")).agg(
        sort_array(collect_list(struct("rank", "hit_id", "score"))).alias("hits")
    )
    neighbours = F.slice(F.filter("hits", lambda hit: hit["hit_id"] != col("id")), 1, k)
    return (
        lookup(vectors.select("id", "digest"), hits_by_digest, "digest")
        .select("id", posexplode(neighbours).alias("place", "hit"))
        .select(
            col("id").alias("query_id"),
            (col("place") + 1).alias("rank"),
            "hit.hit_id",
            F.round("hit.score", 9).alias("score"),
        )
    )


def _with_digest(vectors: DataFrame) -> DataFrame:
    return vectors.select("id", "vector", md5(to_json("vector")).alias("digest"))


def search_distinct(
    queries: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``search_fn`` on the deduplicated query vectors and join the hits back to all ``queries``."""
    hashed_queries = _with_digest(queries)
    hits = search_fn(
        hashed_queries.select(col("digest").alias("id"), "vector").distinct()
    )
    query_digests = hashed_queries.select(col("id").alias("query_id"), "digest")
    return lookup(
        query_digests, hits.withColumnRenamed("query_id", "digest"), "digest", "inner"
    ).drop("digest")


def recall_by_probes(
    members: DataFrame, queries: DataFrame, centroids: np.ndarray, k: int = TOP_K
) -> DataFrame:
    """Return the number of exact ``hits`` found and the ``recall`` for each ``probes`` value that improves recall.

    A single exact search covers all values, because a hit is found as soon as its ``cell`` is probed.
    """
    centroids_bc = members.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("long")
    def count_required_probes(batch: pa.Array, cells: pa.Array) -> pa.Array:
        splits = math.ceil(len(batch) * len(centroids_bc.value) / _SCORES_AT_ONCE)
        counts = []
        for block, hit_cells in zip(
            np.array_split(to_matrix(batch), splits),
            np.array_split(cells.to_numpy(), splits),
        ):
            scores = block @ centroids_bc.value.T
            counts.append(
                (scores >= np.take_along_axis(scores, hit_cells[:, None], axis=1)).sum(
                    axis=1
                )
            )
        return pa.array(np.concatenate(counts))

    # The upper 32 bits of a hit's id encode its cell. The lower 32 bits are a salt that spreads large cells over tiles.
    salted_cell_id = shiftleft(col("cell").cast("long"), 32) + pmod(
        xxhash64("id"), lit(1 << 32)
    )
    salted_df = members.select(salted_cell_id.alias("id"), "vector")
    hits = search_distinct(
        queries,
        lambda query_df: similarity_search(salted_df, query_df, centroids.shape[1], k),
    )
    hits_with_queries = hits.join(
        queries.select(col("id").alias("query_id"), "vector"), "query_id"
    )
    probes = count_required_probes("vector", shiftright("hit_id", 32))
    gains = hits_with_queries.select(probes.alias("probes")).groupBy("probes").count()
    curve = (
        Timeline.of(truncate_lineage(gains), (), "probes")
        .scan(hits=running_sum("count"))
        .scan(all=overall_max("hits"))
    )
    return curve.rows.select(
        "probes", "hits", (col("hits") / col("all")).alias("recall")
    )
