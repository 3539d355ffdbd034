"""Build a k-nearest-neighbour graph, including for unclustered vectors.

Without clusters no cell can be pruned, so `tideweir.operators.neighbours` would shuffle each vector to every cell.
This module avoids that shuffle. Each task takes a block of vectors, streams the quantised codes of their nearest
cells directly from shared storage, and keeps the top candidates per vector. Only candidate pairs are joined and
scored exactly, so each vector is shuffled a fixed number of times regardless of the data distribution.

The number of cells to probe is estimated from a sample. Clustered data needs only a few. Uniformly distributed
data needs most of them, which makes the scan quadratic in the number of vectors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    explode,
    monotonically_increasing_id,
    row_number,
    try_divide,
)

from tideweir.folders import Location
from tideweir.functions.vectors import from_matrix, to_matrix, normalize_rows
from tideweir.operators.ordering import sample_by_hash
from tideweir.operators.quantisation import Quantiser
from tideweir.operators.search import TOP_K, similarity_search

COMPARISONS = 30
SAMPLE_VECTORS = 65_536
CELL_RECALL = 0.98
SCORE_TOLERANCE = 1e-5

_SAMPLES_PER_CELL = 16
_TRIAL_VECTORS = 256
_VECTORS_PER_TASK = 100_000
_VECTORS_PER_BLOCK = 4_096
_CODES_PER_BATCH = 1_024

log = logging.getLogger(__name__)


def neighbour_graph(
    vectors: DataFrame,
    folder: str,
    k: int = TOP_K,
    num_candidates: int = COMPARISONS,
    *,
    entries_per_byte: int = 2,
    sample_vectors: int = SAMPLE_VECTORS,
    cell_recall: float = CELL_RECALL,
) -> DataFrame:
    """Return each vector's top ``k`` of ``num_candidates`` candidate neighbours, in the `similarity_search` schema.

    ``vectors`` must have a unique ``id`` and a non-zero ``vector``; duplicate vectors count separately. Scores are
    exact cosine similarities. Every vector is encoded and written to ``folder``, a new shared directory that the
    result reads from. The quantiser is fitted on at most ``sample_vectors`` vectors, and enough cells are probed
    to cover the fraction ``cell_recall`` of their neighbours.
    """
    if not 1 <= k <= num_candidates:
        raise ValueError("k must be from 1 to the number of comparisons")
    vectors, num_vectors = vectors.select("id", "vector"), vectors.count()
    if num_vectors < 2:
        return similarity_search(vectors.limit(0), vectors.limit(0), 1, k)
    sample = _unit_vectors(
        sample_by_hash(vectors, "id", sample_vectors, num_vectors).toArrow()["vector"]
    )
    num_cells = max(min(math.isqrt(num_vectors), len(sample) // _SAMPLES_PER_CELL), 1)
    quantiser = Quantiser.fit(sample, num_cells, entries_per_byte)
    probes = _estimate_probes(quantiser, sample, k, cell_recall)
    log.info(
        "each of %d vectors is held against the codes of %d of %d cells",
        num_vectors,
        probes,
        num_cells,
    )

    index_df = _store(vectors, quantiser, folder, num_vectors)
    pairs = _find_candidates(
        index_df,
        quantiser,
        Location(vectors.sparkSession, folder).uri(),
        probes,
        num_candidates,
    )
    candidates = index_df.select(
        "row", col("id").alias("hit_id"), col("unit").alias("other")
    )

    @arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i",
                _unpack(left, np.float32),
                _unpack(right, np.float32),
                dtype=float,
            )
        )

    scored_df = pairs.join(candidates, "row").select(
        "query_id", "hit_id", cosine("unit", "other").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "hit_id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "hit_id", "score").where(
        col("rank") <= k
    )


def graph_recall(
    vectors: DataFrame, graph: DataFrame, dimension: int, k: int, sample_size: int
) -> DataFrame:
    """Measure the recall of ``graph`` against an exact search for ``sample_size`` sampled vectors.

    Returns one row with the number of exact ``neighbours`` and the number of correct ones in ``graph`` (``right``).
    A neighbour is correct if it scores at least as high as the last exact neighbour, within `SCORE_TOLERANCE`.
    """
    hits = similarity_search(
        vectors, sample_by_hash(vectors, "id", sample_size), dimension, k + 1
    )
    # Skip the top hit, which is the query vector itself or is tied with it.
    exact = (
        hits.where("rank > 1")
        .groupBy("query_id")
        .agg(count("*").alias("wanted"), F.min("score").alias("least"))
    )
    is_match = col("score") >= col("least") - SCORE_TOLERANCE
    stats = (
        exact.join(graph, "query_id", "left")
        .groupBy("query_id", "wanted")
        .agg(count_if(is_match).alias("right"))
    )
    sums = stats.agg(
        count("*").alias("vectors"),
        F.sum("wanted").alias("neighbours"),
        F.sum("right").alias("right"),
    )
    return sums.withColumn("recall", try_divide("right", "neighbours"))


def _estimate_probes(
    quantiser: Quantiser, sample: np.ndarray, k: int, target_recall: float
) -> int:
    """Estimate how many cells must be probed to reach ``target_recall``.

    The estimate is conservative because neighbours are farther apart in a sample than in the full dataset.
    """
    cell_ranks, k = [], min(k, len(sample) - 1)
    for query in sample[-_TRIAL_VECTORS:]:
        neighbours = sample[np.argpartition(-(sample @ query), [0, k])[1 : k + 1]]
        closeness = quantiser.closeness(query)
        cell_ranks += list(
            (
                closeness
                >= closeness[quantiser.closeness(neighbours).argmax(axis=1), None]
            ).sum(axis=1)
        )
    return int(np.quantile(cell_ranks, target_recall, method="higher"))


def _store(
    vectors: DataFrame, quantiser: Quantiser, folder: str, num_vectors: int
) -> DataFrame:
    """Write each ``id`` with its ``unit`` vector, ``cell``, ``code`` and a ``row`` ID to Parquet, sorted by cell."""
    spark = vectors.sparkSession
    quantiser_bc = spark.sparkContext.broadcast(tuple(quantiser))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normalised = _unit_vectors(batch["vector"])
            cells, codes = Quantiser(*quantiser_bc.value).encode(normalised)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "unit": _pack(normalised),
                    "cell": cells,
                    "code": _pack(codes),
                }
            )

    schema = f"id {vectors.schema['id'].dataType.simpleString()}, unit binary, cell long, code binary"
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_vectors // _VECTORS_PER_TASK
    )
    vectors.mapInArrow(encode_batches, schema).write.parquet(f"{folder}/unsorted")
    encoded_df = spark.read.schema(schema).parquet(f"{folder}/unsorted")
    sorted_df = encoded_df.repartitionByRange(
        num_partitions, "cell", "id"
    ).sortWithinPartitions("cell", "id")
    sorted_df.withColumn("row", monotonically_increasing_id()).write.parquet(
        f"{folder}/sorted"
    )
    return spark.read.schema(f"{schema}, row long").parquet(f"{folder}/sorted")


def _find_candidates(
    index_df: DataFrame, quantiser: Quantiser, uri: str, probes: int, length: int
) -> DataFrame:
    """Pair each ``query_id`` and its ``unit`` vector with the ``row`` of each top candidate by quantised similarity."""
    quantiser_bc = index_df.sparkSession.sparkContext.broadcast(tuple(quantiser))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = ds.dataset(f"{uri}/sorted")
        quantiser = Quantiser(*quantiser_bc.value)
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BLOCK):
                block = batch.slice(start, _VECTORS_PER_BLOCK)
                queries = _unpack(block["unit"], np.float32)
                query_rows = block["row"].to_numpy()
                top_rows = _scan(codes, quantiser, queries, query_rows, probes, length)
                if (
                    probes < len(quantiser.centres)
                    and (rescan := top_rows[:, -1] < 0).any()
                ):
                    num_cells = len(quantiser.centres)
                    top_rows[rescan] = _scan(
                        codes,
                        quantiser,
                        queries[rescan],
                        query_rows[rescan],
                        num_cells,
                        length,
                    )
                yield pa.record_batch(
                    {
                        "query_id": block["id"],
                        "unit": block["unit"],
                        "rows": from_matrix(top_rows),
                    }
                )

    schema = f"query_id {index_df.schema['id'].dataType.simpleString()}, unit binary, rows array<long>"
    candidates = index_df.select("id", "unit", "row").mapInArrow(search_batches, schema)
    return candidates.select("query_id", "unit", explode("rows").alias("row"))


def _scan(
    codes: ds.Dataset,
    quantiser: Quantiser,
    queries: np.ndarray,
    query_rows: np.ndarray,
    probes: int,
    length: int,
) -> np.ndarray:
    """Return the top ``length`` row IDs in each query's ``probes`` nearest cells, excluding self-matches.

    Results are padded with -1 when those cells contain too few rows.
    """
    closeness = quantiser.closeness(queries)
    is_probed = (closeness >= np.partition(closeness, -probes, axis=1)[:, [-probes]]).T
    cell_filter = pc.field("cell").isin(np.flatnonzero(is_probed.any(axis=1)))
    top_k = _TopKBuffer(len(queries), length)
    scan_options = {
        "batch_size": _CODES_PER_BATCH,
        "fragment_readahead": 1,
        "use_threads": False,
    }
    for batch in codes.to_batches(
        columns=["cell", "row", "code"], filter=cell_filter, **scan_options
    ):
        if not len(batch):
            continue
        cells = batch["cell"].to_numpy()
        rows = batch["row"].to_numpy()
        decoded = quantiser.decode(cells, _unpack(batch["code"], np.uint8))
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(cells)) + 1, len(cells)]
        ):
            query_indices = np.flatnonzero(is_probed[cells[start]])
            scores = queries[query_indices] @ decoded[start:end].T
            query, member = np.divmod(
                np.flatnonzero(scores > top_k.scores[query_indices, -1:]), end - start
            )
            not_self = query_rows[query_indices[query]] != rows[start + member]
            top_k.offer(
                query_indices[query][not_self],
                scores[query, member][not_self],
                rows[start + member][not_self],
            )
    return top_k.settle()


class _TopKBuffer:
    """Track the rows with the highest cosine similarity per query. Candidates are buffered and merged in batches."""

    def __init__(self, num_queries: int, length: int):
        self.scores = np.full((num_queries, length), -2, np.float32)
        self._rows = np.full((num_queries, length), -1)
        self._offers, self._waiting = [], 0

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, rows: np.ndarray
    ) -> None:
        self._offers.append((query_indices, scores, rows))
        self._waiting += len(rows) + 1
        if self._waiting > self._rows.size:
            self.settle()

    def settle(self) -> np.ndarray:
        num_queries, length = self._rows.shape
        current_top = (
            np.repeat(np.arange(num_queries), length),
            self.scores.ravel(),
            self._rows.ravel(),
        )
        query_indices, scores, rows = map(
            np.concatenate, zip(current_top, *self._offers, strict=True)
        )
        # The score range is less than 4, so a single sort key orders by query and then by descending score.
        order = np.argsort(4.0 * query_indices - scores)
        top_indices = order[
            np.searchsorted(query_indices[order], np.arange(num_queries))[:, None]
            + np.arange(length)
        ]
        self.scores, self._rows, self._offers, self._waiting = (
            scores[top_indices],
            rows[top_indices],
            [],
            0,
        )
        return self._rows


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(to_matrix(vectors)).astype(np.float32)


def _pack(matrix: np.ndarray) -> pa.Array:
    """Pack each row into a single binary value, which is much cheaper for Spark to transfer than an array."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), buffers
    ).cast(pa.binary())


def _unpack(values: pa.Array, dtype: type) -> np.ndarray:
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values), pa.scalar(b"", values.type)
    )[0]
    return np.frombuffer(concatenated.as_buffer(), dtype).reshape(len(values), -1)
