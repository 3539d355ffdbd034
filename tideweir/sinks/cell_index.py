"""A persisted inverted file (IVF) vector index that supports upserts without a rebuild."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tideweir.functions.columns import Names
from tideweir.functions.vectors import from_matrix, to_matrix
from tideweir.operators.keyed import latest_by_key, lookup
from tideweir.operators.neighbours import (
    recall_by_probes,
    fit_coarse_centroids,
    search_distinct,
    with_nearest_cells,
)
from tideweir.operators.ordering import sample_by_hash
from tideweir.operators.search import TOP_K, search_cells
from tideweir.session import cached, truncate_lineage
from tideweir.sinks.tables import KeyedTable

TARGET_RECALL = 0.98
CALIBRATION_QUERIES = 1_000

log = logging.getLogger(__name__)


class CellIndex:
    """An index of one ``vector`` per ``id``, plus payload ``columns``, partitioned into cells of similar vectors.

    Rows are deduplicated by ID, keeping the highest ``newest_by`` values regardless of arrival order.
    Centroids are fitted on the first batch, so it should be representative. If later vectors drift,
    searches get slower but maintain their recall.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, newest_by: Names):
        schema = f"{columns}, vector array<float>, cell int"
        self.members = KeyedTable(
            spark, f"{path}/members", ["cell", "id"], schema, divided_by="cell"
        )
        self._centres = KeyedTable(spark, f"{path}/centres", "cell")
        self._newest_by = newest_by

    def upsert(self, documents: DataFrame, token: str | None = None) -> None:
        """Atomically upsert ``documents``, rewriting only the affected cells. Vectors must be finite and non-zero."""
        if self.members.has(token):
            return
        with cached(latest_by_key(documents, "id", self._newest_by)) as incoming:
            if not (row_count := incoming.count()):
                return
            if not self._centres.is_written():
                centroids = fit_coarse_centroids(incoming, row_count)
                centroid_table = pa.table(
                    {
                        "cell": np.arange(len(centroids)),
                        "centre": from_matrix(centroids),
                    }
                )
                self._centres.replace(
                    incoming.sparkSession.createDataFrame(centroid_table).coalesce(1)
                )
            with cached(
                self.members.read().join(incoming, "id", "left_semi")
            ) as existing:
                combined = with_nearest_cells(
                    incoming, self._read_centres()
                ).unionByName(existing)
                self.members.upsert(
                    latest_by_key(combined, "id", self._newest_by),
                    token,
                    remove=existing,
                )

    def search(
        self,
        queries: DataFrame,
        k: int = TOP_K,
        target_recall: float = TARGET_RECALL,
        probes: int | None = None,
    ) -> DataFrame:
        """Return the top ``k`` hits, with payloads, per query (``id``, ``vector``) from its ``probes`` nearest cells.

        ``probes`` defaults to the minimum that reaches ``target_recall`` on a sample of `CALIBRATION_QUERIES` queries.
        """
        members = self.members.read()

        def search_nearest_cells(distinct_queries: DataFrame) -> DataFrame:
            if not self.members.is_written():
                return search_cells(
                    members, distinct_queries.withColumn("cell", lit(0)), k
                )
            centroids = self._read_centres()
            num_probes = probes or _find_min_probes(
                members, queries, centroids, k, target_recall
            )
            query_cells = truncate_lineage(
                with_nearest_cells(distinct_queries, centroids, num_probes)
            )
            cell_ids = (
                query_cells.select("cell").distinct().toArrow()["cell"].to_pylist()
            )
            return search_cells(
                members.where(col("cell").isin(cell_ids)), query_cells, k
            )

        payloads = members.drop("vector", "cell").withColumnRenamed("id", "hit_id")
        hits = lookup(
            search_distinct(queries, search_nearest_cells), payloads, "hit_id", "inner"
        )
        return hits.select(
            "query_id", "rank", *payloads.columns, F.round("score", 9).alias("score")
        )

    def _read_centres(self) -> np.ndarray:
        return to_matrix(self._centres.read().toArrow().sort_by("cell")["centre"])


def _find_min_probes(
    members: DataFrame,
    queries: DataFrame,
    centroids: np.ndarray,
    k: int,
    target_recall: float,
) -> int:
    sample = truncate_lineage(sample_by_hash(queries, "id", CALIBRATION_QUERIES))
    calibration = (
        recall_by_probes(members, sample, centroids, k)
        .where(col("recall") >= target_recall)
        .orderBy("probes")
        .first()
    )
    if calibration is None:
        return len(centroids)
    log.info(
        "searches read %d of %d cells, for a recall of %.3f",
        calibration.probes,
        len(centroids),
        calibration.recall,
    )
    return calibration.probes
