"""Find the connected components of an edge list.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce and
beyond" (2014): edges are rewired towards smaller ids until each component is a star centred on its
minimum id. The number of iterations is logarithmic in the longest path length. Minima are aggregated
before the shuffle and joins can be split, so no task has to hold a whole component, however large.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tideweir.llm.staging import Stage, join_summary


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Return each ``id`` and its ``component`` (the smallest connected id), omitting the component roots.

    ``edges`` must have the columns ``low`` and ``high``, with ``low`` < ``high``. Duplicate edges are allowed.
    """
    edges = stage(edges.select("low", "high").distinct().withColumn("moved", lit(True)))
    while not edges.where("moved").isEmpty():
        rewired_edges = _small_star(_shortcut_edges(edges.drop("moved")))
        edges = stage(
            rewired_edges.groupBy("low", "high").agg(F.max("moved").alias("moved"))
        )
    return edges.select(col("high").alias("id"), col("low").alias("component"))


def _smallest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that vertex's smallest neighbour, if it has a smaller one."""
    joined = join_summary(edges, _smallest_neighbours(edges, "low"), "low", "left")
    is_moved = col("smallest").isNotNull()
    return joined.select(
        coalesce("smallest", "low").alias("low"), "high", is_moved.alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each vertex's edge to its smallest neighbour, and connect its other smaller neighbours to that one."""
    joined = join_summary(edges, _smallest_neighbours(edges, "high"), "high")
    is_moved = col("low") != col("smallest")
    high = when(is_moved, col("low")).otherwise(col("high"))
    return joined.select(
        col("smallest").alias("low"),
        high.alias("high"),
        (col("moved") | is_moved).alias("moved"),
    )


def spanning_edges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to a forest with the same connectivity and at most one edge per vertex."""
    ids = np.union1d(low, high)
    src = np.searchsorted(ids, low)
    dst = np.searchsorted(ids, high)
    root = np.arange(len(ids))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_non_root = root != np.arange(len(ids))
    return ids[root[is_non_root]], ids[is_non_root]
