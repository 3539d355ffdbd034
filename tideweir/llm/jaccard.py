"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Pairwise overlaps are the product of the document by n-gram matrix and its transpose. Almost all
entries of that product are zero or below the threshold, so it is computed in tiles:

1. `incidence_matrix` deduplicates identical texts and drops columns that occur in only one row.
2. Rows are grouped by min-hash, which puts most matches on the diagonal. Rare and frequent columns
   are grouped separately, so a common passage does not put all its documents in one group.
3. A row is compared with a group only if they share one of its rarest columns and their sizes allow
   a match. These are the prefix and positional filters of Xiao, Wang, Lin and Yu, "Efficient similarity
   joins for near duplicate detection" (2008), and they produce no false negatives.
4. The candidate rows of each pair of groups are partitioned into tiles of bounded size. Each tile
   computes full overlap counts and discards pairs below the minimum overlap for their sizes.

The only approximation is that n-grams are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tideweir.functions.columns import record
from tideweir.llm.batches import sanitize_text
from tideweir.llm.components import connected_components, spanning_edges
from tideweir.llm.incidence import incidence_matrix, text_digest
from tideweir.llm.overlaps import overlap_counts
from tideweir.llm.staging import Stage, join_summary, staging
from tideweir.session import truncate_lineage

MAX_BROADCAST_IDS = 1_000_000
_COLUMNS_PER_ROW = 512


class Links(NamedTuple):
    members: DataFrame
    """``id`` and ``original``, the smallest id with the same text, for every document."""
    pairs: DataFrame
    """``low``, ``high``, ``overlap`` and ``union`` for every link between two originals."""


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    A text with fewer than ``n`` words is a single shingle. A null text or one without words has no shingles
    and matches nothing, not even its duplicates. Rows with the same id are treated as one document, using the
    text with the smallest SHA-256, and rows with a null id are excluded. Empty input produces an empty result.
    Other columns are ignored, regardless of their names.

    ``block_bytes`` is the amount of text shingled at a time. ``tile_rows`` is the approximate number of rows
    per side of a tile, or fewer if rows are long. Both limit task memory and do not affect the result.
    """

    n: int = 5
    threshold: float = 0.8
    id_column: str = "doc_id"
    text: str = "text"
    block_bytes: int = 8 << 20
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if self.n < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "n must be positive, and the threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        A large cluster of near duplicates takes linear time: once it is known to be connected, its rows
        are compared only with rows outside it.
        """
        with staging(docs.sparkSession, "jaccard") as stage:
            members, matrix = self._matrix(docs, stage)
            initial_components = connected_components(
                self._spanning(matrix, self._crowd_tiles(matrix)), stage
            )
            new_edges = self._spanning(
                matrix,
                self._tiles(
                    self._with_large_components(matrix, initial_components), stage
                ),
            )
            known_edges = initial_components.select(
                col("component").alias("low"), col("id").alias("high")
            )
            originals = matrix.select("id", "size").join(
                connected_components(new_edges.union(known_edges), stage), "id", "left"
            )
            joined = join_summary(
                members, originals.withColumnRenamed("id", "original"), "original"
            )
            component = when(col("size") == 0, col("id")).otherwise(
                coalesce("component", "original")
            )
            result = joined.select("id", "size", component).toDF(
                self.id_column, "n_shingles", "component_id"
            )
            return truncate_lineage(result)

    def links(self, docs: DataFrame) -> Links:
        """Return all matching pairs of distinct texts. Output is quadratic in the size of a near-duplicate cluster."""
        with staging(docs.sparkSession, "jaccard") as stage:
            members, matrix = self._matrix(docs, stage)
            unassigned = matrix.withColumn("component", lit(None).cast("long"))
            schema = "low long, high long, overlap long, `union` long"
            pairs = self._multiply(
                matrix, self._tiles(unassigned, stage), lambda matches: matches, schema
            )
            return Links(truncate_lineage(members), truncate_lineage(pairs.distinct()))

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the row with the smallest id per component and all rows with a null id.

        Among rows with the same id, the one whose text was compared is kept, with ties broken by the row's
        string representation. Up to `MAX_BROADCAST_IDS` ids are broadcast; larger sets use a shuffle join.
        """
        key = col(self.id_column)
        dropped_ids = (
            self.components(docs).where(key != col("component_id")).select(key)
        )
        retained_docs = _split_by_ids(docs, self.id_column, dropped_ids)[1]
        duplicate_ids = (
            docs.groupBy(key.alias("id"))
            .count()
            .where("id IS NOT NULL AND count > 1")
            .select("id")
        )
        if duplicate_ids.isEmpty():
            return retained_docs
        duplicates, unique_docs = _split_by_ids(
            retained_docs, self.id_column, truncate_lineage(duplicate_ids)
        )
        duplicates = duplicates.select(
            key, text_digest(sanitize_text(self.text)), struct("*")
        ).toDF("id", "digest", "row")
        first_row = min_by("row", struct("digest", col("row").cast("string")))
        return unique_docs.union(
            duplicates.groupBy("id").agg(first_row.alias("row")).select("row.*")
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _matrix(self, docs: DataFrame, stage: Stage) -> tuple[DataFrame, DataFrame]:
        """Run `incidence_matrix` and add ``load``, each row's weight towards a tile's row limit."""
        texts = docs.select(
            col(self.id_column).cast("long").alias("id"),
            sanitize_text(self.text).alias("text"),
        )
        valid_texts = texts.dropna(subset="id")
        members, matrix = incidence_matrix(
            valid_texts, self.n, self._ratio, self.block_bytes, self.tile_rows, stage
        )
        n_shared = size("columns").cast("long")
        return members, stage(
            matrix.withColumns(
                {"shared": n_shared, "load": ceil(n_shared / _COLUMNS_PER_ROW)}
            )
        )

    def _crowd_tiles(self, matrix: DataFrame) -> DataFrame:
        """Build diagonal tiles for hot anchors, those with more rows than fit in one tile.

        Each row is hashed to one tile for each of its two anchors. The tiles therefore overlap and can
        connect a large near-duplicate cluster while comparing each row with only two tiles' worth of rows.
        """
        rows = matrix.select(
            "id", "load", posexplode("anchors").alias("deal", "anchor")
        )
        hot_anchors = (
            rows.groupBy("deal", "anchor")
            .agg(self._parts(col("load")).alias("parts"))
            .where("parts > 1")
        )
        tile = struct(
            "deal", "anchor", pmod(xxhash64("id", "deal"), "parts").alias("part")
        )
        assignments = join_summary(rows, hot_anchors, ["deal", "anchor"])
        return assignments.select(
            "id",
            tile.alias("tile"),
            lit(True).alias("is_left"),
            lit(True).alias("is_right"),
        )

    def _with_large_components(
        self, matrix: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Add ``component``, set only for rows whose component fills a significant fraction of a tile."""
        large = (
            components.groupBy("component")
            .count()
            .where(col("count") * 16 >= self.tile_rows)
        )
        roots = large.select("component", col("component").alias("id"))
        return matrix.join(
            join_summary(components, large, "component", "left_semi").unionByName(
                roots
            ),
            "id",
            "left",
        )

    def _meetings(self, matrix: DataFrame) -> DataFrame:
        """Find each row's candidate groups, which may contain a match not already implied by its ``component``.

        Given the rarest column that two rows share, their overlap cannot exceed the number of columns either has
        from that position on. This gives the maximum size of a matching row, stored as ``reach``.
        """
        ratio = self._ratio
        max_size_expr = f"(shared - place) * {ratio.numerator + ratio.denominator} div {ratio.numerator} - size"
        is_unassigned = col("component").isNull()
        group = when(is_unassigned, col("entry.homes")).otherwise(xxhash64("component"))
        prefix_entries = (
            matrix.select(
                "*", posexplode(arrays_zip("prefix", "homes")).alias("place", "entry")
            )
            .select(
                "id",
                "size",
                "load",
                group,
                is_unassigned,
                "entry.prefix",
                expr(max_size_expr),
            )
            .toDF("id", "size", "load", "group", "is_loose", "column", "reach")
        )
        group_stats = prefix_entries.groupBy("column", col("group").alias("other")).agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("widest_reach"),
            count("*").alias("rows"),
        )
        within_size_bounds = (col("least_size") <= col("reach")) & (
            col("size") <= col("widest_reach")
        )
        needs_comparison = (col("group") != col("other")) | (
            col("is_loose") & (col("rows") > 1)
        )
        candidates = join_summary(prefix_entries, group_stats, "column").where(
            within_size_bounds & needs_comparison
        )
        return candidates.select("id", "load", "group", "other").distinct()

    def _tiles(self, matrix: DataFrame, stage: Stage) -> DataFrame:
        """Partition each group pair's candidates and replicate each part to one tile per part of the other group."""
        group = col("group")
        other = col("other")
        load = col("load")
        pair_keys = {"first": least(group, other), "second": greatest(group, other)}
        candidates = stage(self._meetings(matrix)).withColumns(pair_keys)
        part_counts = candidates.groupBy(*pair_keys).agg(
            self._parts(when(group <= other, load)).alias("first_parts"),
            self._parts(when(group >= other, load)).alias("second_parts"),
        )

        def get_part_count(side: Column) -> Column:
            return when(side == col("first"), col("first_parts")).otherwise(
                col("second_parts")
            )

        assignments = join_summary(candidates, part_counts.dropna(), list(pair_keys))
        assignments = assignments.withColumn(
            "other_part", explode(sequence(lit(0), get_part_count(other) - 1))
        )
        source = record(group=group, part=pmod(xxhash64("id"), get_part_count(group)))
        target = record(group=other, part=col("other_part"))
        tile = record(left=least(source, target), right=greatest(source, target))
        return assignments.select("id", tile, source <= target, source >= target).toDF(
            "id", "tile", "is_left", "is_right"
        )

    def _parts(self, load: Column) -> Column:
        return ceil(F.sum(load) / self.tile_rows)

    def _spanning(self, matrix: DataFrame, tiles: DataFrame) -> DataFrame:
        """Reduce each tile's matches to the edges of a spanning forest with the same connectivity."""

        def reduce_edges(edges: pa.Table) -> pa.Table:
            return pa.table(
                list(spanning_edges(edges["low"].to_numpy(), edges["high"].to_numpy())),
                ["low", "high"],
            )

        return self._multiply(matrix, tiles, reduce_edges, "low long, high long")

    def _multiply(
        self,
        matrix: DataFrame,
        tiles: DataFrame,
        postprocess: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        ratio = self._ratio
        rows = tiles.join(
            matrix.where("shared > 0").select("id", "size", "columns"), "id"
        )
        return rows.groupBy("tile").applyInArrow(
            lambda tile: postprocess(_tile_links(tile, ratio)), schema
        )


def _tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the matches between a tile's left and right rows. In a diagonal tile, every row is on both sides."""
    left = tile.filter(tile["is_left"])
    right = tile.filter(tile["is_right"])
    left_ids = left["id"].to_numpy()
    right_ids = right["id"].to_numpy()
    overlap = overlap_counts(left["columns"], right["columns"])
    union = left["size"].to_numpy()[:, None] + right["size"].to_numpy() - overlap
    is_match = overlap * threshold.denominator >= union * threshold.numerator
    if len(left) + len(right) > len(tile):
        is_match &= left_ids[:, None] < right_ids
    match_idx = np.nonzero(is_match)
    matched_left = left_ids[match_idx[0]]
    matched_right = right_ids[match_idx[1]]
    low = np.minimum(matched_left, matched_right)
    high = np.maximum(matched_left, matched_right)
    return pa.table(
        {
            "low": low,
            "high": high,
            "overlap": overlap[match_idx],
            "union": union[match_idx],
        }
    )


def _split_by_ids(
    docs: DataFrame, key: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into matched and unmatched rows by joining ``key`` to the single column of ``ids``."""
    lookup = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    join_condition = docs[key] == lookup[0]
    return docs.join(lookup, join_condition, "left_semi"), docs.join(
        lookup, join_condition, "left_anti"
    )
