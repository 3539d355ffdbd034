"""Audit term-frequency divergence between the sources of each language, and report overrepresented terms.

Frequencies are smoothed and stored as integer parts per billion, so sums are exact and order-independent.
Only `term_counts` scans the text. Later stages have at most one row per source and term, which limits
skew: a source with a third of the documents has barely more rows than the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tideweir.llm.batches import sanitize_text
from tideweir.llm.count_levels import Measure, level_bitsets, sum_over_terms
from tideweir.llm.staging import staging
from tideweir.llm.term_counts import count_terms
from tideweir.session import truncate_lineage

SCALE = 10**9

_GROUP_COLUMNS = ["lang", "source"]


def absolute_difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.abs(p - q)


@dataclass(frozen=True)
class SourceAudit:
    """Compare sources over each language's vocabulary: the V terms in at least ``min_documents`` of its documents.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Given N total occurrences
    of vocabulary terms, a term with count c has the frequency 1 + floor(`SCALE` * (c + s) / (N + s * V)),
    where s is ``smoothing``. ``block_terms`` and ``panel_sources`` control task size and do not affect results.
    """

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50
    measure: Measure = absolute_difference
    block_terms: int = 512
    panel_sources: int = 64

    def __post_init__(self) -> None:
        if min(self.smoothing, self.block_terms, self.panel_sources) < 1:
            raise ValueError(
                "smoothing, block_terms and panel_sources must be 1 or more"
            )

    def report(
        self,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        source: str = "source",
    ) -> DataFrame:
        """Return two rankings of ``item`` and ``value`` for each ``lang`` and ``source``, identified by ``part``.

        Part 'pair' lists every other source in the language, with ``measure`` of the two frequencies summed
        over the vocabulary. Part 'term' lists up to ``top_terms`` terms that occur in the source with a higher
        frequency than in its language overall, with the difference. ``rank`` starts at 1 and orders by
        descending value, breaking ties by the item's byte order.

        Null texts, languages and sources are treated as empty strings. Texts are not truncated and rows are
        not deduplicated. Sources with no terms are still included; if a language's vocabulary is empty, all its
        pairs have the value 0. Other columns are ignored regardless of name, and empty input gives an empty report.
        """
        docs = docs.select(
            sanitize_text(lang), sanitize_text(source), sanitize_text(text)
        ).toDF(*_GROUP_COLUMNS, "text")
        with staging(docs.sparkSession, "source-audit") as stage:
            counts = stage(count_terms(docs, self.min_documents))
            stats = stage(
                self._describe(docs.select(*_GROUP_COLUMNS).distinct(), counts)
            )
            bucketed = counts.join(stats, _GROUP_COLUMNS).withColumn(
                "block", pmod(xxhash64("term"), "blocks")
            )
            pairs = self._pairs(stage(level_bitsets(bucketed)), stats)
            terms = _ranked(self._excesses(bucketed), "term").where(
                col("rank") <= self.top_terms
            )
            return truncate_lineage(_ranked(pairs, "pair").unionByName(terms))

    def frequency(self, count: str = "count", total: str = "total") -> Column:
        """Compute the smoothed term frequency from the ``count`` (c), ``total`` (N) and ``terms`` (V) columns."""
        scaled = (col(count) + self.smoothing).cast("decimal(20, 0)") * SCALE
        return 1 + call_function(
            "div", scaled, greatest(col(total) + self.smoothing * col("terms"), lit(1))
        )

    def _describe(self, groups: DataFrame, counts: DataFrame) -> DataFrame:
        """Add each group's ``total`` term count and the size statistics of its language."""
        totals = counts.groupBy(*_GROUP_COLUMNS).agg(F.sum("count").alias("total"))
        sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
        sizes = counts.groupBy("lang").agg(
            count_distinct("term").alias("terms"), F.sum("count").alias("lang_total")
        )
        stats = (
            groups.join(totals, _GROUP_COLUMNS, "left")
            .join(sources.join(sizes, "lang", "left"), "lang")
            .fillna(0)
        )
        num_blocks = greatest(ceil(col("terms") / self.block_terms), lit(1))
        return stats.withColumns(
            {"blocks": num_blocks, "panels": ceil(col("sources") / self.panel_sources)}
        )

    def _pairs(self, levels: DataFrame, stats: DataFrame) -> DataFrame:
        block_sizes = levels.groupBy("lang", "block").agg(
            F.max("ids_needed").alias("ids_needed")
        )
        zero = lit(0).cast("long")
        zeros = stats.withColumn(
            "block", explode(sequence(zero, col("blocks") - 1))
        ).withColumn("count", zero)
        zeros = zeros.join(block_sizes, ["lang", "block"], "left").fillna(
            {"ids_needed": 0}
        )
        all_levels = levels.join(stats, _GROUP_COLUMNS).unionByName(
            zeros, allowMissingColumns=True
        )
        all_levels = all_levels.select(
            *levels.columns, "panels", self.frequency().alias("frequency")
        )
        return sum_over_terms(all_levels, self.measure).withColumnRenamed(
            "other", "item"
        )

    def _excesses(self, counts: DataFrame) -> DataFrame:
        excess = self.frequency() - self.frequency("lang_count", "lang_total")
        return counts.select(
            *_GROUP_COLUMNS, col("term").alias("item"), excess.alias("value")
        ).where("value > 0")


def _ranked(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return df.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
