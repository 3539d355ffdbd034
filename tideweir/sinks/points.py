"""A table of time-series points, partitioned by UTC date and measurement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_entries,
    nullif,
    timestamp_micros,
    unix_micros,
)

from tideweir.functions.columns import record
from tideweir.functions.times import MILLISECOND, utc_date, window_start
from tideweir.operators.ordering import IS_NEW, union_with_carried
from tideweir.operators.points import merge_readings, build_sparse_map, to_points
from tideweir.operators.shaping import with_defaults
from tideweir.session import cached
from tideweir.sinks.tables import PartitionOverwriteTable

_SCHEMA = """
    time timestamp, tags map<string, string>, seq bigint, fields map<string, double>,
    field_seqs map<string, bigint>, measurement string, date date
"""
_PARTITION_COLUMNS = ("date", "measurement")


class PointTable(PartitionOverwriteTable):
    """A table that merges readings with the same measurement, time and tags into one point, within and across writes.

    Each field takes the non-null value with the highest ``seq``, with ties going to the latest write.
    ``field_seqs`` stores that ``seq`` only for the few fields where it differs from the point's ``seq``.

    Points are merged on write, so reads never shuffle. New points are appended to their date partitions;
    a partition is rewritten only if it already contains a point with the same key as an incoming one.
    """

    divided_by = "date"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, _SCHEMA, key=None, partition_by="measurement", compression=None
        )

    def write_points(
        self,
        readings: DataFrame,
        measurement: str | Column,
        tags: Sequence[str],
        fields: Sequence[str],
        token: str | None = None,
    ) -> None:
        """Upsert readings with at least one non-null value in ``fields``, truncating ``time`` to milliseconds."""
        if self.has(token):
            return
        tags, fields = (
            [name for name in names if name in readings.columns]
            for names in (tags, fields)
        )
        normalized = with_defaults(
            readings.dropna(how="all", subset=fields), {"seq": 0}
        ).withColumns(
            {"measurement": lit(measurement), "time": window_start("time", MILLISECOND)}
        )
        merged = merge_readings(
            normalized,
            ["measurement", "time", *tags],
            dict.fromkeys(fields, col("seq")),
        )
        field_seqs = {
            field: nullif(col(f"{field}_rank"), col("seq")) for field in fields
        }
        # Build the maps last, since flat columns are much cheaper to shuffle.
        rebalanced = merged.withColumn("date", utc_date("time")).hint(
            "rebalance", *_PARTITION_COLUMNS
        )
        points = to_points(
            rebalanced.withColumn("field_seqs", build_sparse_map(field_seqs, "bigint")),
            tags,
            fields,
        )
        points = self._conform(points)
        metadata = {"fields": sorted({*fields, *self.notes().get("fields", ())})}
        if not (folders := self.folders()):
            self._write(points, (), token, metadata)
            return
        with cached(points):
            affected_folders = self._touched(folders, points)
            folders_to_rewrite = self._touched(
                affected_folders,
                _find_matching_points(self._scan(affected_folders), points),
            )
            rows = (
                self._conform(
                    _merge_points(
                        self._scan(folders_to_rewrite), points, metadata["fields"]
                    )
                )
                if folders_to_rewrite
                else points
            )
            self._write(rows, folders_to_rewrite, token, metadata)

    def read_points(self) -> DataFrame:
        """Return all points. Filters on ``measurement`` and ``date`` benefit from partition pruning."""
        return self.read().select(
            "seq", "measurement", "date", "time", "tags", "fields"
        )


def _find_matching_points(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the existing point keys that also appear in ``incoming``, reading only files that overlap it in time."""
    min_time, max_time = incoming.agg(
        unix_micros(F.min("time")), unix_micros(F.max("time"))
    ).first()
    overlapping = existing.where(
        col("time").between(
            timestamp_micros(lit(min_time)), timestamp_micros(lit(max_time))
        )
    )
    existing_keys, incoming_keys = (
        df.select(*_PARTITION_COLUMNS, "time", map_entries("tags").alias("tags"))
        for df in (overlapping, incoming)
    )
    return existing_keys.join(incoming_keys, incoming_keys.columns, "left_semi")


def _merge_points(
    existing: DataFrame, incoming: DataFrame, fields: Sequence[str]
) -> DataFrame:
    ranks = {
        name: record(seq=coalesce(col("field_seqs")[name], "seq"), is_new=col(IS_NEW))
        for name in fields
    }
    flattened = union_with_carried(existing, incoming).withColumns(
        {name: col("fields")[name] for name in fields}
    )
    field_seqs = {
        name: nullif(col(f"{name}_rank")["seq"], col("seq")) for name in fields
    }
    field_values = {name: col(name) for name in fields}
    map_columns = {
        "fields": build_sparse_map(field_values, "double"),
        "field_seqs": build_sparse_map(field_seqs, "bigint"),
    }
    return (
        merge_readings(flattened, [*_PARTITION_COLUMNS, "time", "tags"], ranks)
        .withColumns(map_columns)
        .hint("rebalance", *_PARTITION_COLUMNS)
    )
