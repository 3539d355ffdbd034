"""Register results in the Spark catalog so that SQL can query them by name."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col

from tideweir.folders import Location
from tideweir.functions.columns import Names, Schema
from tideweir.sinks.tables import (
    KeyedTable,
    CommitMetadata,
    read_table,
    read_key_columns,
)

BUCKETS = 16

_BUCKETS_FILE = "_buckets.json"
_LAYOUT_PROPERTY = "tideweir.layout"


class BucketedTable(KeyedTable):
    """A keyed table, bucketed by its key and registered in the catalog as ``name``. Keys must not be null.

    A point lookup reads one bucket, and a join on the key shuffles only the other side, so an upsert copies
    existing rows into the next version without shuffling them. The catalog entry is an external table that is
    then atomically pointed at the new version. An existing table keeps the ``buckets`` it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        key: Names,
        schema: Schema | None,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, path, key, schema)
        if not (self.folder / _BUCKETS_FILE).exists():
            (self.folder / _BUCKETS_FILE).write_json(buckets)
        self.name, self.buckets = name, (self.folder / _BUCKETS_FILE).read_json()
        self._register()

    def version(self) -> int:
        """Return the number of committed writes."""
        return next((commit.number + 1 for commit in self._newest_first()), 0)

    def _register(self) -> None:
        """Create the catalog entry if it is missing, and point it at the latest version."""
        key_sql = ", ".join(f"`{name}`" for name in self.key)
        bucket_clause = f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.buckets} BUCKETS"
        layout = f"({self.schema.toDDL()}) USING parquet {bucket_clause}"
        location = (self.folder / next(iter(self.folders()), "_empty")).qualified()
        params = {"name": self.name, "location": location, "layout": layout}
        if not self.spark.catalog.tableExists(self.name):
            properties_clause = f"TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = :layout)"
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) {layout} LOCATION :location {properties_clause}",
                params,
            )
        elif (_LAYOUT_PROPERTY, layout) in self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", params
        ).collect():
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", params
            )
        else:
            raise ValueError(f"the name {self.name} belongs to a different table")

    def _write(
        self,
        rows: DataFrame,
        replaced: Collection[str],
        token: str | None,
        metadata: CommitMetadata | None,
    ) -> None:
        try:
            super()._write(rows, replaced, token, metadata)
        finally:
            # A write can raise after it has committed, so always update the catalog entry.
            self._register()

    def _overridden(
        self, folders: list[str], keys: DataFrame, rows: DataFrame
    ) -> DataFrame:
        self._register()
        unchanged = self.spark.table(self.name).join(
            keys.repartition(self.buckets, *self.key), self.key, "left_anti"
        )
        return unchanged.select(*rows.columns).union(self._laid_out(rows))

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        has_key = reduce(and_, [col(name).isNotNull() for name in self.key])
        validated = rows.where(
            assert_true(has_key, f"a key of {self.name} is null").isNull()
        )
        return validated.repartition(self.buckets, *self.key)

    def _save(
        self, rows: DataFrame, staging_dir: Location, partition_by: list[str]
    ) -> None:
        """Write via a temporary external table, since Spark only buckets tables. Dropping it keeps the files."""
        staging_table = f"draft_{uuid.uuid4().hex}"
        writer = rows.write.bucketBy(self.buckets, self.key).sortBy(self.key)
        writer.saveAsTable(staging_table, "parquet", path=staging_dir.qualified())
        self.spark.sql(f"DROP TABLE {staging_table}")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the current snapshot of a stored table or topic as ``name`` in this session, without copying data.

    A `BucketedTable` is added to the catalog with its bucketing. Anything else becomes a temporary view.
    """
    if (Location(spark, path) / _BUCKETS_FILE).exists():
        BucketedTable(spark, name, path, read_key_columns(spark, path), None)
    else:
        read_table(spark, path).createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, statement: str, *, tables: Mapping[str, str]
) -> DataFrame:
    """Run a SQL statement against stored ``tables``, given as a mapping of table name to path."""
    for name, path in tables.items():
        register_table(spark, name, path)
    return spark.sql(statement)
