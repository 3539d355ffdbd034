"""Parquet tables with atomic, idempotent batch writes.

``foreachBatch`` may deliver the same batch twice, and plain Parquet has no transactions. Each write is
therefore staged in a hidden directory and then renamed to ``commit=<number>-<token>``. A write whose
idempotency token is already committed is skipped. Like a streaming checkpoint, this requires a file
system with atomic renames and a single writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from copy import deepcopy
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tideweir.folders import Location
from tideweir.functions.columns import Names, Schema, to_name_list, to_schema
from tideweir.operators.keyed import lookup
from tideweir.session import cached

COMMIT_COLUMN = "commit"
RETAINED_VERSIONS = 8

_DEFINITION_FILE = "_table.json"
_NOTES_FILE = "_notes.json"
_FOLDERS = "_folders"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CommitMetadata = Mapping[str, Any]


class Commit(NamedTuple):
    number: int
    token: str

    @property
    def folder_name(self) -> str:
        return f"{COMMIT_COLUMN}={self.number:012d}-{self.token}"

    @classmethod
    def parse(cls, folder_name: str) -> Commit:
        number, token = folder_name.removeprefix(f"{COMMIT_COLUMN}=").split("-", 1)
        return cls(int(number), token)


class _Table:
    """A table stored as a directory of commits. Created from ``schema`` if given, otherwise on the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | Mapping[str, str] | None,
        key: Names | None,
        partition_by: Names,
        compression: str | None,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.key = None if key is None else to_name_list(key)
        self._partition_by = to_name_list(partition_by)
        self._compression = compression
        self._schema: StructType | None = None
        self._listing: dict[str, Commit] | None = None
        self._written: set[Commit] = set()
        self._last_read: dict[Commit, dict[str, Any]] = {}
        if isinstance(schema, Mapping):
            schema = ", ".join(
                f"`{name}` {type_name}" for name, type_name in schema.items()
            )
        if schema is not None:
            self._define(to_schema(schema))

    def exists(self) -> bool:
        return self._schema is not None or (self.folder / _DEFINITION_FILE).exists()

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        if self._schema is None:
            self._schema = StructType.fromJson(
                (self.folder / _DEFINITION_FILE).read_json()["schema"]
            )
        return self._schema

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._commits())

    def has(self, token: str | None) -> bool:
        """Return whether a write with ``token`` has been committed."""
        return token in self._known

    def notes(self, before: str | None = None) -> dict[str, Any]:
        """Return the latest commit's user metadata, ignoring the commit with token ``before``."""
        return {
            name: value
            for name, value in self._latest_notes(before).items()
            if not name.startswith("_")
        }

    def _latest_notes(self, before: str | None = None) -> dict[str, Any]:
        return next(map(self._notes_of, self._newest_first(before)), {})

    def _newest_first(self, before: str | None = None) -> Iterator[Commit]:
        return (
            commit
            for commit in reversed(self._known.values())
            if commit.token != before
        )

    def _notes_of(self, commit: Commit) -> dict[str, Any]:
        if commit not in self._last_read:
            metadata_file = self.folder / commit.folder_name / _NOTES_FILE
            self._last_read = {
                commit: metadata_file.read_json() if metadata_file.exists() else {}
            }
        return deepcopy(self._last_read[commit])

    def _define(self, schema: StructType) -> None:
        if not self.exists():
            (self.folder / _DEFINITION_FILE).write_json(
                {"schema": schema.toNullable().jsonValue(), "key": self.key}
            )
        elif self.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{self.folder.path} holds {self.schema.simpleString()}, not {schema.simpleString()}"
            )
        self._schema = schema.toNullable()

    @property
    def _known(self) -> dict[str, Commit]:
        """Commits by token, oldest first. Cached so the single writer avoids a directory listing per batch."""
        if self._listing is None:
            commits = [
                Commit.parse(name)
                for name in self.folder.names()
                if name.startswith(f"{COMMIT_COLUMN}=")
            ]
            self._listing = {commit.token: commit for commit in commits}
        return self._listing

    def _commits(self, before: str | None = None) -> list[Commit]:
        """Refresh the listing for readers and return all commits except the one with token ``before``."""
        self._listing = None
        return [commit for commit in self._known.values() if commit.token != before]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        """Read the given commit or partition directories."""
        paths = [(self.folder / name).path for name in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def _commit(
        self,
        rows: DataFrame,
        partition_by: list[str],
        token: str | None,
        build_metadata: Callable[[Location, Commit], CommitMetadata | None],
    ) -> Commit:
        staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        self._save(rows, staging_dir, partition_by)
        latest = next(self._newest_first(), None)
        commit = Commit(latest.number + 1 if latest else 0, token or uuid.uuid4().hex)
        if metadata := build_metadata(staging_dir, commit):
            (staging_dir / _NOTES_FILE).write_json(metadata)
        # A rename can report failure after taking effect, so restore the cached listing only on success.
        cached_listing, self._listing = self._known, None
        staging_dir.rename_to(self.folder / commit.folder_name)
        self._listing = cached_listing | {commit.token: commit}
        self._written.add(commit)
        return commit

    def _save(
        self, rows: DataFrame, staging_dir: Location, partition_by: list[str]
    ) -> None:
        rows.write.parquet(
            staging_dir.path, partitionBy=partition_by, compression=self._compression
        )

    def _remove_own(self, commits: Iterable[Commit]) -> None:
        """Delete the given commits if this instance wrote them. Other commits are never deleted."""
        for commit in self._written.intersection(commits):
            del self._known[commit.token]
            self._written.remove(commit)
            (self.folder / commit.folder_name).remove()

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Cast ``rows`` to the table schema, matching columns by name and filling missing ones with null."""
        if not self.exists():
            self._define(rows.schema)
        if rows.schema.simpleString() == self.schema.simpleString():
            return rows
        input_names = {name.lower() for name in rows.columns}
        missing_columns = {
            name: lit(None)
            for name in self.schema.names
            if name.lower() not in input_names
        }
        cast_columns = [
            col(field.name).cast(field.dataType).alias(field.name)
            for field in self.schema
        ]
        return rows.withColumns(missing_columns).select(*cast_columns)


class AppendTable(_Table):
    """An append-only table, readable by any Parquet reader and by Spark's file stream source."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | Mapping[str, str] | None = None,
        *,
        partition_by: Names = (),
        compression: str | None = None,
    ):
        super().__init__(spark, path, schema, None, partition_by, compression)

    def append(
        self,
        rows: DataFrame,
        token: str | None = None,
        notes: CommitMetadata | None = None,
    ) -> str:
        """Append ``rows`` unless ``token`` is already committed, and return the commit's token."""
        if self.has(token):
            return token
        return self._commit(
            self._conform(rows), self._partition_by, token, lambda *_: notes
        ).token

    def read(self, before: str | None = None) -> DataFrame:
        """Read all rows, excluding any appended with token ``before``."""
        return self._rows_of(self._commits(before))

    def read_latest(
        self, predicate: Callable[[dict[str, Any]], bool], before: str | None = None
    ) -> DataFrame:
        """Read commits from newest to oldest, stopping at the first whose metadata fails ``predicate``."""
        return self._rows_of(
            takewhile(
                lambda commit: predicate(self._notes_of(commit)),
                self._newest_first(before),
            )
        )

    def read_commit(self, token: str) -> DataFrame:
        """Read the rows appended with ``token``."""
        return self._rows_of([self._known[token]])

    def take_back(self) -> None:
        """Delete the commits this instance appended. Intended for intermediate tables between steps."""
        self._remove_own(self._commits())

    def _rows_of(self, commits: Iterable[Commit]) -> DataFrame:
        return self._scan(commit.folder_name for commit in commits)


class PartitionOverwriteTable(_Table):
    """A table partitioned by the ``divided_by`` column, in which a write can overwrite whole partitions.

    Each commit stores a manifest of the `folders` in that table version. They contain plain Parquet and need
    no merge on read. Readers see a consistent snapshot from either before or after a write.
    """

    divided_by: str | None = None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the write with token ``before``."""
        return self._scan(self.folders(before))

    def folders(self, before: str | None = None) -> list[str]:
        """Return the directories that `read` scans, relative to the table root."""
        return self._folders_after(self._commits(before))

    def superseded(self) -> list[str]:
        """Return directories unreferenced by the last `RETAINED_VERSIONS` versions, which are safe to delete."""
        return [
            (self.folder / commit.folder_name).path for commit in self._superseded()
        ]

    def _superseded(self) -> list[Commit]:
        commits = self._commits()
        referenced = {
            folder.partition("/")[0]
            for folder in self._folders_after(commits[: 1 - RETAINED_VERSIONS])
        }
        return [
            commit
            for commit in commits[:-RETAINED_VERSIONS]
            if commit.folder_name not in referenced
        ]

    def _folders_after(self, commits: list[Commit]) -> list[str]:
        """Return the last commit's manifest. A table without one is append-only and includes every commit."""
        metadata = self._notes_of(commits[-1]) if commits else {}
        if any(name.startswith("_") and name != _FOLDERS for name in metadata):
            raise ValueError(
                f"{self.folder.path} has a layout that this version cannot read"
            )
        return metadata.get(_FOLDERS, [commit.folder_name for commit in commits])

    def _touched(self, folders: list[str], rows: DataFrame) -> list[str]:
        """Filter ``folders`` to the partitions present in ``rows``."""
        if self.divided_by is None or not folders:
            return folders
        values = (
            rows.select(col(self.divided_by).cast("string"))
            .distinct()
            .fillna(_NULL_PARTITION)
            .collect()
        )
        partition_names = {f"{self.divided_by}={value}" for (value,) in values}
        return [
            folder for folder in folders if folder.partition("/")[2] in partition_names
        ]

    def _write(
        self,
        rows: DataFrame,
        replaced: Collection[str],
        token: str | None,
        notes: CommitMetadata | None,
    ) -> None:
        retained_folders = sorted(set(self.folders()).difference(replaced))

        def build_metadata(staging_dir: Location, commit: Commit) -> CommitMetadata:
            suffixes = (
                [f"/{name}" for name in staging_dir.names() if "=" in name]
                if self.divided_by
                else [""]
            )
            return {
                **(notes or {}),
                _FOLDERS: retained_folders
                + [commit.folder_name + suffix for suffix in suffixes],
            }

        self._commit(
            rows,
            [*filter(None, [self.divided_by]), *self._partition_by],
            token,
            build_metadata,
        )
        if len(self._written) > RETAINED_VERSIONS:
            self._remove_own(self._superseded())


class KeyedTable(PartitionOverwriteTable):
    """A table with last-write-wins semantics per key, usually with one row per key.

    An upsert is an anti-join and a union over the affected partitions. ``divided_by`` must be a date or integer
    key column. Without it the table is a single partition, which suits one row per device or room.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Names,
        schema: Schema | Mapping[str, str] | None = None,
        *,
        divided_by: str | None = None,
        partition_by: Names = (),
    ):
        super().__init__(spark, path, schema, key, partition_by, None)
        self.divided_by = divided_by

    def rows_for(self, rows: DataFrame, before: str | None = None) -> DataFrame | None:
        """Return the stored rows whose key appears in ``rows``, or ``None`` before the first write."""
        if not self._commits(before):
            return None
        keys = rows.select(*self.key).distinct()
        return lookup(
            self._scan(self._touched(self.folders(before), keys)),
            keys,
            self.key,
            "left_semi",
        )

    def replace(
        self,
        rows: DataFrame,
        token: str | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        if not self.has(token):
            self._write(
                self._laid_out(self._conform(rows)), self.folders(), token, notes
            )

    def upsert(
        self,
        rows: DataFrame,
        token: str | None = None,
        notes: CommitMetadata | None = None,
        *,
        remove: DataFrame | None = None,
    ) -> None:
        """Insert or overwrite ``rows`` by key, and delete keys that are in ``remove`` but not in ``rows``."""
        if not self.is_written():
            self.replace(rows, token, notes)
        elif not self.has(token):
            with cached(self._conform(rows)) as updates:
                keys = updates.select(*self.key)
                keys = keys if remove is None else keys.union(remove.select(*self.key))
                affected = self._touched(self.folders(), keys)
                self._write(
                    self._overridden(affected, keys.distinct(), updates),
                    affected,
                    token,
                    notes,
                )

    def merge(
        self,
        rows: DataFrame,
        reduce: Callable[[DataFrame], DataFrame],
        token: str | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Merge ``rows`` with the stored rows that have the same keys.

        ``reduce`` aggregates to one row per key and must accept its own output as input.
        """
        if not self.is_written():
            self.replace(reduce(rows), token, notes)
        elif not self.has(token):
            with cached(reduce(rows)) as updates:
                self.upsert(
                    reduce(updates.unionByName(self.rows_for(updates))), token, notes
                )

    def _overridden(
        self, folders: list[str], keys: DataFrame, rows: DataFrame
    ) -> DataFrame:
        return self._laid_out(
            lookup(self._scan(folders), keys, self.key, "left_anti").unionByName(rows)
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", self.divided_by) if self.divided_by else rows


def read_key_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the key columns of the table at ``path``, or ``None`` if it has no key."""
    return (Location(spark, path) / _DEFINITION_FILE).read_json()["key"]


def _open(spark: SparkSession, path: str) -> PartitionOverwriteTable:
    return PartitionOverwriteTable(spark, path, None, None, (), None)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any table or topic directory. Safe to call while a job is writing to it."""
    return _open(spark, path).read()


def list_folders(spark: SparkSession, path: str) -> DataFrame:
    """List the plain Parquet directories in a table's current snapshot, for other engines to read."""
    table = _open(spark, path)
    return spark.createDataFrame(
        [((table.folder / name).path,) for name in table.folders()], "folder string"
    )


def list_superseded(spark: SparkSession, path: str) -> DataFrame:
    """List the directories that no recent table version references, for a retention task to delete.

    A job only deletes commits from its current run, so those from earlier runs remain until that task runs.
    """
    return spark.createDataFrame(
        [(folder,) for folder in _open(spark, path).superseded()], "folder string"
    )
