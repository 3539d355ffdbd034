"""A streaming sink that writes bounded chunks to a user-provided store and commits each batch atomically.

Each task stages its chunks, invisible to readers, then returns a small commit message. Spark forwards the
message from only one attempt per task, and the store publishes those attempts atomically. Chunks from failed
or discarded speculative attempts never become visible, and replaying a batch adds no duplicates.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tideweir.sinks.writers import CHUNK_ROWS, iter_chunks


class ChunkStore(Protocol):
    """A destination that supports two-phase commit. An *attempt ID* uniquely identifies one run of one task."""

    def stage(self, attempt_id: str, chunk_index: int, chunk: pa.Table) -> None:
        """Stage a chunk without making it visible to readers. Runs on an executor."""

    def has(self, token: str) -> bool:
        """Return whether a batch has been published under ``token``."""

    def publish(self, token: str, attempt_ids: Sequence[str]) -> None:
        """Atomically publish all chunks staged for ``attempt_ids`` and record ``token``."""

    def discard(self, attempt_ids: Sequence[str]) -> None:
        """Delete any chunks still staged for ``attempt_ids``."""


def write_stream_with(
    stream: DataFrame, store: ChunkStore, stream_id: str, chunk_rows: int = CHUNK_ROWS
) -> DataStreamWriter:
    """Return a writer that sends ``stream`` to ``store`` in chunks of at most ``chunk_rows``, without a shuffle.

    Idempotency tokens combine ``stream_id`` and the batch ID, so a new checkpoint needs a new ``stream_id``.
    """
    if chunk_rows < 1:
        raise ValueError("a chunk needs at least one row")
    writer = ChunkStreamWriter(store, stream_id, chunk_rows)
    format_name = f"chunks_{uuid.uuid4().hex}"

    class ChunkDataSource(DataSource):
        """Data source options can only be strings, so each store is registered as its own format."""

        @classmethod
        def name(cls) -> str:
            return format_name

        def streamWriter(
            self, schema: StructType, overwrite: bool
        ) -> DataSourceStreamArrowWriter:
            return writer

    stream.sparkSession.dataSource.register(ChunkDataSource)
    return stream.writeStream.format(format_name)


@dataclass
class StagedCommitMessage(WriterCommitMessage):
    attempt: str
    chunks: int


@dataclass(frozen=True)
class ChunkStreamWriter(DataSourceStreamArrowWriter):
    store: ChunkStore
    stream_id: str
    chunk_rows: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedCommitMessage:
        message = StagedCommitMessage(uuid.uuid4().hex, 0)
        try:
            for chunk in iter_chunks(iterator, self.chunk_rows):
                self.store.stage(message.attempt, message.chunks, chunk)
                message.chunks += 1
        except Exception:
            self.store.discard([message.attempt])
            raise
        return message

    def commit(self, messages: list[StagedCommitMessage | None], batchId: int) -> None:
        token = f"{self.stream_id}-{batchId}"
        if self.store.has(token):
            self.abort(messages, batchId)
        else:
            self.store.publish(token, _get_staged_attempts(messages))

    def abort(self, messages: list[StagedCommitMessage | None], batchId: int) -> None:
        self.store.discard(_get_staged_attempts(messages))


def _get_staged_attempts(messages: list[StagedCommitMessage | None]) -> list[str]:
    return [
        message.attempt
        for message in messages
        if message is not None and message.chunks
    ]


@dataclass(frozen=True)
class ParquetChunkStore:
    """A store that writes one Parquet file per chunk under ``uri``, adding a ``chunk_id`` column.

    The file system must support atomic renames. Read the output with Spark's ``recursiveFileLookup`` option.
    """

    uri: str

    def stage(self, attempt_id: str, chunk_index: int, chunk: pa.Table) -> None:
        fs, root = FileSystem.from_uri(self.uri)
        fs.create_dir(f"{root}/_staged/{attempt_id}")
        chunk_with_id = chunk.append_column(
            "chunk_id", pa.repeat(f"{attempt_id}-{chunk_index}", len(chunk))
        )
        pq.write_table(
            chunk_with_id,
            f"{root}/_staged/{attempt_id}/{chunk_index}.parquet",
            filesystem=fs,
        )

    def has(self, token: str) -> bool:
        fs, root = FileSystem.from_uri(self.uri)
        return fs.get_file_info(f"{root}/batch-{token}").type != FileType.NotFound

    def publish(self, token: str, attempt_ids: Sequence[str]) -> None:
        fs, root = FileSystem.from_uri(self.uri)
        batch_staging_dir = f"{root}/_staged/{uuid.uuid4().hex}"
        fs.create_dir(batch_staging_dir)
        for attempt_id in attempt_ids:
            fs.move(f"{root}/_staged/{attempt_id}", f"{batch_staging_dir}/{attempt_id}")
        fs.move(batch_staging_dir, f"{root}/batch-{token}")

    def discard(self, attempt_ids: Sequence[str]) -> None:
        """Delete the attempts' staging directories. The sink only passes IDs it generated for the current batch."""
        fs, root = FileSystem.from_uri(self.uri)
        for file_info in fs.get_file_info(
            [
                f"{root}/_staged/{uuid.UUID(attempt_id).hex}"
                for attempt_id in attempt_ids
            ]
        ):
            if file_info.type == FileType.Directory:
                fs.delete_dir(file_info.path)
