"""Write rows in bounded chunks through a user-defined writer that runs on the executors."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tideweir.functions.columns import Names, to_name_list

Writer = Callable[[str, pa.Table], None]
"""Writes one chunk under its ID. Must be idempotent, since the same chunk may be delivered again."""

CHUNK_ROWS = 1_000
MAX_TASKS = 2_048

_MIN_CHUNKS_PER_TASK = 32


def write_with(
    df: DataFrame,
    writer: Writer,
    order: Names,
    token: str,
    chunk_rows: int = CHUNK_ROWS,
    max_tasks: int = MAX_TASKS,
) -> None:
    """Pass each row to ``writer`` once, in chunks of at most ``chunk_rows``, using at most ``max_tasks`` tasks.

    A chunk's ID and contents depend only on ``token`` and the rows, which ``order`` must uniquely identify.
    Retrying a task or the whole batch therefore produces the same chunks.
    """
    order = to_name_list(order)
    num_tasks = min(
        max(1, math.ceil(df.count() / (chunk_rows * _MIN_CHUNKS_PER_TASK))), max_tasks
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_index, chunk in enumerate(iter_chunks(batches, chunk_rows)):
            writer(f"{token}-{partition_id}-{chunk_index}", chunk)
        yield from ()

    sorted_df = df.repartition(num_tasks, *order).sortWithinPartitions(*order)
    sorted_df.mapInArrow(write_partition, "chunk_id string").write.format("noop").mode(
        "append"
    ).save()


def iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup ``batches`` into chunks of ``size`` rows. The last chunk may be smaller."""
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        full_chunks_end = len(table) - len(table) % size
        yield from (
            table.slice(start, size) for start in range(0, full_chunks_end, size)
        )
        remainder = table.slice(full_chunks_end).to_batches()
    if any(map(len, remainder)):
        yield pa.Table.from_batches(remainder)


@dataclass(frozen=True)
class ParquetChunkWriter:
    """A writer that stores each chunk as one Parquet file, named by chunk ID, in the directory at ``uri``."""

    uri: str

    def __call__(self, chunk_id: str, chunk: pa.Table) -> None:
        fs, root = FileSystem.from_uri(self.uri)
        fs.create_dir(root)
        staging_path = f"{root}/_draft-{uuid.uuid4().hex}"
        pq.write_table(
            chunk.append_column("chunk_id", pa.repeat(chunk_id, len(chunk))),
            staging_path,
            filesystem=fs,
        )
        fs.move(staging_path, f"{root}/{chunk_id}.parquet")
