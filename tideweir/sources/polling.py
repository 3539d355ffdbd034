"""A streaming source that polls a growing Parquet table, using poll times as offsets.

Polls occur at epoch-aligned multiples of an interval, and the poll at T covers rows with a timestamp before T.
Each micro-batch covers all due polls, so a paused stream catches up in one batch. Planning reads only file
footers, once each, and tasks read only the row groups whose statistics show they may contain new rows.

Each offset also stores the table's maximum sequence number at that point as a high-water mark. A late row,
written after its poll has run, is therefore emitted in the next batch and flagged with ``missed_poll``.
This requires an append-only table whose files appear atomically and in sequence number order. If several files
appear at once, use ``settle`` to delay each poll.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideweir.folders import Location
from tideweir.functions.columns import Schema, to_schema
from tideweir.functions.times import EPOCH, SECOND, to_utc, to_micros

MISSED_POLL = "missed_poll"
TASK_BYTES = 32 << 20

_LEAST, _GREATEST = -(2**63), 2**63 - 1
_MAX_CONCURRENT_FOOTER_READS = 16

Offset = dict[str, int]

_INITIAL_OFFSET = {"poll": _LEAST, "seq": _LEAST}


def stream_polls(
    spark: SparkSession,
    path: str,
    schema: Schema,
    time_column: str,
    interval: timedelta,
    *,
    sequence: str = "seq",
    settle: timedelta = timedelta(0),
    until: datetime | None = None,
    checkpoint: str | None = None,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Stream each row of the table at ``path`` once, when its poll is due, adding the `MISSED_POLL` column.

    ``time_column`` is a timestamp or an ISO 8601 string in UTC; rows where it is null are never emitted. A poll
    is due once the current time, capped at ``until``, is at least ``settle`` past the poll time.

    Pass ``checkpoint`` if this is the stream's only source. Polling then waits instead of failing while
    the clock, ``until`` or the table is behind the offset reached by an earlier run.
    """
    output_schema = StructType([*to_schema(schema).toNullable()]).add(
        MISSED_POLL, "boolean"
    )
    if interval <= timedelta(0) or (
        output_schema[time_column].dataType.typeName() == "string" and interval % SECOND
    ):
        raise ValueError(
            "the interval must be positive and, where times are text, whole seconds"
        )
    spark.dataSource.register(PollingDataSource)
    options = {
        "time": time_column,
        "sequence": sequence,
        "interval": to_micros(interval),
        "settle": to_micros(settle),
    }
    options |= {
        "until": _GREATEST if until is None else to_micros(to_utc(until) - EPOCH),
        "task_bytes": task_bytes,
    }
    options["reached"] = json.dumps(
        _INITIAL_OFFSET
        if checkpoint is None
        else _read_last_offset(Location(spark, checkpoint))
    )
    reader = spark.readStream.format(PollingDataSource.name()).schema(output_schema)
    return reader.options(uri=Location(spark, path).uri(), **options).load()


def _read_last_offset(checkpoint: Location) -> Offset:
    """Read the last checkpointed offset, which Spark does not provide when it calls ``latestOffset``."""
    batch_ids = [
        int(name) for name in (checkpoint / "offsets").names() if name.isdigit()
    ]
    return (
        json.loads(
            (checkpoint / f"offsets/{max(batch_ids)}").read_text().splitlines()[-1]
        )
        if batch_ids
        else _INITIAL_OFFSET
    )


class PollingDataSource(DataSource):
    """The Python data source used by `stream_polls`."""

    @classmethod
    def name(cls) -> str:
        return "polled_table"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        int_options = {
            name: int(self.options[name])
            for name in ("interval", "settle", "until", "task_bytes")
        }
        str_options = [self.options[name] for name in ("uri", "time", "sequence")]
        return PollingStreamReader(
            to_arrow_schema(schema),
            *str_options,
            **int_options,
            reached=json.loads(self.options["reached"]),
        )


class _RowGroupStats(NamedTuple):
    """Min/max statistics for a Parquet row group. Times are epoch microseconds."""

    file: str
    number: int
    size: int
    first_time: int
    last_time: int
    first_seq: int
    last_seq: int

    def may_be_seen(self, offset: Offset) -> bool:
        return self.first_time < offset["poll"] and self.first_seq <= offset["seq"]

    def is_all_seen(self, offset: Offset) -> bool:
        return self.last_time < offset["poll"] and self.last_seq <= offset["seq"]


@dataclass
class _RowGroupPartition(InputPartition):
    """An input partition listing the row group indices that one task reads from each file."""

    start: Offset
    end: Offset
    row_groups: dict[str, list[int]] = field(default_factory=dict)
    size: int = 0


@dataclass
class PollingStreamReader(DataSourceStreamReader):
    """A stream reader whose offsets cover rows with a time before ``poll`` and a sequence number up to ``seq``."""

    schema: pa.Schema
    uri: str
    time_column: str
    sequence: str
    interval: int
    settle: int
    until: int
    task_bytes: int
    reached: Offset = field(default_factory=lambda: dict(_INITIAL_OFFSET))
    _footers: dict[str, list[_RowGroupStats]] = field(default_factory=dict)

    def initialOffset(self) -> Offset:
        return dict(_INITIAL_OFFSET)

    def latestOffset(self) -> Offset:
        """Return the latest due offset, capped at the poll covering the newest row since later polls are empty."""
        if groups := self._row_groups():
            cutoff = min(self.until, time.time_ns() // 1_000) - self.settle
            poll_time = min(
                cutoff, max(group.last_time for group in groups) + self.interval
            )
            candidate = {
                "poll": poll_time - poll_time % self.interval,
                "seq": max(group.last_seq for group in groups),
            }
            self.reached = {
                key: max(candidate[key], self.reached[key]) for key in candidate
            }
        return self.reached

    def partitions(self, start: Offset, end: Offset) -> list[_RowGroupPartition]:
        if any(end[key] < start[key] for key in start):
            raise ValueError(
                f"polling cannot go back from {start} to {end}; has the table or the clock been reset?"
            )
        partitions = [_RowGroupPartition(start, end)]
        for group in self._row_groups():
            if group.may_be_seen(end) and not group.is_all_seen(start):
                if (
                    partitions[-1].size
                    and partitions[-1].size + group.size > self.task_bytes
                ):
                    partitions.append(_RowGroupPartition(start, end))
                partitions[-1].row_groups.setdefault(group.file, []).append(
                    group.number
                )
                partitions[-1].size += group.size
        return partitions

    def read(self, partition: _RowGroupPartition) -> Iterator[pa.RecordBatch]:
        fs = FileSystem.from_uri(self.uri)[0]
        file_schema = self.schema.remove(len(self.schema) - 1)
        for path, group_indices in partition.row_groups.items():
            with pq.ParquetFile(
                path, filesystem=fs, coerce_int96_timestamp_unit="us"
            ) as file:
                for batch in file.iter_batches(
                    row_groups=group_indices,
                    columns=file_schema.names,
                    use_threads=False,
                ):
                    rows = batch.select(file_schema.names).cast(file_schema)
                    was_due, was_stored = self._compare(rows, partition.start)
                    is_new = pc.and_not(
                        pc.and_(*self._compare(rows, partition.end)),
                        pc.and_(was_due, was_stored),
                    )
                    if len(
                        new_rows := rows.append_column(MISSED_POLL, was_due).filter(
                            is_new
                        )
                    ):
                        yield new_rows

    def _compare(
        self, rows: pa.RecordBatch, offset: Offset
    ) -> tuple[pa.Array, pa.Array]:
        """Return two boolean masks: time before the offset's ``poll``, and sequence number at most its ``seq``."""
        times = rows[self.time_column]
        poll = offset["poll"]
        if pa.types.is_timestamp(times.type):
            is_due = pc.less(times.cast(pa.int64()), poll)
        else:
            # ISO 8601 strings sort chronologically.
            is_due = pc.less(
                times,
                (
                    ""
                    if poll == _LEAST
                    else (EPOCH + timedelta(microseconds=poll)).isoformat()[:19]
                ),
            )
        return is_due, pc.less_equal(rows[self.sequence], offset["seq"])

    def _row_groups(self) -> list[_RowGroupStats]:
        fs, root = FileSystem.from_uri(self.uri)
        file_infos = [fs.get_file_info(root)]
        if not file_infos[0].is_file:
            file_infos = fs.get_file_info(
                FileSelector(root, allow_not_found=True, recursive=True)
            )
        paths = sorted(
            info.path
            for info in file_infos
            if info.is_file and _is_visible(info.path.removeprefix(root))
        )
        uncached = [path for path in paths if path not in self._footers]
        with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
            self._footers.update(
                zip(
                    uncached,
                    pool.map(lambda path: self._describe(fs, path), uncached),
                    strict=True,
                )
            )
        self._footers = {path: self._footers[path] for path in paths}
        return [group for groups in self._footers.values() for group in groups]

    def _describe(self, fs: FileSystem, path: str) -> list[_RowGroupStats]:
        footer = pq.read_metadata(path, filesystem=fs)
        stats = []
        for group_index in range(footer.num_row_groups):
            group = footer.row_group(group_index)
            bounds = {
                column.path_in_schema: (column.statistics.min, column.statistics.max)
                for column in map(group.column, range(group.num_columns))
                if column.path_in_schema in (self.time_column, self.sequence)
                and column.statistics is not None
                and column.statistics.has_min_max
            }
            if self.sequence in bounds:
                min_time, max_time = bounds.get(self.time_column, (None, None))
                times = _to_epoch_micros(min_time, _LEAST), _to_epoch_micros(
                    max_time, _GREATEST
                )
                stats.append(
                    _RowGroupStats(
                        path,
                        group_index,
                        group.total_byte_size,
                        *times,
                        *bounds[self.sequence],
                    )
                )
            elif group.num_rows:
                raise ValueError(
                    f"{path} has no statistics for the column {self.sequence}"
                )
        return stats


def _is_visible(path: str) -> bool:
    return "/_" not in path and "/." not in path


def _to_epoch_micros(value: Any, default: int) -> int:
    """Convert a time statistic to epoch microseconds. Strings are truncated to seconds, matching poll precision."""
    if isinstance(value, str):
        try:
            parsed = datetime.fromisoformat(value[:19])
        except ValueError:
            return default
        value = parsed if parsed.isoformat() == value[:19] else None
    return default if value is None else to_micros(to_utc(value) - EPOCH)
