"""Run a stream through a micro-batch handler, with checkpointing and retries."""

from __future__ import annotations

import logging
import time
import uuid
from collections import Counter
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tideweir.folders import Location
from tideweir.functions.columns import Names
from tideweir.functions.times import MILLISECOND
from tideweir.session import cached
from tideweir.sinks.tables import AppendTable, KeyedTable
from tideweir.sources.files import stream_files
from tideweir.streaming.progress import MILESTONE_RECORDS, ProgressLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Options for a streaming job. By default it processes all available input in one batch and stops."""

    every: timedelta | None = None
    """Trigger interval. If set, the job keeps running."""
    files_per_batch: int | None = None
    """Maximum number of input files per batch."""
    attempts: int = 1
    """Maximum attempts per batch before the job fails. Spark retries individual tasks itself."""
    retry_pause: timedelta = timedelta(seconds=60)
    """Delay before retrying a failed batch."""
    counter: str | None = None
    """Name of the input row counter, which is recorded in the checkpoint's ``progress`` table."""
    milestone: int = MILESTONE_RECORDS
    """Counter total at which a milestone is reported."""


RUN_ONCE = RunOptions()
RUN_WITH_RETRIES = RunOptions(attempts=3)


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. Its ``token`` is an idempotency key: unique per batch and stable across replays."""

    rows: DataFrame
    token: str
    checkpoint: str
    _caches: ExitStack = field(repr=False)
    _tables: dict[str, AppendTable | KeyedTable] = field(repr=False)
    counts: dict[str, int] = field(default_factory=dict)
    """This batch's row count for each counter in the stream's `ProgressLog`."""

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch completes, for a result that feeds several writes."""
        return self._caches.enter_context(cached(df))

    def state(self, name: str, key: Names) -> KeyedTable:
        """Return a keyed state table stored in this stream's checkpoint."""
        return self._tables.setdefault(
            name, KeyedTable(self.rows.sparkSession, self._carried(name), key)
        )

    def ledger(self, name: str) -> AppendTable:
        """Return an append-only table stored in this stream's checkpoint."""
        return self._tables.setdefault(
            name, AppendTable(self.rows.sparkSession, self._carried(name))
        )

    def _carried(self, name: str) -> str:
        return f"{self.checkpoint}/carried/{name}"


BatchHandler = Callable[[MicroBatch], None]


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: timedelta | None = None,
    progress: ProgressLog | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch and then records its counts in ``progress``.

    Empty batches are skipped, except the very first, which lets the handler create its outputs.
    """
    checkpoint_id = stream_id(stream.sparkSession, checkpoint)
    tables: dict[str, AppendTable | KeyedTable] = {}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as caches:
            batch = MicroBatch(
                batch_df, f"{checkpoint_id}-{batch_id}", checkpoint, caches, tables
            )
            if progress is not None:
                batch.counts.update(progress.measure(batch.keep(batch_df)))
            if batch_id == 0 or not batch_df.isEmpty():
                handler(batch)
            if any(batch.counts.values()):
                progress.record(batch.counts, batch.token)

    return start_writer(
        stream.writeStream.foreachBatch(process_batch), checkpoint, every
    )


def start_writer(
    writer: DataStreamWriter, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query with a processing-time trigger of ``every``, or an available-now trigger if it is None."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every // MILLISECOND} milliseconds"}
    )
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    options: RunOptions = RUN_ONCE,
    progress: ProgressLog | None = None,
) -> None:
    """Run `start_stream` to completion. A later run with the same checkpoint processes only new input."""
    spark = stream.sparkSession
    if options.counter is not None:
        progress = progress or ProgressLog(
            spark, f"{checkpoint}/progress", options.milestone
        )
        stream = progress.counted(stream, options.counter)
    if progress is not None:
        progress.open_run()
    _run_to_completion(
        spark,
        lambda: start_stream(stream, handler, checkpoint, options.every, progress),
        checkpoint,
        options,
    )


def run_writer(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    options: RunOptions = RUN_ONCE,
) -> None:
    """Like `run_stream`, but for a stream that has its own sink."""
    if options.counter is not None:
        raise ValueError(
            "this job keeps no progress log; Spark's own progress reports count its input"
        )
    _run_to_completion(
        spark,
        lambda: start_writer(writer, checkpoint, options.every),
        checkpoint,
        options,
    )


def _run_to_completion(
    spark: SparkSession,
    start_query: Callable[[], StreamingQuery],
    checkpoint: str,
    options: RunOptions,
) -> None:
    failures: Counter[int] = Counter()

    def get_last_batch_id(log_dir: str) -> int:
        file_names = (Location(spark, checkpoint) / log_dir).names()
        return max(map(int, filter(str.isdigit, file_names)), default=-1)

    while True:
        # With a Python data source, a run that resumes an uncommitted batch stops after that batch.
        is_resuming = get_last_batch_id("offsets") > get_last_batch_id("commits")
        query = start_query()
        try:
            query.awaitTermination()
            if not is_resuming or options.every is not None:
                return
        except StreamingQueryException:
            failed_batch_id = get_last_batch_id("commits") + 1
            failures[failed_batch_id] += 1
            if failures[failed_batch_id] >= options.attempts:
                raise
            log.warning(
                "a batch failed; attempt %d follows in %s",
                failures[failed_batch_id] + 1,
                options.retry_pause,
            )
            time.sleep(options.retry_pause.total_seconds())
        finally:
            query.stop()


def run_per_backlog(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    options: RunOptions = RUN_ONCE,
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Like `run_stream`, but for a handler that must see all available input before closing windows or sessions.

    Backlog files are not ordered by event time, so closing a window between two of them would mark on-time
    rows as late. One stream therefore writes the input to a staging table, in batches limited by ``options``
    and each reduced by ``pre_aggregate``. A second stream then passes all staged rows to ``handler``.
    """
    spark = stream.sparkSession
    single_run_options = replace(options, every=None)
    staging_table = AppendTable(spark, f"{checkpoint}/inbox")

    def stage_batch(batch: MicroBatch) -> None:
        staging_table.append(pre_aggregate(batch.rows), batch.token)

    def process_backlog() -> None:
        run_stream(stream, stage_batch, f"{checkpoint}/landing", single_run_options)
        if staging_table.exists():
            backlog = stream_files(
                spark, staging_table.folder.path, staging_table.schema
            )
            run_stream(
                backlog,
                handler,
                f"{checkpoint}/handling",
                replace(single_run_options, counter=None),
            )
            staging_table.take_back()

    run_with_schedule(process_backlog, replace(options, attempts=1))


def run_with_schedule(step: Callable[[], None], options: RunOptions) -> None:
    """Call ``step`` once, or at the interval ``options.every`` until stopped. Failed calls are retried."""
    failures = 0
    while True:
        start_time = time.monotonic()
        try:
            step()
        except (PySparkException, Py4JJavaError, OSError):
            failures += 1
            if failures >= options.attempts:
                raise
            log.warning(
                "a step failed; attempt %d follows in %s",
                failures + 1,
                options.retry_pause,
            )
            time.sleep(options.retry_pause.total_seconds())
            continue
        if options.every is None:
            return
        failures = 0
        time.sleep(
            max(0.0, start_time + options.every.total_seconds() - time.monotonic())
        )


def fan_out(
    outputs: Mapping[AppendTable, Callable[[DataFrame], DataFrame]],
) -> BatchHandler:
    """Return a handler that reads each batch once and appends a separate transformation of it to each table.

    If the job stops between writes, the replayed batch skips the tables that were already written.
    """

    def write_all(batch: MicroBatch) -> None:
        for table, transform in outputs.items():
            table.append(transform(batch.keep(batch.rows)), batch.token)

    return write_all


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Get or create the id stored in the checkpoint, which ensures a new checkpoint never reuses a batch token."""
    id_file = Location(spark, checkpoint) / "stream.json"
    if not id_file.exists():
        id_file.write_json({"id": uuid.uuid4().hex[:16]})
    return id_file.read_json()["id"]
