"""Streaming chat operators that use per-room watermarks to emit each result once, when it is final.

Spark's watermark is global to a stream, so one busy room, or one with bad timestamps, would close the
sessions of all others. These `run_per_backlog` handlers track each room's maximum ``ts_ns`` in a table
instead. Each batch is joined to that table and passed to the regular batch operator together with the
pending rows of its rooms. Anything more than the allowed lateness behind its room's maximum is final.

Results that can be updated later need no watermark; see `tideweir.streaming.revisions`.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit

from tideweir.functions.times import to_nanos
from tideweir.operators.chat import AUTHOR, DRAFTS, MESSAGES
from tideweir.operators.clocks import advance_max_event_times
from tideweir.operators.drafts import (
    PUBLISHED_SCHEMA,
    QUIET_PERIOD,
    draft_contexts,
    assign_draft_ids,
    published,
)
from tideweir.operators.keyed import lookup
from tideweir.operators.messages import decode_records, encode_messages
from tideweir.operators.ordering import IS_NEW, union_with_carried
from tideweir.operators.sessions import merge_runs
from tideweir.operators.timeline import Timeline, running_max
from tideweir.operators.typing_activity import summarise_sessions, build_typing_runs
from tideweir.sinks.tables import AppendTable, KeyedTable
from tideweir.sinks.topics import TopicFolder
from tideweir.streaming.runner import MicroBatch

DEFAULT_ALLOWED_LATENESS = timedelta(minutes=10)

_WATERMARK_COL = "_horizon_ns"
_MIN_TIMESTAMP_NS = -(2**63)

log = logging.getLogger(__name__)


class RoomEventTimeOperator(ABC):
    """Base class for batch handlers with a per-room watermark.

    Maintains three tables in ``folder``; a batch reads and writes only the rooms it contains.
    ``clocks`` stores each room's maximum event time and ``held`` its pending rows. ``late`` receives, with
    their ``lag_ns``, the rows more than ``lateness`` behind the room's maximum from previous batches or,
    with ``by_arrival``, behind any row of that room with a smaller ``seq``.

    ``max_jump`` limits how far a single user can advance a room's event time in one batch; see
    `advance_max_event_times`. Rows with later timestamps are buffered and processed once the room catches up.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: timedelta,
        by_arrival: bool = False,
        max_jump: timedelta | None = None,
    ):
        if max_jump is not None and (by_arrival or max_jump < timedelta(0)):
            raise ValueError(
                "max_jump must not be negative, and does not apply where lag is judged by arrival"
            )
        self.clocks = KeyedTable(spark, f"{folder}/clocks", "room")
        self.held = KeyedTable(spark, f"{folder}/held", "room")
        self.late = AppendTable(spark, f"{folder}/late")
        self._lateness_ns = to_nanos(lateness)
        self._by_arrival = by_arrival
        self._max_jump_ns = None if max_jump is None else to_nanos(max_jump)

    def admit(self, df: DataFrame) -> DataFrame:
        """Convert incoming rows to the schema of the ``held`` table."""
        return df

    @abstractmethod
    def settle(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Write the results that no row at or after `_WATERMARK_COL` can change, and return the pending rows."""

    def __call__(self, batch: MicroBatch) -> None:
        previous_max_times = self.clocks.rows_for(batch.rows, before=batch.token)
        buffered = self.held.rows_for(batch.rows, before=batch.token)
        max_times = batch.keep(
            self._advance(previous_max_times, union_with_carried(buffered, batch.rows))
        )
        df = union_with_carried(
            buffered, self.admit(self._set_late_aside(batch, previous_max_times))
        ).drop(IS_NEW)
        watermark = coalesce(
            col("clock_ns") - self._lateness_ns, lit(_MIN_TIMESTAMP_NS)
        )
        watermarks = max_times.select("room", watermark.alias(_WATERMARK_COL))
        pending = self.settle(batch, batch.keep(lookup(df, watermarks, "room")))
        self.held.upsert(pending.drop(_WATERMARK_COL), batch.token, remove=max_times)
        self.clocks.upsert(max_times, batch.token)

    def _advance(self, max_times: DataFrame | None, df: DataFrame) -> DataFrame:
        event_times = df.select(*AUTHOR, col("ts_ns").alias("clock_ns"))
        return advance_max_event_times(
            event_times, "room", "clock_ns", "user_name", max_times, self._max_jump_ns
        )

    def _set_late_aside(
        self, batch: MicroBatch, max_times: DataFrame | None
    ) -> DataFrame:
        df = batch.rows
        df = (
            df.withColumn("clock_ns", col("ts_ns"))
            if max_times is None
            else lookup(df, max_times, "room")
        )
        if self._by_arrival:
            timeline = Timeline.of(df, "room", "seq", like=batch.rows)
            df = batch.keep(
                timeline.scan(clock_ns=running_max(greatest("clock_ns", "ts_ns"))).rows
            )
        with_lag = df.select(
            *batch.rows.columns,
            (greatest("clock_ns", "ts_ns") - col("ts_ns")).alias("lag_ns"),
        )
        late = with_lag.where(col("lag_ns") > self._lateness_ns)
        if late_count := late.count():
            log.warning(
                "%d rows came too late to count; they are kept in %s",
                late_count,
                self.late.folder.path,
            )
        if late_count or not self.late.exists():
            self.late.append(late, batch.token, {"late_rows": late_count})
        return with_lag.where(col("lag_ns") <= self._lateness_ns).drop("lag_ns")


class SessionTracker(RoomEventTimeOperator):
    """Writes closed typing sessions to ``settled``. State is one row per open session and none for idle authors."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta,
        lateness: timedelta = DEFAULT_ALLOWED_LATENESS,
        by_arrival: bool = False,
        max_jump: timedelta | None = None,
    ):
        super().__init__(spark, folder, lateness, by_arrival, max_jump)
        self.settled = AppendTable(spark, f"{folder}/settled")
        self._timeout = timeout

    def admit(self, df: DataFrame) -> DataFrame:
        return build_typing_runs(df)

    def settle(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        is_before_watermark = col("ts_ns") < col(_WATERMARK_COL)
        sessions = batch.keep(
            merge_runs(df.where(is_before_watermark), AUTHOR, self._timeout)
        )
        is_open = col("stopped_ns").isNull() & (
            col("ts_ns") + to_nanos(self._timeout) >= col(_WATERMARK_COL)
        )
        self.settled.append(
            summarise_sessions(sessions.where(~is_open), timeout=self._timeout),
            batch.token,
        )
        return df.where(~is_before_watermark).unionByName(
            sessions.where(is_open).drop("stopped_ns")
        )

    def read(self) -> DataFrame:
        """Return the closed sessions, plus the open ones finalised as if the stream ended now."""
        open_sessions = merge_runs(self.held.read(), AUTHOR, self._timeout)
        return self.settled.read().unionByName(
            summarise_sessions(open_sessions, timeout=self._timeout)
        )


class DraftPublisher(RoomEventTimeOperator):
    """Applies `assign_draft_ids` and publishes to the ``drafts`` and ``messages`` topics.

    The ``authors`` table stores each author's draft context between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        quiet_period: timedelta = QUIET_PERIOD,
        lateness: timedelta = DEFAULT_ALLOWED_LATENESS,
        max_jump: timedelta | None = None,
    ):
        super().__init__(spark, folder, lateness, max_jump=max_jump)
        self.topics = {
            name: TopicFolder(spark, f"{folder}/{name}") for name in (DRAFTS, MESSAGES)
        }
        self.authors = KeyedTable(spark, f"{folder}/authors", AUTHOR, PUBLISHED_SCHEMA)
        self._quiet = quiet_period

    def settle(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        is_final = col("ts_ns") + to_nanos(self._quiet) < col(_WATERMARK_COL)
        author_state = self.authors.rows_for(df, before=batch.token)
        finalised = batch.keep(
            assign_draft_ids(df, self._quiet, author_state).where(is_final)
        )
        self._publish(batch, DRAFTS, published(finalised))
        # Sent messages never change, so they are published immediately and never dropped as late.
        self._publish(batch, MESSAGES, batch.rows)
        self.authors.upsert(draft_contexts(finalised), batch.token)
        return df.where(~is_final)

    def read(self) -> DataFrame:
        """Return all published records, plus the pending edits finalised as if the stream ended now."""
        pending = published(
            assign_draft_ids(self.held.read(), self._quiet, self.authors.read())
        )
        messages = (
            self.topics[DRAFTS]
            .read()
            .union(self.topics[MESSAGES].read())
            .select("msg_value")
        )
        decoded = decode_records(messages, PUBLISHED_SCHEMA).drop("msg_value")
        return decoded.unionByName(pending.where(col("topic") == DRAFTS))

    def _publish(self, batch: MicroBatch, topic: str, df: DataFrame) -> None:
        messages = encode_messages(df.where(col("topic") == topic), "room")
        self.topics[topic].publish(messages, ["ts_ns", "seq"], batch.token)
