"""Streaming chat results that are updated incrementally as rows arrive, so no row is dropped as late.

A batch reads back only the time ranges that its rows can affect, runs the regular batch operators on them,
and upserts the results, which are partitioned by hour. A late row therefore recomputes only its own time range
and hour, however old it is, and a row with a bad timestamp does not affect the others. Where the results alone
are not enough to recompute from, the input is also appended to the ``events`` table, sorted by time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, explode, inline, lit, sequence

from tideweir.functions.columns import ColumnOrName, Names, to_column, to_name_list
from tideweir.functions.numbers import floor_to_multiple, floor_div
from tideweir.functions.times import (
    HOUR,
    MINUTE,
    from_epoch,
    to_nanos,
    to_epoch,
    utc_date,
)
from tideweir.operators.chat import AUTHOR, MESSAGE_KEY, attach_sentiment
from tideweir.operators.drafts import QUIET_PERIOD, merge_bursts
from tideweir.operators.frames import FRAME_SPAN, pack_frames
from tideweir.operators.keyed import lookup
from tideweir.operators.typing_activity import (
    TYPING_TIMEOUT,
    mood_panel,
    aggregate_session_moods,
    build_typing_spans,
    sample_active_typists,
)
from tideweir.sinks.tables import AppendTable, KeyedTable
from tideweir.streaming.runner import MicroBatch

_IS_VERDICT_COL = "is_verdict"
_MAX_TIME_RANGES = 16
_TIME_BUCKET_NS = to_nanos(MINUTE)


def union_chat_and_verdicts(chat: DataFrame, chat_verdicts: DataFrame) -> DataFrame:
    """Union chat events and verdicts into the single input stream of `SentimentMatcher` and `MoodPanel`."""
    flagged_verdicts = chat_verdicts.withColumn(_IS_VERDICT_COL, lit(True))
    return chat.withColumn(_IS_VERDICT_COL, lit(False)).unionByName(
        flagged_verdicts, allowMissingColumns=True
    )


def _nanos_to_date(nanoseconds: ColumnOrName) -> Column:
    return utc_date(from_epoch(nanoseconds, "ns"))


def _nanos_to_epoch_hour(nanoseconds: ColumnOrName) -> Column:
    return floor_div(nanoseconds, to_nanos(HOUR))


@dataclass(frozen=True)
class TimeRanges:
    """A few inclusive ranges of epoch nanoseconds, used as literals so that filters push down to the Parquet scan."""

    ranges: list[tuple[int, int]]

    @classmethod
    def around(cls, df: DataFrame, time_col: str, duration_ns: int = 1) -> TimeRanges:
        """Build ranges covering ``duration_ns`` from each row's ``time_col``, split at the widest gaps between hours."""
        hour_bounds = sorted(
            df.groupBy(_nanos_to_epoch_hour(time_col))
            .agg(F.min(time_col), F.max(time_col) + (duration_ns - 1))
            .collect()
        )
        split_indices = sorted(
            range(1, len(hour_bounds)),
            key=lambda i: hour_bounds[i - 1][2] - hour_bounds[i][1],
        )[: _MAX_TIME_RANGES - 1]
        starts = sorted([0, *split_indices]) if hour_bounds else []
        return cls(
            [
                (hour_bounds[start][1], hour_bounds[end - 1][2])
                for start, end in zip(starts, [*starts[1:], len(hour_bounds)])
            ]
        )

    def touch(self, start_col: str, end_col: str) -> Column:
        """Return a predicate for rows whose interval overlaps any of these ranges."""
        return self._any(
            [
                (col(start_col) <= upper) & (col(end_col) >= lower)
                for lower, upper in self.ranges
            ]
        )

    def in_dates(self) -> Column:
        return self._any(
            [
                col("date").between(*[_nanos_to_date(lit(bound)) for bound in bounds])
                for bounds in self.ranges
            ]
        )

    def in_hours(self, later_by: int) -> Column:
        hour_ranges = [
            (lower // to_nanos(HOUR), (upper + later_by) // to_nanos(HOUR))
            for lower, upper in self.ranges
        ]
        return self._any([col("hour").between(*bounds) for bounds in hour_ranges])

    @staticmethod
    def _any(conditions: list[Column]) -> Column:
        return reduce(or_, conditions, lit(False))


class EventLog(AppendTable):
    """An append-only table of events, partitioned by date and sorted by ``ts_ns``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by="date")

    def add(self, batch: MicroBatch) -> None:
        events = batch.rows.withColumn("date", _nanos_to_date("ts_ns")).hint(
            "rebalance", "date"
        )
        self.append(events.sortWithinPartitions("date", "ts_ns"), batch.token)

    def during(self, time_ranges: TimeRanges) -> DataFrame:
        return (
            self.read()
            .where(time_ranges.in_dates())
            .where(time_ranges.touch("ts_ns", "ts_ns"))
        )


class FramePacker:
    """Applies `pack_frames` to a stream and upserts into ``frames``.

    Each frame stores its ``seqs`` so that rows arriving later can be merged in order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Names,
        array_columns: Mapping[str, str],
        span: timedelta = FRAME_SPAN,
    ):
        self._key = to_name_list(key)
        self._arrays = {**array_columns, "seqs": "seq"}
        self._span = span
        self.frames = KeyedTable(
            spark,
            f"{folder}/frames",
            ["hour", *self._key, "frame_start_ns"],
            divided_by="hour",
        )

    def __call__(self, batch: MicroBatch) -> None:
        array_columns = {"timestamps": "ts_ns", **self._arrays}
        frame_start = floor_to_multiple("ts_ns", to_nanos(self._span))
        df = batch.rows.select(*self._key, *array_columns.values())
        affected_frames = df.withColumns(
            {"frame_start_ns": frame_start, "hour": _nanos_to_epoch_hour(frame_start)}
        )
        if (
            stored := self.frames.rows_for(affected_frames, before=batch.token)
        ) is not None:
            df = df.union(stored.select(*self._key, inline(arrays_zip(*array_columns))))
        frames = pack_frames(df, self._key, self._arrays, self._span)
        self.frames.upsert(
            frames.withColumn("hour", _nanos_to_epoch_hour("frame_start_ns")),
            batch.token,
        )


class BurstMerger:
    """Applies `merge_bursts` to a stream of `edits_to_bursts` rows and upserts into ``bursts``.

    Only the last edit of each burst is stored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, quiet_period: timedelta = QUIET_PERIOD
    ):
        self.bursts = KeyedTable(
            spark, f"{folder}/bursts", ["hour", "seq"], divided_by="hour"
        )
        self._quiet = quiet_period

    def __call__(self, batch: MicroBatch) -> None:
        max_duration_ns = self.bursts.notes(before=batch.token).get("longest_ns")
        affected_bursts = (
            None
            if max_duration_ns is None
            else batch.keep(self._stored_near(batch, max_duration_ns))
        )
        partial_bursts = (
            batch.rows
            if affected_bursts is None
            else batch.rows.unionByName(affected_bursts.drop("hour"))
        )
        bursts = batch.keep(
            merge_bursts(partial_bursts, self._quiet).withColumn(
                "hour", _nanos_to_epoch_hour("ts_ns")
            )
        )
        max_duration_ns = max(
            max_duration_ns or 0,
            bursts.agg(F.max(col("ts_ns") - col("first_ts_ns"))).first()[0] or 0,
        )
        self.bursts.upsert(
            bursts, batch.token, {"longest_ns": max_duration_ns}, remove=affected_bursts
        )

    def _stored_near(self, batch: MicroBatch, max_duration_ns: int) -> DataFrame:
        """Return the stored bursts of the batch's authors that its edits may merge with.

        ``max_duration_ns`` is an upper bound on the duration of a stored burst.
        """
        edits = batch.keep(batch.rows)
        quiet_ns = to_nanos(self._quiet)
        time_ranges = TimeRanges.around(
            edits.withColumn("ts_ns", col("ts_ns") - quiet_ns),
            "ts_ns",
            2 * quiet_ns + 1,
        )
        stored = self.bursts.read(before=batch.token).where(
            time_ranges.in_hours(later_by=max_duration_ns)
        )
        return _filter_by_time_buckets(
            stored.where(time_ranges.touch("first_ts_ns", "ts_ns")),
            edits.select(*AUTHOR).distinct(),
        )


class SentimentMatcher:
    """Applies `attach_sentiment` to streamed messages and verdicts and upserts into ``messages``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.events = EventLog(spark, f"{folder}/events")
        self.messages = KeyedTable(
            spark, f"{folder}/messages", ["hour", *MESSAGE_KEY], divided_by="hour"
        )

    def __call__(self, batch: MicroBatch) -> None:
        self.events.add(batch)
        events = self.events.read()
        if self.messages.is_written():
            keys = batch.keep(batch.rows.select(*MESSAGE_KEY).distinct())
            events = lookup(
                self.events.during(TimeRanges.around(keys, "ts_ns")),
                keys,
                MESSAGE_KEY,
                "left_semi",
            )
        messages = events.where(~col(_IS_VERDICT_COL)).select(
            "seq", *MESSAGE_KEY, "chat_message"
        )
        matched = attach_sentiment(messages, events.where(_IS_VERDICT_COL))
        self.messages.upsert(
            matched.withColumn("hour", _nanos_to_epoch_hour("ts_ns")), batch.token
        )


class MoodPanel:
    """Incrementally maintains `mood_panel` in ``panel`` and `aggregate_session_moods` in ``sessions``.

    Time is divided into one-minute buckets (the ``slot`` column). A new row can only change its author's sessions
    that overlap the buckets from its timestamp to one timeout later. The panel is recomputed for the buckets of
    those sessions, which also requires the room's other sessions in these buckets, each read from its start.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = TYPING_TIMEOUT
    ):
        self.events = EventLog(spark, f"{folder}/events")
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", ["hour", "first_seq"], divided_by="hour"
        )
        self.panel = KeyedTable(
            spark, f"{folder}/panel", ["hour", "room", "slot"], divided_by="hour"
        )
        self._timeout = timeout

    def __call__(self, batch: MicroBatch) -> None:
        self.events.add(batch)
        max_duration_ns = self.sessions.notes(before=batch.token).get("longest_ns")
        if max_duration_ns is None:
            panel, sessions = self._work_out(batch, self.events.read())
            affected_buckets = affected_sessions = None
        else:
            author_buckets = batch.keep(
                self._slots(batch.rows, "ts_ns", "ts_ns")
                .select(*AUTHOR, "slot")
                .distinct()
            )
            affected_sessions = batch.keep(
                self._stored_in(author_buckets, max_duration_ns, batch)
            )
            affected_buckets = batch.keep(
                self._with_slots_of(affected_sessions, author_buckets)
            )
            input_buckets = batch.keep(
                self._with_slots_of(
                    self._stored_in(affected_buckets, max_duration_ns, batch),
                    affected_buckets,
                )
            )
            events = self.events.during(
                TimeRanges.around(input_buckets, "slot", _TIME_BUCKET_NS)
            )
            panel, sessions = self._work_out(
                batch,
                _filter_by_time_buckets(
                    events.withColumn(
                        "slot", floor_to_multiple("ts_ns", _TIME_BUCKET_NS)
                    ),
                    input_buckets,
                ),
            )
            panel = _filter_by_time_buckets(panel, affected_buckets)
            sessions = _filter_overlapping_sessions(sessions, author_buckets)
            affected_buckets = affected_buckets.withColumn(
                "hour", _nanos_to_epoch_hour("slot")
            )
        sessions = batch.keep(sessions)
        max_duration_ns = max(
            max_duration_ns or 0,
            sessions.agg(F.max(col("end_ns") - col("start_ns"))).first()[0] or 0,
        )
        self.panel.upsert(panel, batch.token, remove=affected_buckets)
        self.sessions.upsert(
            sessions,
            batch.token,
            {"longest_ns": max_duration_ns},
            remove=affected_sessions,
        )

    def _work_out(
        self, batch: MicroBatch, events: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        sentiments = events.where(_IS_VERDICT_COL).select(
            "seq", *MESSAGE_KEY, "sentiment"
        )
        spans = batch.keep(
            build_typing_spans(
                events.where(~col(_IS_VERDICT_COL)), sentiments, self._timeout
            )
        )
        panel = mood_panel(sample_active_typists(spans)).withColumn(
            "slot", floor_to_multiple(to_epoch("at_time", "ns"), _TIME_BUCKET_NS)
        )
        return panel.withColumn(
            "hour", _nanos_to_epoch_hour("slot")
        ), aggregate_session_moods(spans).withColumn(
            "hour", _nanos_to_epoch_hour("end_ns")
        )

    def _stored_in(
        self, buckets: DataFrame, max_duration_ns: int, batch: MicroBatch
    ) -> DataFrame:
        """Return the sessions stored before this batch that overlap ``buckets``.

        ``max_duration_ns`` is an upper bound on the duration of a stored session.
        """
        time_ranges = TimeRanges.around(buckets, "slot", _TIME_BUCKET_NS)
        stored = self.sessions.read(before=batch.token).where(
            time_ranges.in_hours(later_by=max_duration_ns)
        )
        return _filter_overlapping_sessions(
            stored.where(time_ranges.touch("start_ns", "end_ns")), buckets
        )

    def _with_slots_of(self, sessions: DataFrame, buckets: DataFrame) -> DataFrame:
        session_buckets = self._slots(sessions, "start_ns", "end_ns").select(
            "room", "slot"
        )
        return session_buckets.union(buckets.select("room", "slot")).distinct()

    def _slots(self, df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return _explode_time_buckets(
            df, start_col, col(end_col) + to_nanos(self._timeout)
        )


def _explode_time_buckets(
    df: DataFrame, start_col: str, end_col: ColumnOrName
) -> DataFrame:
    """Explode to one row per bucket from ``start_col`` to ``end_col``. ``slot`` is the bucket start in nanoseconds."""
    return df.withColumn(
        "slot",
        explode(
            sequence(
                floor_to_multiple(start_col, _TIME_BUCKET_NS),
                to_column(end_col),
                lit(_TIME_BUCKET_NS),
            )
        ),
    )


def _filter_by_time_buckets(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup(df, keys, keys.columns, "left_semi")


def _filter_overlapping_sessions(sessions: DataFrame, buckets: DataFrame) -> DataFrame:
    return (
        _filter_by_time_buckets(
            _explode_time_buckets(sessions, "start_ns", "end_ns"), buckets
        )
        .drop("slot")
        .distinct()
    )
