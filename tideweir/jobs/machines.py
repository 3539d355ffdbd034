"""Jobs that poll and downsample factory machine readings and store them as time series points."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tideweir.functions.text import stable_uuid
from tideweir.functions.times import DAY, HOUR, MINUTE, utc_date, window_end
from tideweir.operators.downsampling import (
    coarsen_totals,
    downsample,
    window_progress,
    window_totals,
    with_event_time,
)
from tideweir.operators.keyed import latest_by_key
from tideweir.operators.messages import (
    decode_records,
    encode_messages,
    header,
    message_key,
)
from tideweir.operators.shaping import merge_topics
from tideweir.session import cached, overridden, spread
from tideweir.sinks.points import PointTable
from tideweir.sinks.tables import AppendTable, KeyedTable
from tideweir.sinks.topics import TopicFolder
from tideweir.sources.files import read_parquet, stream_files
from tideweir.sources.polling import MISSED_POLL, stream_polls
from tideweir.sources.schemas import MACHINE_FIELDS, MACHINE_READINGS, MACHINE_TAGS
from tideweir.sources.topics import stream_topic
from tideweir.streaming import stateful
from tideweir.streaming.managed_state import STATE_STORE_SETTINGS
from tideweir.streaming.progress import ProgressLog
from tideweir.streaming.runner import (
    RUN_ONCE,
    RUN_WITH_RETRIES,
    MicroBatch,
    RunOptions,
    run_with_schedule,
    run_per_backlog,
    run_stream,
    run_writer,
)

POLL_INTERVAL = timedelta(seconds=30)
DEFAULT_MEASUREMENT = "measurement1"
TIERS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

_POLLING = "polling"

log = logging.getLogger(__name__)


def select_valid_readings(readings: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return readings with a non-null machine ID and a parseable timestamp, keeping only the given ``fields``."""
    filtered = readings.where("machine_id IS NOT NULL").select(
        "machine_id", "seq", "time_recorded", *fields
    )
    return with_event_time(filtered).select("machine_id", "seq", "event_time", *fields)


def _read_stream(spark: SparkSession, source: str, options: RunOptions) -> DataFrame:
    return stream_files(spark, source, MACHINE_READINGS, options.files_per_batch)


def poll_measurement(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    interval: timedelta = POLL_INTERVAL,
    until: datetime | None = None,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Publish each reading in a measurement table once to the ``readings`` topic, keyed by machine.

    Poll times are epoch-aligned multiples of ``interval``, and the poll at T covers event times in
    ``[T - interval, T)``. Each batch runs all polls after the last completed one, up to ``until`` (default: now).
    Readings stored after their poll are written to ``late``. ``progress`` counts published and late readings.
    """
    checkpoint = f"{output}/{_POLLING}"
    polls = stream_polls(
        spark,
        source,
        MACHINE_READINGS,
        "time_recorded",
        interval,
        until=until,
        checkpoint=checkpoint,
    )
    readings = filter_valid_readings(polls).withColumn(
        "poll_time", window_end("event_time", interval)
    )
    return _publish_polls(
        readings.withColumnRenamed(MISSED_POLL, "is_late"), output, options
    )["published"]


def follow_measurement(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    interval: timedelta = POLL_INTERVAL,
    settle: timedelta = POLL_INTERVAL,
    until: datetime | None = None,
    options: RunOptions = RUN_WITH_RETRIES,
) -> dict[str, DataFrame]:
    """Incrementally poll a measurement table by its ``stored_at`` column while it is being written.

    Each poll publishes the readings for its own interval to the ``readings`` topic, keyed by machine. Readings from
    other intervals are written to ``late`` with all columns, and ``progress`` records both counts per run. Each
    poll is delayed by ``settle`` to let in-flight writes finish. Returns the 'published' and 'late' readings.
    """
    schema = f"{MACHINE_READINGS}, stored_at timestamp"
    checkpoint = f"{output}/{_POLLING}"
    rows = stream_polls(
        spark,
        source,
        schema,
        "stored_at",
        interval,
        settle=settle,
        until=until,
        checkpoint=checkpoint,
    )
    readings = filter_valid_readings(rows.drop(MISSED_POLL)).withColumn(
        "poll_time", window_end("stored_at", interval)
    )
    is_late = window_end("event_time", interval) != col("poll_time")
    return _publish_polls(readings.withColumn("is_late", is_late), output, options)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Apply the same filter as `select_valid_readings`, but keep all columns."""
    filtered = readings.where("machine_id IS NOT NULL")
    return with_event_time(
        filtered.withColumn("time_text", col("time_recorded")), "time_text"
    )


def _publish_polls(
    readings: DataFrame, output: str, options: RunOptions
) -> dict[str, DataFrame]:
    spark = readings.sparkSession
    schema = readings.drop("is_late", "time_recorded").schema
    topic = TopicFolder(spark, f"{output}/readings")
    late = AppendTable(spark, f"{output}/late", readings.drop("is_late").schema)
    progress = ProgressLog(spark, f"{output}/progress", options.milestone)

    def publish_batch(batch: MicroBatch) -> None:
        on_time = spread(batch.rows.where("NOT is_late").select(*schema.names))
        messages = encode_messages(
            on_time, "machine_id", headers={"uuid": stable_uuid("machine_id", "seq")}
        )
        if batch.counts["published"]:
            topic.publish(messages, "seq", batch.token)
        if batch.counts["late"]:
            late.append(batch.rows.where("is_late"), batch.token)

    counted = progress.counted(
        progress.counted(readings, "published", ~col("is_late")), "late", col("is_late")
    )
    run_stream(counted, publish_batch, f"{output}/{_POLLING}", options, progress)
    log.info(
        "this run published %(published)d readings and set %(late)d aside as late",
        progress.this_run,
    )
    metadata = [message_key().alias("message_key"), header("uuid").alias("uuid")]
    return {
        "published": decode_records(topic.read(), schema).select(
            *schema.names, *metadata
        ),
        "late": late.read(),
    }


def _publish_closed_windows(
    batch: MicroBatch,
    output: str,
    topic: TopicFolder,
    field: str,
    *,
    lateness: timedelta,
    own_clocks: bool,
    max_jump: timedelta | None = None,
) -> DataFrame:
    """Publish and return the means of windows closed by this batch. Append totals of late readings to ``late``."""
    closed, late = stateful.close_windows(
        batch,
        batch.rows,
        "machine_id",
        lateness,
        own_clocks=own_clocks,
        max_jump=max_jump,
    )
    if late is not None and (late_count := late.agg(F.sum("readings")).first()[0]):
        log.warning(
            "%d readings came after their window had closed; their totals are in %s/late",
            late_count,
            output,
        )
        AppendTable(topic.spark, f"{output}/late").append(
            late, batch.token, {"late_readings": late_count}
        )
    means = _with_mean(closed, field).select("machine_id", "time", field)
    topic.publish(
        encode_messages(means, "machine_id"), ["time", "machine_id"], batch.token
    )
    return means


def downsample_to_points(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    field: str = "temperature",
    window: timedelta = MINUTE,
    lateness: timedelta = timedelta(0),
    max_jump: timedelta | None = None,
    measurement: str = DEFAULT_MEASUREMENT,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Average a field per machine and window, writing to the ``downsampled`` topic and the ``points`` table.

    Each window is published once, after the whole backlog has been read and the latest event time across all
    machines is ``lateness`` past its end. Readings that arrive after that are aggregated in ``late``.
    If a machine's event time jumps by more than ``max_jump``, it closes no windows until a second machine catches up.
    """
    topic = TopicFolder(spark, f"{output}/downsampled")
    points = PointTable(spark, f"{output}/points")

    def write_batch(batch: MicroBatch) -> None:
        means = _publish_closed_windows(
            batch,
            output,
            topic,
            field,
            lateness=lateness,
            own_clocks=False,
            max_jump=max_jump,
        )
        points.write_points(means, measurement, ["machine_id"], [field], batch.token)

    readings = select_valid_readings(
        _read_stream(spark, source, options), [field]
    ).drop("seq")
    aggregate = partial(window_progress, key="machine_id", field=field, every=window)
    run_per_backlog(readings, write_batch, f"{output}/checkpoint", options, aggregate)
    return points.read_points()


def downsample_live(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    fields: Sequence[str] = MACHINE_FIELDS,
    window: timedelta = MINUTE,
    lateness: timedelta = timedelta(0),
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Average fields per machine and window in one streaming query, appending closed windows to ``windows``.

    The output is partitioned by date. Open windows stay in Spark's state store until the watermark closes them,
    once any reading is ``lateness`` past their end. Late readings are dropped and appear only in the query's progress
    reports; `downsample_to_points` keeps their totals. Each batch reads all pending files, so file order within the
    backlog cannot make a reading late.
    """
    if options.files_per_batch is not None:
        raise ValueError(
            "files wait in no order of time, so cutting them into batches would drop readings as late"
        )
    readings = select_valid_readings(_read_stream(spark, source, options), fields)
    means = downsample(readings, "machine_id", fields, window, lateness).withColumn(
        "date", utc_date("time")
    )
    writer = (
        means.writeStream.format("parquet")
        .partitionBy("date")
        .option("path", f"{output}/windows")
    )
    with overridden(spark, STATE_STORE_SETTINGS):
        run_writer(spark, writer, f"{output}/checkpoint", options)
    return spark.read.schema(means.schema).parquet(f"{output}/windows").drop("date")


def downsample_topic(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    topic: str = "readings",
    field: str = "temperature",
    window: timedelta = MINUTE,
    lateness: timedelta = timedelta(0),
    measurement: str = DEFAULT_MEASUREMENT,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Downsample a topic of polled readings into the ``downsampled`` topic, then write the means to ``points``.

    Event time comes from the payload. Each machine has its own watermark, advanced only by non-null ``field`` values.
    """
    downsampled = TopicFolder(spark, f"{output}/downsampled")
    points = PointTable(spark, f"{output}/points")
    step_options = replace(options, every=None, attempts=1)

    def stream_records(path: str, topic_name: str, time_col: str) -> DataFrame:
        payloads = stream_topic(
            spark, path, topic_name, options.files_per_batch
        ).select("msg_value")
        schema = f"machine_id string, {time_col} timestamp, `{field}` double"
        return decode_records(payloads, schema).drop("msg_value").dropna()

    def publish_batch(batch: MicroBatch) -> None:
        _publish_closed_windows(
            batch, output, downsampled, field, lateness=lateness, own_clocks=True
        )

    def write_batch(batch: MicroBatch) -> None:
        points.write_points(
            batch.rows, measurement, ["machine_id"], [field], batch.token
        )

    def run_pipeline() -> None:
        aggregate = partial(
            window_progress, key="machine_id", field=field, every=window
        )
        run_per_backlog(
            stream_records(source, topic, "event_time"),
            publish_batch,
            f"{output}/checkpoint",
            step_options,
            aggregate,
        )
        run_stream(
            stream_records(downsampled.folder.path, downsampled.name, "time"),
            write_batch,
            f"{output}/storing",
            step_options,
        )

    run_with_schedule(run_pipeline, options)
    return points.read_points()


def poll_and_downsample(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    interval: timedelta = POLL_INTERVAL,
    until: datetime | None = None,
    field: str = "temperature",
    window: timedelta = MINUTE,
    measurement: str = DEFAULT_MEASUREMENT,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Poll a measurement table into ``readings``, downsample into ``downsampled``, and write the means to ``points``.

    Runs `poll_measurement` followed by `downsample_topic`. Each step is checkpointed independently, so the two
    can also run as separate applications.
    """
    step_options = replace(options, every=None, attempts=1)

    def run_pipeline() -> None:
        poll_measurement(
            spark, source, output, interval=interval, until=until, options=step_options
        )
        downsample_topic(
            spark,
            f"{output}/readings",
            output,
            field=field,
            window=window,
            measurement=measurement,
            options=step_options,
        )

    run_with_schedule(run_pipeline, options)
    return PointTable(spark, f"{output}/points").read_points()


def downsample_open_windows(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    field: str = "temperature",
    window: timedelta = MINUTE,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Incrementally update the mean of every window, including open ones, in the keyed table ``windows``.

    Each batch merges its counts and sums into the stored aggregates, so late readings are never dropped and
    executors hold no state. Only the affected date partitions are read.
    """
    keys = ["date", "machine_id", "time"]
    windows = KeyedTable(spark, f"{output}/windows", keys, divided_by="date")

    def merge_totals(df: DataFrame) -> DataFrame:
        return _with_mean(
            df.groupBy(*keys).agg(
                *[F.sum(name).alias(name) for name in ("readings", "total")]
            ),
            field,
        )

    def merge_batch(batch: MicroBatch) -> None:
        totals = window_totals(batch.rows, "machine_id", field, window).withColumn(
            "date", utc_date("time")
        )
        windows.merge(_with_mean(totals, field), merge_totals, batch.token)

    readings = select_valid_readings(
        _read_stream(spark, source, options), [field]
    ).drop("seq")
    run_stream(readings, merge_batch, f"{output}/checkpoint", options)
    return windows.read().drop("date", "total")


def downsample_strictly(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    field: str = "temperature",
    window: timedelta = MINUTE,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Downsample into ``windows`` using per-machine watermarks, and count late readings in ``dropped``."""
    windows_table = AppendTable(spark, f"{output}/windows")
    dropped_table = AppendTable(spark, f"{output}/dropped")

    def close_windows(batch: MicroBatch) -> None:
        readings = select_valid_readings(batch.rows, [field])
        closed, dropped = stateful.downsample_without_grace_period(
            batch, readings, "machine_id", "seq", field, window
        )
        windows_table.append(closed, batch.token)
        dropped_table.append(dropped, batch.token)

    raw_readings = _read_stream(spark, source, options).select(
        "machine_id", "seq", "time_recorded", field
    )
    run_stream(raw_readings, close_windows, f"{output}/checkpoint", options)
    return windows_table.read()


def keep_latest_readings(
    spark: SparkSession, source: str, output: str, *, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Upsert each machine's latest reading into ``latest``. A late reading never overwrites a newer one."""
    latest = KeyedTable(spark, f"{output}/latest", "machine_id")

    def get_latest_readings(readings: DataFrame) -> DataFrame:
        return latest_by_key(readings, "machine_id", ["event_time", "seq"])

    def merge_batch(batch: MicroBatch) -> None:
        latest.merge(batch.rows, get_latest_readings, batch.token)

    run_stream(
        select_valid_readings(_read_stream(spark, source, options), MACHINE_FIELDS),
        merge_batch,
        f"{output}/checkpoint",
        options,
    )
    return latest.read()


def store_points(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    measurement: str = DEFAULT_MEASUREMENT,
    tags: Sequence[str] = MACHINE_TAGS,
    fields: Sequence[str] = MACHINE_FIELDS,
) -> DataFrame:
    """Write readings to the ``points`` table, merging those with the same tags and timestamp."""
    points = PointTable(spark, f"{output}/points")
    readings = with_event_time(read_parquet(spark, source, MACHINE_READINGS))
    points.write_points(
        readings.withColumnRenamed("event_time", "time"), measurement, tags, fields
    )
    return points.read_points()


def store_rollup_tiers(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    field: str = "temperature",
    tiers: Mapping[str, timedelta] = TIERS,
) -> DataFrame:
    """Write a field's means at several window durations to ``points``, as measurements named ``<field>_<tier>``.

    The source is read once. Each tier is rolled up from the next finer tier and must be a multiple of its duration.
    """
    points = PointTable(spark, f"{output}/points")
    readings = select_valid_readings(
        read_parquet(spark, source, MACHINE_READINGS), [field]
    )
    tier_names = sorted(tiers, key=tiers.get)
    totals = {
        tier_names[0]: window_totals(
            readings, "machine_id", field, tiers[tier_names[0]]
        )
    }
    with ExitStack() as caches:
        for finer, coarser in pairwise(tier_names):
            if tiers[coarser] % tiers[finer]:
                raise ValueError(
                    f"the tier {coarser!r} is not a multiple of the tier {finer!r}"
                )
            totals[coarser] = coarsen_totals(
                caches.enter_context(cached(totals[finer])),
                "machine_id",
                tiers[coarser],
            )
        means = _with_mean(merge_topics(totals, "tier"), field)
        points.write_points(
            means,
            concat(lit(f"{field}_"), "tier"),
            ["machine_id", "tier"],
            ["readings", field],
        )
    return points.read_points()


def _with_mean(totals: DataFrame, field: str) -> DataFrame:
    return totals.withColumn(field, col("total") / col("readings"))
