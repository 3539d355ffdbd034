"""Jobs for processing GPS points, which arrive in ``point_id`` order."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tideweir.functions.geo import KM_PER_UNIT
from tideweir.operators.messages import encode_messages
from tideweir.operators.shaping import key_by
from tideweir.sinks.catalog import BUCKETS, BucketedTable
from tideweir.sinks.tables import AppendTable, KeyedTable
from tideweir.sinks.topics import TopicFolder
from tideweir.sources.files import stream_files
from tideweir.sources.schemas import TRACK_POINTS
from tideweir.streaming import stateful
from tideweir.streaming.runner import RUN_ONCE, MicroBatch, RunOptions, run_stream

STREAM_PREFIX = "device_"

_TOTALS_SCHEMA = "track_id bigint, distance double, unit string"
_INITIAL_RUN_CONFIG = {"unit": "km", "checkpoint": "checkpoint"}


def _read_stream(
    spark: SparkSession, source: str, file_format: str, options: RunOptions
) -> DataFrame:
    return stream_files(
        spark, source, TRACK_POINTS, options.files_per_batch, file_format
    ).drop("time_text")


def _open_totals_table(spark: SparkSession, base_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{base_path}/totals", "track_id", _TOTALS_SCHEMA)


def _compute_distances(batch: MicroBatch, unit: str) -> DataFrame:
    distances = stateful.compute_cumulative_distance(
        batch, batch.keep(batch.rows), "track_id", "point_id", unit
    )
    return key_by(distances, "track_id", STREAM_PREFIX)


def _accumulate_distances(
    points: DataFrame,
    output: str,
    totals: KeyedTable,
    run_config: dict[str, str],
    options: RunOptions,
) -> None:
    topic = TopicFolder(points.sparkSession, f"{output}/distances")

    def process_batch(batch: MicroBatch) -> None:
        distances = _compute_distances(batch, run_config["unit"]).withColumn(
            "unit", lit(run_config["unit"])
        )
        topic.publish(encode_messages(distances, "stream_id"), "point_id", batch.token)
        totals.upsert(
            distances.groupBy("track_id", "unit").agg(
                F.max("distance").alias("distance")
            ),
            batch.token,
            run_config,
        )

    run_stream(points, process_batch, f"{output}/{run_config['checkpoint']}", options)


def total_distances(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    file_format: str = "csv",
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Publish each device's cumulative distance to the ``distances`` topic and upsert the latest into ``totals``.

    Distances are in kilometres until `replay_distances` changes the unit; the job then resumes from
    the replay's checkpoint.
    """
    totals = _open_totals_table(spark, output)
    _accumulate_distances(
        _read_stream(spark, source, file_format, options),
        output,
        totals,
        totals.notes() or _INITIAL_RUN_CONFIG,
        options,
    )
    return totals.read()


def replay_distances(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    unit: str = "miles",
    file_format: str = "csv",
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Update ``totals``, then recompute it in another unit from the earliest retained point.

    The replay uses a new checkpoint and a staging table, which atomically replaces ``totals`` once it has
    caught up, so readers never see mixed units. Returns the new totals with a ``previous_km`` column.
    """
    options = replace(options, every=None)
    previous_totals = total_distances(
        spark, source, output, file_format=file_format, options=options
    )
    totals = _open_totals_table(spark, output)
    replay_dir = f"replays/{uuid.uuid4().hex}"
    previous_km = (
        col("distance") * KM_PER_UNIT[(totals.notes() or _INITIAL_RUN_CONFIG)["unit"]]
    )

    replay_totals = _open_totals_table(spark, f"{output}/{replay_dir}")
    run_config = {"unit": unit, "checkpoint": f"{replay_dir}/checkpoint"}
    _accumulate_distances(
        _read_stream(spark, source, file_format, options),
        output,
        replay_totals,
        run_config,
        options,
    )
    totals.replace(replay_totals.read(), notes=run_config)
    return totals.read().join(
        previous_totals.select("track_id", previous_km.alias("previous_km")),
        "track_id",
        "left",
    )


def keep_distance_table(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    table: str = "dist_calc",
    statement: str | None = None,
    buckets: int = BUCKETS,
    file_format: str = "csv",
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Upsert each track's distance in kilometres into the catalog ``table``, stored at ``{output}/{table}``.

    If a SQL ``statement`` is given, it runs after every batch and its result is appended to a per-statement
    table under ``answers``. Returns the statement's current result, or the table if there is no statement.
    """
    totals = BucketedTable(
        spark,
        table,
        f"{output}/{table}",
        "track_id",
        "track_id bigint, distance double",
        buckets,
    )
    query_results = AppendTable(
        spark,
        f"{output}/answers/{hashlib.sha256(str(statement).encode()).hexdigest()[:16]}",
    )

    def process_batch(batch: MicroBatch) -> None:
        totals.upsert(
            _compute_distances(batch, "km")
            .groupBy("track_id")
            .agg(F.max("distance").alias("distance")),
            batch.token,
        )
        if statement:
            query_results.append(
                spark.sql(statement).withColumn("load_no", lit(totals.version())),
                batch.token,
            )

    run_stream(
        _read_stream(spark, source, file_format, options),
        process_batch,
        f"{output}/{table}-checkpoint",
        options,
    )
    return spark.sql(statement) if statement else spark.table(table)


def running_distances(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    file_format: str = "csv",
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Append each incoming point's cumulative distance in kilometres to the ``running`` table."""
    table = AppendTable(spark, f"{output}/running")

    def process_batch(batch: MicroBatch) -> None:
        distances = _compute_distances(batch, "km").withColumnRenamed(
            "distance", "distance_km"
        )
        table.append(
            distances.select("point_id", "stream_id", "distance_km"), batch.token
        )

    run_stream(
        _read_stream(spark, source, file_format, options),
        process_batch,
        f"{output}/checkpoint",
        options,
    )
    return table.read()


def buffer_points(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: int = 5,
    file_format: str = "csv",
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Buffer each device's point IDs into frames of ``size`` and append only full frames to the ``frames`` table."""
    frames = AppendTable(spark, f"{output}/frames")
    points = (
        _read_stream(spark, source, file_format, options)
        .where("track_id IS NOT NULL")
        .select("track_id", "point_id")
    )

    def process_batch(batch: MicroBatch) -> None:
        full_frames = stateful.count_frames(
            batch, batch.rows, "track_id", order="point_id", value="point_id", size=size
        )
        keyed_frames = key_by(full_frames, "track_id", STREAM_PREFIX).withColumnRenamed(
            "values", "point_ids"
        )
        frames.append(
            keyed_frames.select("stream_id", "frame_no", "point_ids"), batch.token
        )

    run_stream(points, process_batch, f"{output}/checkpoint", options)
    return frames.read()
