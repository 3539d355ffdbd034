"""Jobs that process vehicle counts from traffic cameras. Input is expected to arrive in ``seq`` order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, inline_outer, lit

from tideweir.functions.times import DAY
from tideweir.operators.keyed_functions import KeyedFunction
from tideweir.operators.maxima import clean_counts, fleet_totals, high_water_marks
from tideweir.operators.peaks import make_peak_change_detector, make_peak_tracker
from tideweir.session import overridden
from tideweir.sinks.tables import AppendTable, KeyedTable
from tideweir.sources.files import read_parquet, stream_files
from tideweir.sources.schemas import CAMERA_COUNTS
from tideweir.streaming import managed_state, stateful
from tideweir.streaming.managed_state import (
    STATE_STORE_SETTINGS,
    StatefulFunction,
    saved_state,
)
from tideweir.streaming.runner import (
    RUN_ONCE,
    MicroBatch,
    RunOptions,
    run_stream,
    run_writer,
)

FLEET_STREAM = "aggregated_data"


def _read_stream(spark: SparkSession, source: str, options: RunOptions) -> DataFrame:
    return stream_files(spark, source, CAMERA_COUNTS, options.files_per_batch)


def _update_fleet_totals(batch: MicroBatch, totals: KeyedTable) -> None:
    max_counts = batch.state("high_water_marks", "stream_id")
    max_counts.merge(
        batch.rows, lambda frames: high_water_marks(frames, "stream_id"), batch.token
    )
    totals.replace(
        fleet_totals(max_counts.read()).select(
            lit(FLEET_STREAM).alias("stream_id"), "*"
        ),
        batch.token,
    )


def watch_traffic(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    span: timedelta = DAY,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Append each change in a camera's rolling maximum to ``maxima`` and update ``fleet_totals``."""
    maxima = AppendTable(spark, f"{output}/maxima")
    totals = KeyedTable(spark, f"{output}/fleet_totals", "stream_id")

    def process_batch(batch: MicroBatch) -> None:
        frames = clean_counts(batch.rows, ["vehicles"]).select(
            "seq", "stream_id", "ts_ns", "vehicles"
        )
        maxima.append(
            stateful.apply_per_key(
                batch, frames, "stream_id", "seq", make_peak_change_detector(span)
            ),
            batch.token,
        )
        _update_fleet_totals(batch, totals)

    run_stream(
        _read_stream(spark, source, options),
        process_batch,
        f"{output}/checkpoint",
        options,
    )
    return maxima.read()


def keep_fleet_totals(
    spark: SparkSession, source: str, output: str, *, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Maintain the single-row ``fleet_totals`` table: the sum of per-camera maximum counts for each class."""
    totals = KeyedTable(spark, f"{output}/fleet_totals", "stream_id")
    frames = _read_stream(spark, source, options).drop("seq", "ts_ns", "vehicles")
    run_stream(
        frames,
        lambda batch: _update_fleet_totals(batch, totals),
        f"{output}/checkpoint",
        options,
    )
    return totals.read()


def apply_per_camera(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    function: KeyedFunction,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Apply a user-defined stateful function to each camera's frames and append its output to ``results``."""
    results = AppendTable(spark, f"{output}/results", function.result_schema)

    def process_batch(batch: MicroBatch) -> None:
        results.append(
            stateful.apply_per_key(batch, batch.rows, "stream_id", "seq", function),
            batch.token,
        )

    run_stream(
        _read_stream(spark, source, options),
        process_batch,
        f"{output}/checkpoint",
        options,
    )
    return results.read()


def keep_camera_state(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    function: StatefulFunction,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Apply a user-defined function to each camera's frames, storing its state variables in ``checkpoint``.

    Output is written exactly once to the plain Parquet directory ``results``. Read the state with `saved_state`.
    """
    results = managed_state.apply_per_key(
        _read_stream(spark, source, options), "stream_id", "seq", function
    )
    writer = results.writeStream.format("parquet").option("path", f"{output}/results")
    with overridden(spark, STATE_STORE_SETTINGS):
        run_writer(spark, writer, f"{output}/checkpoint", options)
    return read_parquet(spark, f"{output}/results", function.result_schema)


def export_peak_state(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    span: timedelta = DAY,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Write each change in a camera's rolling maximum to ``results``, then return `saved_peaks`."""
    keep_camera_state(
        spark, source, output, function=make_peak_tracker(span), options=options
    )
    return saved_peaks(spark, output)


def saved_peaks(spark: SparkSession, output: str) -> DataFrame:
    """Return the counts retained in each camera's state, using only the checkpoint of `export_peak_state`.

    A count with no retained entries is reported as 0, timestamped with the camera's ``clock`` state.
    """
    checkpoint = f"{output}/checkpoint"
    state_df = saved_state(spark, checkpoint, "peaks").toDF(
        "stream_id", "count_name", "held"
    )
    for name in ("clock", "last_max", "changes"):
        state_df = state_df.join(
            saved_state(spark, checkpoint, name).toDF("stream_id", name), "stream_id"
        )
    peaks_df = state_df.select(
        "stream_id", "count_name", inline_outer("held"), "last_max", "changes", "clock"
    )
    return (
        peaks_df.withColumn("ts_ns", coalesce("ts_ns", "clock"))
        .fillna({"value": 0.0})
        .drop("clock")
    )
