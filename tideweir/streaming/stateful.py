"""Order-dependent stateful streaming operators.

``applyInPandasWithState`` would send all of a key's rows in a micro-batch to one Python process, and
a single skewed key may account for a third of a backlog. These functions instead run the batch
operator on each micro-batch, so hot keys are split as they are in batch jobs, and persist one small
row per key between batches in a state table inside the checkpoint.

Rows are processed in batch order, and by ``order`` within a batch. A replayed batch starts from the
state that preceded it, so it produces the same output. An operator used more than once in a stream
needs a distinct state ``name`` for each use.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tideweir.functions.columns import Names, to_name_list
from tideweir.functions.numbers import floor_div
from tideweir.functions.times import MINUTE, to_micros, window_end
from tideweir.operators import distance, episodes, keyed_functions, ordering
from tideweir.operators.clocks import advance_max_event_times
from tideweir.operators.keyed import latest_by_key, lookup
from tideweir.operators.ordering import IS_NEW, union_with_carried
from tideweir.operators.timeline import Timeline, overall_max, running_max
from tideweir.streaming.runner import MicroBatch


def add_sequence_numbers(
    batch: MicroBatch,
    df: DataFrame,
    order: Names,
    key: Names,
    *,
    into: str = "row_no",
    name: str = "sequence",
) -> DataFrame:
    """Add zero-based sequence numbers per key across batches. State holds the row count."""
    state = batch.state(name, key)
    prev_state_df = state.rows_for(df, before=batch.token)
    counts_df = union_with_carried(
        prev_state_df, df.select(*state.key, lit(1).alias("rows_before"))
    )
    state.upsert(
        counts_df.groupBy(*state.key).agg(F.sum("rows_before").alias("rows_before")),
        batch.token,
    )
    return ordering.with_sequence(df, order, key, into=into, carried=prev_state_df)


def running_mean(
    batch: MicroBatch,
    df: DataFrame,
    key: Names,
    order: Names,
    value: str,
    *,
    into: str,
    name: str = "running_mean",
) -> DataFrame:
    """Apply `ordering.running_mean` across batches. State holds the running total and count."""
    state = batch.state(name, key)
    prev_state_df = state.rows_for(df, before=batch.token)
    means_df = batch.keep(
        ordering.running_mean(df, key, order, value, into=into, carried=prev_state_df)
    )
    state.upsert(
        _get_last_values(means_df, key, order, ["running_total", "running_count"]),
        batch.token,
    )
    return means_df


def compute_cumulative_distance(
    batch: MicroBatch,
    points_df: DataFrame,
    key: Names,
    order: Names,
    unit: str = "km",
    *,
    name: str = "distance",
) -> DataFrame:
    """Return each valid point after a track's first, with its cumulative ``distance``.

    State holds the last position and the total distance.
    """
    state = batch.state(name, key)
    if state.notes().get("unit", unit) != unit:
        raise ValueError(
            f"this stream counts {state.notes()['unit']}; replay it to change the unit"
        )
    prev_state_df = state.rows_for(points_df, before=batch.token)
    distances_df = batch.keep(
        distance.cumulative_distance(points_df, key, order, unit, carried=prev_state_df)
    )
    state.upsert(
        _get_last_values(distances_df, key, order, [*distance.POSITION, "distance"]),
        batch.token,
        {"unit": unit},
    )
    return distances_df.where("distance IS NOT NULL")


def detect_episode_events(
    batch: MicroBatch,
    samples_df: DataFrame,
    key: Names,
    order: Names,
    value: str,
    threshold: float = 0.0,
    *,
    marks: Names,
    name: str = "episodes",
) -> DataFrame:
    """Return the ``marks`` columns and ``event_value`` of each ON/OFF transition, plus the episode ``mean`` for OFF.

    State holds whether an episode is open, along with its count and total. See `episodes.find_episodes`.
    """
    state, marks = batch.state(name, key), to_name_list(marks)
    prev_state_df = state.rows_for(samples_df, before=batch.token)
    episodes_df = batch.keep(
        episodes.find_episodes(
            samples_df.withColumn("is_sample", lit(True)),
            key,
            order,
            value,
            threshold,
            marks=["is_sample", *marks],
            carried=None if prev_state_df is None else prev_state_df.where("is_open"),
        )
    )
    state.upsert(
        _get_last_values(
            episodes_df, key, "episode_no", ["is_open", "readings", "total"]
        ),
        batch.token,
    )
    event_structs = [
        struct(
            *[
                col(f"{event_type.lower()}_{column}").alias(column)
                for column in ["is_sample", *marks]
            ],
            lit(event_type).alias("event_value"),
            mean.cast("double").alias("mean"),
        )
        for event_type, mean in {
            "ON": lit(None),
            "OFF": try_divide("total", "readings"),
        }.items()
    ]
    return (
        episodes_df.select(*state.key, inline(array(*event_structs)))
        .where("is_sample")
        .drop("is_sample")
    )


def count_frames(
    batch: MicroBatch,
    df: DataFrame,
    key: Names,
    order: Names,
    value: str,
    size: int = 5,
    *,
    name: str = "count_frames",
) -> DataFrame:
    """Return the ``frame_no`` and ``values`` array of each complete frame (tumbling window of ``size`` rows) per key.

    State holds each key's last frame, which buffers rows until it is full.
    """
    state = batch.state(name, key)
    last_frames_df = state.rows_for(df, before=batch.token)
    is_full = F.size("entries") == size
    if last_frames_df is None:
        entries_df = ordering.with_sequence(df, order, key)
    else:
        counts_df = last_frames_df.select(
            *state.key,
            (col("frame_no") * size + F.size("entries")).alias("rows_before"),
        )
        buffered_df = last_frames_df.where(~is_full).select(
            *state.key, inline("entries")
        )
        entries_df = (
            ordering.with_sequence(df, order, key, carried=counts_df)
            .select(*buffered_df.columns)
            .union(buffered_df)
        )
    frames_df = batch.keep(
        entries_df.groupBy(*state.key, floor_div("row_no", size).alias("frame_no")).agg(
            sort_array(collect_list(struct("row_no", value))).alias("entries")
        )
    )
    state.upsert(latest_by_key(frames_df, key, "frame_no"), batch.token)
    return frames_df.where(is_full).select(
        *state.key, "frame_no", col("entries")[value].alias("values")
    )


def downsample_without_grace_period(
    batch: MicroBatch,
    readings_df: DataFrame,
    key: Names,
    order: Names,
    field: str,
    every: timedelta = MINUTE,
    *,
    name: str = "open_windows",
) -> tuple[DataFrame, DataFrame]:
    """Compute tumbling window means using per-key event time, with no grace period.

    A key's first reading at or after a window's end closes that window, and late readings for it are
    dropped. Unlike with a global watermark, one key never closes another key's windows. Returns the windows
    closed in this batch (``time``, ``readings``, the mean of ``field``) and the count of ``dropped``
    readings per key. State holds the max event time and the count and total of the single open window.
    """
    state = batch.state(name, key)
    order = to_name_list(order)
    valid_df = readings_df.where(col(field).isNotNull()).select(
        *state.key,
        *order,
        "event_time",
        lit(1).alias("readings"),
        col(field).cast("double").alias("total"),
    )
    is_late = col("_clock") >= col("time")
    windows_df = batch.keep(
        Timeline.of(
            union_with_carried(state.rows_for(valid_df, before=batch.token), valid_df),
            key,
            [IS_NEW, *order],
        )
        .scan(_clock=running_max("event_time"), _final_clock=overall_max("event_time"))
        .rows.withColumn("time", window_end("event_time", every))
        .groupBy(*state.key, "time", col("_final_clock").alias("event_time"))
        .agg(
            *[
                F.sum(when(~is_late, col(column))).alias(column)
                for column in ("readings", "total")
            ],
            count_if(is_late).alias("dropped"),
        )
    )
    is_closed = col("event_time") >= col("time")
    state.upsert(windows_df.where(~is_closed).drop("time", "dropped"), batch.token)
    closed_df = windows_df.where(is_closed & (col("readings") > 0))
    dropped_df = (
        windows_df.where("dropped > 0")
        .groupBy(*state.key)
        .agg(F.sum("dropped").alias("dropped"))
    )
    return (
        closed_df.select(
            *state.key,
            "time",
            "readings",
            (col("total") / col("readings")).alias(field),
        ),
        dropped_df,
    )


def close_windows(
    batch: MicroBatch,
    partials_df: DataFrame,
    key: Names,
    allowed_lateness: timedelta,
    *,
    own_clocks: bool,
    max_jump: timedelta | None = None,
    name: str = "open_windows",
) -> tuple[DataFrame, DataFrame | None]:
    """Merge partial aggregates from `window_progress` and return the newly closed windows and the late partials.

    A window closes once the max event time is at least ``allowed_lateness`` past its end. Event time is
    tracked globally, or per key with ``own_clocks``. A partial aggregate is late only if an earlier batch
    closed its window, so nothing in the first batch is late. State holds the open windows and, unless
    ``own_clocks`` is set, the global event time.

    ``max_jump`` limits how far a single key can advance the global event time in one batch; see
    `advance_max_event_times`. That key's later windows stay open until the global event time catches up.
    """
    if max_jump is not None and (own_clocks or max_jump < timedelta(0)):
        raise ValueError(
            "max_jump must not be negative, and applies only to a clock that all keys share"
        )
    state = batch.state(name, key)

    def flag_closed_windows(
        windows_df: DataFrame, observed_df: DataFrame, global_event_time: int | None
    ) -> DataFrame:
        if own_clocks:
            with_max_time_df = lookup(
                windows_df,
                observed_df.groupBy(*state.key).agg(
                    unix_micros(F.max("newest")).alias("_clock")
                ),
                key,
            )
        else:
            with_max_time_df = windows_df.withColumn("_clock", lit(global_event_time))
        is_closed = coalesce(
            col("_clock") >= unix_micros("time") + to_micros(allowed_lateness),
            lit(False),
        )
        return with_max_time_df.select(*windows_df.columns, is_closed.alias("is_over"))

    late_df = prev_state_df = prev_event_time = None
    if state.exists():
        prev_state_df = (
            state.rows_for(partials_df, before=batch.token)
            if own_clocks
            else state.read(before=batch.token)
        )
    if prev_state_df is not None:
        if not own_clocks:
            metadata = state.notes(before=batch.token)
            # If no event time was stored, no max_jump limit was applied, so the latest reading is in an open window.
            prev_event_time = (
                metadata["clock"]
                if "clock" in metadata
                else _compute_global_event_time(prev_state_df, key, None, None)
            )
        flagged_df = batch.keep(
            flag_closed_windows(partials_df, batch.keep(prev_state_df), prev_event_time)
        )
        late_df = flagged_df.where("is_over AND readings > 0").drop("is_over")
        partials_df = (
            flagged_df.where("NOT is_over").drop("is_over").unionByName(prev_state_df)
        )
    sum_exprs = [F.sum(column).alias(column) for column in ("readings", "total")]
    windows_df = batch.keep(
        partials_df.groupBy(*state.key, "time").agg(
            *sum_exprs, F.max("newest").alias("newest")
        )
    )
    metadata = (
        {}
        if own_clocks
        else {
            "clock": _compute_global_event_time(
                windows_df, key, prev_event_time, max_jump
            )
        }
    )
    windows_df = flag_closed_windows(windows_df, windows_df, metadata.get("clock"))
    write_state = state.upsert if own_clocks else state.replace
    write_state(windows_df.where("NOT is_over").drop("is_over"), batch.token, metadata)
    return (
        windows_df.where("is_over AND readings > 0").drop("is_over", "newest"),
        late_df,
    )


def _compute_global_event_time(
    windows_df: DataFrame,
    key: Names,
    prev_event_time: int | None,
    max_jump: timedelta | None,
) -> int | None:
    """Return the global event time, in epoch microseconds, after applying the ``newest`` timestamps in ``windows_df``."""
    columns = ("stream", "clock", "sender")
    max_jump_micros = None if max_jump is None else to_micros(max_jump)
    event_times_df = windows_df.select(
        lit("all"), unix_micros("newest"), struct(*to_name_list(key))
    ).toDF(*columns)
    prev_time_df = windows_df.sparkSession.range(1, numPartitions=1).select(
        lit("all"), lit(prev_event_time).cast("long")
    )
    return advance_max_event_times(
        event_times_df, *columns, prev_time_df.toDF(*columns[:2]), max_jump_micros
    ).first()["clock"]


def apply_per_key(
    batch: MicroBatch,
    df: DataFrame,
    key: Names,
    order: Names,
    function: keyed_functions.KeyedFunction,
    *,
    name: str = "keyed_function",
) -> DataFrame:
    """Return the rows a user-defined `KeyedFunction` emits for this batch, persisting its state between batches."""
    state = batch.state(name, key)
    prev_state_df = state.rows_for(df, before=batch.token)
    folded_df = batch.keep(
        keyed_functions.fold_per_key(df, key, order, function, prev_state_df)
    )
    state.upsert(keyed_functions.final_states(folded_df, key), batch.token)
    return keyed_functions.emitted_rows(folded_df)


def _get_last_values(
    df: DataFrame, key: Names, order: Names, columns: list[str]
) -> DataFrame:
    """Return each key with the values of ``columns`` from its last row by ``order``."""
    order = to_name_list(order)
    sort_key = order[0] if len(order) == 1 else struct(*order)
    return df.groupBy(*to_name_list(key)).agg(
        *[max_by(column, sort_key).alias(column) for column in columns]
    )
