"""Track each camera's sliding-window maximum as frames arrive, including late frames."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from tideweir.functions.times import DAY, to_nanos
from tideweir.operators.keyed_functions import KeyedFunction, State
from tideweir.operators.maxima import VEHICLE_CLASSES
from tideweir.streaming.managed_state import (
    MapStateSpec,
    ValueStateSpec,
    StatefulFunction,
)


def make_peak_change_detector(window: timedelta = DAY) -> KeyedFunction:
    """Build a keyed function that emits each frame that raises or lowers the camera's ``max_vehicles`` (initially 0).

    Frames have ``seq``, ``stream_id``, ``ts_ns`` and a cleaned ``vehicles`` count. The maximum covers the
    ``window`` ending at the latest event time seen so far, so a late frame counts while it is within the window.

    The state holds only the counts that can still become the maximum: those within the window that are not
    dominated by a count at least as recent and as high. ``counts`` strictly decrease as ``times`` increase.
    """
    window_ns = to_nanos(window)

    def process_batch(frames: pa.RecordBatch, state: State) -> pa.RecordBatch:
        state_size = len(state["times"])
        previous_max = state["counts"][:1] or [0.0]
        times = np.concatenate(
            [np.array(state["times"], np.int64), frames["ts_ns"].to_numpy()]
        )
        counts = np.concatenate([state["counts"], frames["vehicles"].to_numpy()])
        # A count is active from its arrival until the first frame that advances the window past its event time.
        expiry_indices = np.searchsorted(
            np.maximum.accumulate(times) - window_ns, times, side="right"
        )
        maxima = _max_over_covering_intervals(counts, expiry_indices)[state_size:]
        change_indices = np.flatnonzero(
            maxima != np.concatenate([previous_max, maxima[:-1]])
        )
        state.update(_build_peak_candidate_state(times, counts, window_ns))
        return frames.take(change_indices).append_column(
            "max_vehicles", maxima[change_indices]
        )

    def merge_states(earlier: State, later: State) -> State:
        times, counts = (
            np.array(earlier[name] + later[name]) for name in ("times", "counts")
        )
        return _build_peak_candidate_state(times, counts, window_ns)

    return KeyedFunction(
        process_batch,
        result_schema="seq bigint, stream_id string, ts_ns bigint, max_vehicles double",
        state_schema="times array<bigint>, counts array<double>",
        initial={"times": [], "counts": []},
        merge=merge_states,
    )


def make_peak_tracker(
    window: timedelta = DAY, columns: Sequence[str] = ("vehicles", *VEHICLE_CLASSES)
) -> StatefulFunction:
    """Build a variant of `make_peak_change_detector` for raw frames, using Spark-managed state.

    Changes are emitted for the first of ``columns``. For each column, the map state ``peaks`` holds the
    (``ts_ns``, ``value``) pairs that can still become its maximum, oldest and highest first. The value states
    are the camera's latest event time (``clock``), its ``last_max``, and the number of ``changes`` to that
    maximum. Null, non-finite and negative counts are treated as 0, which is never stored as a candidate.
    """
    window_ns = to_nanos(window)

    def process_frame(frame: Row, state: State) -> Iterator[dict]:
        record = frame.asDict()
        ts_ns = record["ts_ns"]
        state["clock"] = ts_ns if state["clock"] is None else max(state["clock"], ts_ns)
        for name in columns:
            candidates = state["peaks"][name]
            if 0 < (record[name] or 0) < math.inf:
                _insert_peak_candidate(candidates, ts_ns, record[name])
            del candidates[: bisect_left(candidates, (state["clock"] - window_ns,))]
        candidates = state["peaks"][columns[0]]
        if (current_max := candidates[0][1] if candidates else 0.0) != state[
            "last_max"
        ]:
            state["last_max"] = current_max
            state["changes"] += 1
            yield record | {"max_vehicles": current_max}

    return StatefulFunction(
        process_frame,
        result_schema="seq bigint, stream_id string, ts_ns bigint, max_vehicles double",
        states={
            "peaks": MapStateSpec(
                "string",
                "array<struct<ts_ns: bigint, value: double>>",
                {name: [] for name in columns},
            ),
            "clock": ValueStateSpec("bigint"),
            "last_max": ValueStateSpec("double", 0.0),
            "changes": ValueStateSpec("bigint", 0),
        },
    )


def _insert_peak_candidate(
    candidates: list[tuple[int, float]], ts_ns: int, value: float
) -> None:
    """Insert a candidate and evict those it dominates, unless an existing one is at least as recent and as high."""
    end = bisect_left(candidates, (ts_ns,))
    if end < len(candidates) and candidates[end][1] >= value:
        return
    start = bisect_left(candidates, -value, hi=end, key=lambda pair: -pair[1])
    candidates[start : bisect_left(candidates, (ts_ns + 1,))] = [(ts_ns, value)]


def _max_over_covering_intervals(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return, for each position, the maximum ``values[i]`` whose interval ``[i, ends[i])`` covers it.

    Uses a reverse sparse table: each interval is two overlapping blocks whose length is a power of two. From
    the longest length down, blocks are recorded at their start positions and then split into their halves.
    """
    starts = np.arange(len(values))
    levels = np.frexp(np.maximum(ends - starts, 0))[1] - 1
    block_maxima = np.zeros(len(values))
    for level in range(levels.max(), -1, -1):
        length = 1 << level
        level_indices = np.flatnonzero(levels == level)
        block_maxima[length:] = np.maximum(
            block_maxima[length:], block_maxima[:-length]
        )
        np.maximum.at(block_maxima, level_indices, values[level_indices])
        np.maximum.at(block_maxima, ends[level_indices] - length, values[level_indices])
    return block_maxima


def _build_peak_candidate_state(
    times: np.ndarray, counts: np.ndarray, window_ns: int
) -> State:
    in_window = np.flatnonzero(times >= times.max() - window_ns)
    newest_first = in_window[np.lexsort([counts[in_window], times[in_window]])[::-1]]
    running_max = np.maximum.accumulate(counts[newest_first])
    candidate_indices = newest_first[
        np.concatenate([[True], running_max[1:] > running_max[:-1]])
    ][::-1]
    return {
        "times": times[candidate_indices].tolist(),
        "counts": counts[candidate_indices].tolist(),
    }
