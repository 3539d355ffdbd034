"""Test track distances against geodesics computed by numerical integration."""

from itertools import accumulate, pairwise

import pytest

from tests.support import by_hand
from tests.support.tables import assert_same_rows, group_rows, select_columns, rows_of
from tideweir.plans import tracks

MILLIMETRE_KM = 1e-6


def reference_steps(tables, order):
    """Return each valid point except the first in its track, with its step and cumulative distances."""
    points = [
        {
            **row,
            "point_time": by_hand.parse_time(row["time_text"], "%m/%d/%Y %H:%M"),
            "stream_id": f"device_{row['track_id']}",
        }
        for row in tables.rows("track_points")
        if None not in (row["track_id"], row["latitude"], row["longitude"])
        and abs(row["latitude"]) <= 90
        and abs(row["longitude"]) <= 180
    ]
    points = [
        point for point in points if "point_time" not in order or point["point_time"]
    ]
    pairs = [
        pair
        for track in group_rows(points, "track_id", order).values()
        for pair in pairwise(track)
    ]
    distances_km = by_hand.geodesic_km(
        *(
            [
                (pair[endpoint]["latitude"], pair[endpoint]["longitude"])
                for pair in pairs
            ]
            for endpoint in (0, 1)
        )
    )
    steps = [
        {
            **point,
            **{f"previous_{name}": value for name, value in previous.items()},
            "step_km": km,
            "step_miles": km / 1.609344,
        }
        for (previous, point), km in zip(pairs, distances_km.tolist(), strict=True)
    ]
    for track in group_rows(steps, "track_id").values():
        for step_count, (step, cumulative_km) in enumerate(
            zip(track, accumulate(step["step_km"] for step in track), strict=True),
            start=1,
        ):
            step.update(distance_km=cumulative_km, steps=step_count)
    return steps


def assert_running_distances(result, steps, columns):
    """Assert that ``columns`` match exactly and cumulative distances are within 1 mm per accumulated step."""
    result = rows_of(result)
    expected = {step["point_id"]: step for step in steps}
    assert_same_rows(select_columns(result, columns), select_columns(steps, columns))
    for row in result:
        step = expected[row["point_id"]]
        assert (
            abs(row["distance_km"] - step["distance_km"])
            <= MILLIMETRE_KM * step["steps"]
        )


def get_last_steps(tables):
    return {step["track_id"]: step for step in reference_steps(tables, "point_id")}


def test_step_distances_match_reference(spark, tables):
    result = tracks.track_step_distances(spark, tables.folder)
    assert_same_rows(
        result,
        select_columns(
            reference_steps(tables, "point_time point_id"), " ".join(result.columns)
        ),
        MILLIMETRE_KM,
    )


def test_event_time_cumulative_distance_matches_reference_and_is_monotonic(
    spark, tables
):
    result = rows_of(tracks.track_cumulative_distance(spark, tables.folder))
    assert_running_distances(
        result,
        reference_steps(tables, "point_time point_id"),
        "point_id track_id point_time",
    )
    for track in group_rows(result, "track_id", "point_time point_id").values():
        assert all(
            previous["distance_km"] <= current["distance_km"]
            for previous, current in pairwise(track)
        )


def test_streaming_cumulative_distance_uses_arrival_order(spark, tables):
    result = tracks.track_cumulative_distance_stream(spark, tables.folder)
    assert_running_distances(
        result, reference_steps(tables, "point_id"), "point_id stream_id"
    )


def test_spherical_distance_is_within_error_bound(spark, tables):
    result = rows_of(tracks.track_distance_approx(spark, tables.folder))
    totals = get_last_steps(tables)
    assert sorted(row["track_id"] for row in result) == sorted(totals)
    for row in result:
        assert row["points"] == totals[row["track_id"]]["steps"] + 1
        assert row["distance_km"] == pytest.approx(
            totals[row["track_id"]]["distance_km"], rel=0.006, abs=1e-9
        )


def test_replay_replaces_kilometres_with_miles(spark, tables):
    result = rows_of(tracks.track_replay_miles_job(spark, tables.folder))
    totals = get_last_steps(tables)
    assert sorted(row["track_id"] for row in result) == sorted(totals)
    for row in result:
        total = totals[row["track_id"]]
        expected = pytest.approx(
            total["distance_km"], abs=MILLIMETRE_KM * total["steps"], rel=0
        )
        assert (row["unit"], row["previous_km"], row["distance"] * 1.609344) == (
            "miles",
            expected,
            expected,
        )
