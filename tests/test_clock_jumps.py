"""Tests that one sender's clock skew does not mark other senders' rows as late. All rows are synthetic."""

import random
from datetime import timedelta

import pytest

from tests.support.tables import assert_same_rows, column, get_physical_plan, rows_of
from tests.test_streaming import send_chat
from tideweir.cli import build_parser
from tideweir.functions.times import HOUR
from tideweir.jobs import chat, machines
from tideweir.operators.clocks import advance_max_event_times
from tideweir.sinks.tables import read_table
from tideweir.sources.schemas import MACHINE_READINGS

DAY_MS = 86_400_000
MAX_JUMP_OPTIONS = {"lateness": timedelta(0), "max_jump": HOUR}


def reference_clock(events, previous_times, max_jump):
    confirmed = [
        min(time, other_time)
        for sender, time in events
        for other, other_time in events
        if sender != other
    ]
    accepted = [
        time
        for _, time in events
        if any(time <= anchor + max_jump for anchor in confirmed + previous_times)
    ]
    return max(accepted + previous_times, default=None)


def test_max_event_times_match_brute_force_reference(spark):
    rng, rooms = random.Random(1), [None, *range(150)]
    rows = [
        (rng.choice(rooms), rng.choice(["ann", "bob", None]), rng.randint(-30, 30))
        for _ in range(400)
    ] * 2
    previous = {room: rng.randint(-30, 30) for room in rooms[::2]}
    input_dfs = [
        spark.createDataFrame(rows, "room int, who string, time long"),
        spark.createDataFrame(list(previous.items()), "room int, time long"),
    ]
    max_times_df = advance_max_event_times(
        input_dfs[0], "room", "time", "who", input_dfs[1], max_jump=5
    )
    assert "WindowGroupLimit" in get_physical_plan(max_times_df)
    assert dict(max_times_df.collect()) == {
        room: reference_clock(
            [row[1:] for row in rows if row[0] == room],
            [previous[room]] if room in previous else [],
            5,
        )
        for room in {*previous, *(row[0] for row in rows)}
    }


def test_room_watermark_ignores_future_timestamps_until_second_user_confirms_jump(
    spark, tmp_path
):
    source = f"{tmp_path}/inbox"
    output = f"{tmp_path}/output"

    def run_and_get_closed_sessions(*rows):
        send_chat(spark, source, *rows)
        chat.track_typing(spark, source, output, **MAX_JUMP_OPTIONS)
        return sorted(column(read_table(spark, f"{output}/settled"), "first_seq"))

    assert (
        run_and_get_closed_sessions(
            (1, "drafts", "eve", 2_000 * DAY_MS), (2, "drafts", "eve", 2_001 * DAY_MS)
        )
        == []
    )
    assert run_and_get_closed_sessions(
        (3, "drafts", "ann", 0), (4, "drafts", "bob", 9_000)
    ) == [3]
    assert run_and_get_closed_sessions(
        (5, "drafts", "bob", 10_000), (6, "drafts", "ann", 30 * DAY_MS)
    ) == [3, 4]
    sessions_df = chat.track_typing(spark, source, output, **MAX_JUMP_OPTIONS).select(
        "first_seq", "drafts"
    )
    assert sorted(sessions_df.collect()) == [(1, 1), (2, 1), (3, 1), (4, 2), (6, 1)]
    assert read_table(spark, f"{output}/late").isEmpty()


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (chat.buffer_chat, {}),
        (chat.settle_drafts, {}),
        (chat.publish_drafts, MAX_JUMP_OPTIONS),
    ],
)
def test_incremental_runs_match_single_run_despite_future_timestamp(
    spark, tmp_path, job, settings
):
    source = f"{tmp_path}/inbox"
    for rows in (
        [
            (1, "drafts", "ann", 0),
            (2, "drafts", "eve", 2_000 * DAY_MS),
            (3, "drafts", "bob", 5_000),
        ],
        [(4, "drafts", "bob", 5_050), (5, "drafts", "ann", 9_000)],
    ):
        send_chat(spark, source, *rows)
        incremental_df = job(spark, source, f"{tmp_path}/twice", **settings)
    assert_same_rows(incremental_df, job(spark, source, f"{tmp_path}/once"))


def test_clock_skew_on_one_machine_does_not_close_windows_for_other_machines(
    spark, tmp_path
):
    source = f"{tmp_path}/inbox"
    output = f"{tmp_path}/output"

    def run_and_get_means(*readings):
        rows = [
            (0, machine_id, None, None, temp, None, None, None, f"{time}.0")
            for machine_id, time, temp in readings
        ]
        spark.createDataFrame(rows, MACHINE_READINGS).coalesce(1).write.mode(
            "append"
        ).parquet(source)
        points = rows_of(
            machines.downsample_to_points(spark, source, output, max_jump=HOUR)
        )
        return sorted(
            (
                row["tags"]["machine_id"],
                row["time"].minute,
                row["fields"]["temperature"],
            )
            for row in points
        )

    first_batch = [
        ("a", "2024-01-01T00:00:10", 1),
        ("a", "2024-01-01T00:01:10", 10),
        ("odd", "2030-01-01T00:00:00", 5),
    ]
    assert run_and_get_means(*first_batch) == [("a", 1, 1)]
    second_batch = [
        ("a", "2024-01-01T00:00:20", 7),
        ("a", "2024-01-01T00:01:20", 20),
        ("b", "2024-01-01T00:02:00", 3),
    ]
    assert run_and_get_means(*second_batch) == [("a", 1, 1), ("a", 2, 15)]
    assert column(read_table(spark, f"{output}/late"), "total") == [7]


def test_cli_parses_max_jump_option():
    assert (
        build_parser()
        .parse_args(["track-typing", "in", "out", "--max-jump", "3600"])
        .max_jump
        == HOUR
    )
