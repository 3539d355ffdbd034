"""Test that streaming jobs produce the same result regardless of batch boundaries and crashes.

The input is written in batches, and the job is restarted for each one. With fault injection enabled, the job
crashes after every commit for the second of three batches and must recover from its checkpoint each time.
"""

import random
from collections.abc import Callable
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.queries import (
    test_chat,
    test_ingestion,
    test_retail,
    test_search,
    test_tracks,
)
from tests.support.tables import assert_same_rows, select_columns, rows_of
from tideweir.folders import Location
from tideweir.jobs import (
    alerts,
    books,
    cameras,
    chat,
    consumers,
    logs,
    machines,
    retail,
    sensors,
    telemetry,
    tracks,
    vectors,
)
from tideweir.operators.shaping import merge_topics
from tideweir.plans import (
    cameras_sql,
    chat_sql,
    drafts_sql,
    machines_sql,
    sensors_sql,
    tracks_sql,
)
from tideweir.plans.cameras import FIRST_OCCURRENCES
from tideweir.sinks.tables import read_table
from tideweir.streaming.runner import RunOptions

RETRY_OPTIONS = RunOptions(attempts=9, retry_pause=timedelta(0))
# Chat events in the ``awkward`` fixture are out of order by up to three seconds and one nanosecond.
CHAT_LATENESS = timedelta(seconds=3, microseconds=1)
SHUFFLED = "in random order"
SLOW = pytest.mark.slow
WITH_AND_WITHOUT_CRASHES = pytest.mark.parametrize(
    "crashing",
    [pytest.param(False, id="calm"), pytest.param(True, id="crashing", marks=SLOW)],
)

PROGRESS_SQL = """
    SELECT topic, partition_no, count(*) AS messages, sum(copies - 1) AS redelivered, min(msg_offset) AS first_offset,
           max(msg_offset) AS last_offset, coalesce(sum(octet_length(msg_value)), 0) AS value_bytes
    FROM (SELECT topic, partition_no, msg_offset, msg_value, count(*) AS copies FROM topic_messages GROUP BY ALL)
    GROUP BY ALL
"""


@contextmanager
def crashing_after_every_commit():
    original_rename = Location.rename_to

    def rename_and_crash(source, destination):
        original_rename(source, destination)
        if destination.path.rpartition("/")[2].startswith("commit="):
            raise ConnectionError("the cluster went away")

    with mock.patch.object(Location, "rename_to", rename_and_crash):
        yield


def write_in_batches(tables, table_name, order, input_dir, parts=3):
    """Write a table to ``input_dir`` in consecutive batches, yielding the batch index after each write."""
    table = pq.read_table(tables.path(table_name))
    if order == SHUFFLED:
        table = table.take(random.Random(1).sample(range(len(table)), len(table)))
    elif order:
        table = table.sort_by(order)
    input_dir.mkdir()
    for batch_index, (start, end) in enumerate(
        pairwise(len(table) * part // parts for part in range(parts + 1))
    ):
        pq.write_table(table[start:end], input_dir / f"part-{batch_index}.parquet")
        yield batch_index


def make_equality_check(expected):
    """Build a check that compares a result with a SQL query or reference function, on the expected columns only."""

    def check(result, tables):
        expected_rows = (
            tables.sql(expected)
            if isinstance(expected, str)
            else list(expected(tables))
        )
        assert_same_rows(
            select_columns(result, " ".join(expected_rows[0])), expected_rows
        )

    return check


def has_right_totals(result, tables):
    expected_totals = [
        {"track_id": track_id, "distance": step["distance_km"], "unit": "km"}
        for track_id, step in test_tracks.get_last_steps(tables).items()
    ]
    assert_same_rows(result, expected_totals, tolerance=1e-5)


def has_right_running_distances(result, tables):
    test_tracks.assert_running_distances(
        result, test_tracks.reference_steps(tables, "point_id"), "point_id stream_id"
    )


@dataclass
class RestartCase:
    job: Callable
    table: str
    order: str | None
    check: Callable
    parameters: dict = field(default_factory=dict)
    shape: Callable = rows_of


PARQUET = {"file_format": "parquet"}
READINGS = ("machine_readings", "seq")
POINTS = ("track_points", "point_id")
SAMPLES = ("sensor_samples", "seq")
FRAMES = ("camera_counts", "seq")
CHAT = ("chat_events", "seq")
SHUFFLED_CHAT = ("chat_events", SHUFFLED)
LINES = ("landing_lines", "line_id")
SHUFFLED_ARCHIVE = ("topic_messages", None)

CASES = [
    RestartCase(
        machines.downsample_to_points,
        "machine_readings",
        "time_recorded",
        make_equality_check(machines_sql.MACHINE_DOWNSAMPLE_JOB),
        shape=lambda points_df: points_df.select(
            "tags.machine_id", "time", "fields.temperature"
        ),
    ),
    RestartCase(
        machines.downsample_open_windows,
        *READINGS,
        make_equality_check(machines_sql.MACHINE_DOWNSAMPLE_CURRENT_STREAM),
    ),
    RestartCase(
        machines.downsample_strictly,
        *READINGS,
        make_equality_check(machines_sql.MACHINE_DOWNSAMPLE_STRICT_STREAM),
    ),
    RestartCase(
        machines.keep_latest_readings,
        "machine_readings",
        None,
        make_equality_check(machines_sql.MACHINE_LATEST_READING_STREAM),
    ),
    RestartCase(tracks.total_distances, *POINTS, has_right_totals, PARQUET),
    RestartCase(
        tracks.keep_distance_table,
        *POINTS,
        has_right_totals,
        PARQUET | {"statement": "SELECT *, 'km' AS unit FROM dist_calc"},
    ),
    RestartCase(
        tracks.running_distances, *POINTS, has_right_running_distances, PARQUET
    ),
    RestartCase(
        tracks.buffer_points,
        *POINTS,
        make_equality_check(tracks_sql.TRACK_COUNT_FRAMES_STREAM),
        PARQUET,
    ),
    RestartCase(
        sensors.pressure_episodes,
        *SAMPLES,
        make_equality_check(sensors_sql.PRESSURE_EPISODE_JOB),
    ),
    RestartCase(
        alerts.queue_cpu_alerts, *SAMPLES, test_ingestion.assert_one_alert_per_spike
    ),
    RestartCase(
        alerts.queue_post_alerts,
        *SHUFFLED_ARCHIVE,
        test_ingestion.assert_one_alert_per_post,
    ),
    RestartCase(
        cameras.watch_traffic,
        *FRAMES,
        make_equality_check(cameras_sql.TRAFFIC_CAMERA_JOB),
    ),
    RestartCase(
        cameras.keep_fleet_totals,
        *FRAMES,
        make_equality_check(cameras_sql.CAMERA_FLEET_TOTALS_STREAM),
    ),
    RestartCase(
        cameras.apply_per_camera,
        *FRAMES,
        make_equality_check(cameras_sql.USER_KEYED_FUNCTION_STREAM),
        {"function": FIRST_OCCURRENCES},
    ),
    RestartCase(
        chat.route_chat,
        *CHAT,
        make_equality_check(chat_sql.CHAT_FAN_OUT),
        shape=partial(merge_topics, marker="output"),
    ),
    RestartCase(
        chat.average_sentiment,
        "chat_scores",
        "seq",
        make_equality_check(chat_sql.CHAT_RUNNING_SENTIMENT_STREAM),
    ),
    RestartCase(
        chat.buffer_chat, *SHUFFLED_CHAT, make_equality_check(chat_sql.CHAT_FRAMES_PACK)
    ),
    RestartCase(
        chat.settle_drafts,
        *SHUFFLED_CHAT,
        make_equality_check(drafts_sql.DRAFT_DEBOUNCE_STREAM),
    ),
    RestartCase(
        chat.track_typing,
        *CHAT,
        make_equality_check(drafts_sql.TYPING_SESSIONS),
        {"lateness": CHAT_LATENESS},
    ),
    RestartCase(
        chat.track_typing_strictly,
        *CHAT,
        make_equality_check(drafts_sql.TYPING_SESSIONS_LATE_STREAM),
    ),
    RestartCase(
        chat.publish_drafts,
        *CHAT,
        test_chat.assert_drafts_published,
        {"lateness": CHAT_LATENESS},
    ),
    RestartCase(chat.publish_frames, *CHAT, test_chat.assert_frames_hold_the_chat),
    RestartCase(books.index_books, "books", None, test_search.assert_books_indexed),
    RestartCase(
        vectors.collect_vectors,
        *SHUFFLED_ARCHIVE,
        make_equality_check(lambda tables: test_search.collection(tables).values()),
    ),
    RestartCase(
        retail.ingest_exports,
        "landing_lines",
        None,
        make_equality_check(test_retail.ingested_lines),
        {"feed": "retail"},
        partial(merge_topics, marker="status"),
    ),
    RestartCase(
        retail.keep_revenue_totals,
        *SHUFFLED_ARCHIVE,
        make_equality_check(test_retail.revenue_totals),
    ),
    RestartCase(
        telemetry.publish_ticks,
        *LINES,
        test_ingestion.assert_published_in_order,
        {"feed": "ticks"},
    ),
    RestartCase(
        telemetry.load_ticks,
        *LINES,
        make_equality_check(test_ingestion.good_ticks),
        {"feed": "ticks", "load_time": test_ingestion.LOAD_TIME},
    ),
    RestartCase(
        logs.ship_logs,
        *LINES,
        make_equality_check(test_ingestion.shipped_lines),
        {"feed": "access"},
    ),
    RestartCase(
        consumers.handle_events,
        *SHUFFLED_ARCHIVE,
        make_equality_check(test_ingestion.routed_events),
    ),
    RestartCase(
        consumers.track_progress, *SHUFFLED_ARCHIVE, make_equality_check(PROGRESS_SQL)
    ),
]


def run_with_restarts(spark, tables, tmp_path, case, crashing):
    for batch_index in write_in_batches(
        tables, case.table, case.order, tmp_path / "inbox", parts=3 if crashing else 2
    ):
        with (
            crashing_after_every_commit()
            if crashing and batch_index == 1
            else nullcontext()
        ):
            result = case.job(
                spark,
                f"{tmp_path}/inbox",
                output=f"{tmp_path}/output",
                options=RETRY_OPTIONS,
                **case.parameters,
            )
    case.check(case.shape(result), tables)


def to_pytest_params(case):
    """Yield restart test parameters. One job per state mechanism always runs with crashes; other crash runs are marked slow."""
    representative_jobs = (
        machines.downsample_to_points,
        tracks.total_distances,
        chat.track_typing,
        retail.keep_revenue_totals,
    )
    yield pytest.param(
        case,
        True,
        id=f"{case.job.__name__}-crashing",
        marks=() if case.job in representative_jobs else SLOW,
    )
    if case.job not in representative_jobs:
        yield pytest.param(case, False, id=case.job.__name__)


@pytest.mark.parametrize(
    ("case", "crashing"),
    [parameter for case in CASES for parameter in to_pytest_params(case)],
)
def test_job_recovers_from_restarts_and_crashes(
    spark, awkward, tmp_path, case, crashing
):
    run_with_restarts(spark, awkward, tmp_path, case, crashing)


@WITH_AND_WITHOUT_CRASHES
def test_censor_and_score_recovers_from_restarts_and_crashes(
    spark, awkward, tmp_path, crashing
):
    case = RestartCase(
        chat.censor_and_score,
        *CHAT,
        test_chat.assert_censored_and_scored,
        {"word_list": awkward.path("word_list")},
    )
    run_with_restarts(spark, awkward, tmp_path, case, crashing)


@WITH_AND_WITHOUT_CRASHES
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            chat.match_sentiment,
            chat_sql.CHAT_ATTACH_SENTIMENT_STREAM,
            id="match_sentiment",
        ),
        pytest.param(
            chat.keep_mood_panel, drafts_sql.TYPING_MOOD_LIVE_JOB, id="keep_mood_panel"
        ),
    ],
)
def test_chat_events_and_scores_are_joined_across_runs(
    spark, awkward, tmp_path, job, sql, crashing
):
    input_dirs = {name: tmp_path / name for name in ("chat_events", "chat_scores")}
    for batch_index, _ in zip(
        *[
            write_in_batches(awkward, name, SHUFFLED, path, 2)
            for name, path in input_dirs.items()
        ]
    ):
        with (
            crashing_after_every_commit()
            if crashing and batch_index == 1
            else nullcontext()
        ):
            result_df = job(
                spark,
                *map(str, input_dirs.values()),
                f"{tmp_path}/output",
                options=RETRY_OPTIONS,
            )
    assert_same_rows(result_df, awkward.sql(sql))
    if job is chat.keep_mood_panel:
        sessions_df = read_table(spark, f"{tmp_path}/output/sessions").drop("hour")
        assert_same_rows(sessions_df, awkward.sql(drafts_sql.TYPING_SESSION_MOOD))


@WITH_AND_WITHOUT_CRASHES
def test_poll_and_downsample_recovers_from_restarts_and_crashes(
    spark, awkward, tmp_path, crashing
):
    source_path = awkward.path("machine_readings")
    for until in (datetime(2024, 3, 10, 2, 45, 40), None):
        with (
            crashing_after_every_commit()
            if crashing and until is None
            else nullcontext()
        ):
            points_df = machines.poll_and_downsample(
                spark, source_path, str(tmp_path), until=until, options=RETRY_OPTIONS
            )
    result_df = points_df.select("tags.machine_id", "time", "fields.temperature")
    assert_same_rows(result_df, awkward.sql(machines_sql.MACHINE_POLL_DOWNSAMPLE_JOB))


@pytest.mark.parametrize(
    "job",
    [
        machines.downsample_to_points,
        chat.buffer_chat,
        chat.settle_drafts,
        chat.track_typing,
        chat.publish_drafts,
    ],
    ids=lambda job: job.__name__,
)
def test_backlog_is_not_treated_as_late_regardless_of_batch_boundaries(
    spark, awkward, tmp_path, job
):
    case = next(case for case in CASES if case.job is job)
    list(write_in_batches(awkward, case.table, SHUFFLED, tmp_path / "inbox"))
    zero_lateness = dict.fromkeys(case.parameters.keys() & {"lateness"}, timedelta(0))
    result = job(
        spark,
        f"{tmp_path}/inbox",
        f"{tmp_path}/output",
        options=RunOptions(files_per_batch=1),
        **zero_lateness,
    )
    case.check(case.shape(result), awkward)


@pytest.mark.parametrize(
    "job",
    [cameras.watch_traffic, sensors.pressure_episodes],
    ids=lambda job: job.__name__,
)
def test_restored_state_propagates_to_every_slice_of_hot_key(
    spark, awkward, tmp_path, tiny_slices, job
):
    case = next(case for case in CASES if case.job is job)
    for _ in write_in_batches(
        awkward, case.table, case.order, tmp_path / "inbox", parts=2
    ):
        result = job(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")
    case.check(result, awkward)
