"""Known-answer tests for the batch operators. All chat messages and user names are synthetic."""

import random
from copy import deepcopy
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.support import by_hand
from tests.support.awkward_tables import HOUR, MS, NAN
from tests.support.tables import (
    assert_same_rows,
    column,
    create_df,
    get_physical_plan,
    select_columns,
    rows_of,
)
from tideweir.operators import (
    chat,
    drafts,
    episodes,
    history,
    maxima,
    ordering,
    shaping,
    typing_activity,
)
from tideweir.operators.censoring import Censor
from tideweir.operators.downsampling import downsample, with_event_time
from tideweir.operators.keyed_functions import apply_per_key
from tideweir.operators.peaks import make_peak_change_detector
from tideweir.plans import cameras_sql
from tideweir.plans.cameras import FIRST_OCCURRENCES
from tideweir.plans.catalog import load


def create_series_df(spark, **columns):
    """Create a single-key DataFrame numbered by ``seq``. Non-list values are repeated in every row."""
    num_rows = max(
        len(values) for values in columns.values() if isinstance(values, list)
    )
    data = {
        name: values if isinstance(values, list) else [values] * num_rows
        for name, values in columns.items()
    }
    return create_df(
        spark,
        [
            {"key": "k", "seq": seq, **{name: data[name][seq] for name in data}}
            for seq in range(num_rows)
        ],
    )


def collect_sorted(df, *columns, by="seq"):
    return [
        tuple(row[name] for name in columns)
        for row in sorted(rows_of(df), key=lambda row: row[by])
    ]


def test_threshold_filter_keeps_only_values_strictly_above_threshold(spark):
    assert column(
        shaping.threshold_filter(
            create_series_df(spark, load=[49.9, 50.0, 50.1, NAN, None]), "load"
        ),
        "load",
    ) == [50.1]


def test_processing_time_fills_only_nulls_when_requested(spark):
    df = create_series_df(spark, at=[0, None]).withColumn("at", timestamp_seconds("at"))
    now = datetime(2024, 3, 12)
    result_df = shaping.with_processing_time(
        shaping.with_processing_time(df, "at", now, only_if_missing=True), "seen", now
    )
    assert collect_sorted(result_df, "at", "seen") == [
        (datetime(1970, 1, 1), now),
        (now, now),
    ]


def test_lineage_appends_parent_at_each_step(spark):
    raw_df = shaping.with_lineage(create_series_df(spark, value=[1]), "key", lit("raw"))
    assert collect_sorted(
        shaping.with_lineage(raw_df, lit("all"), lit("clean")), "stream_id", "parents"
    ) == [("all", ["raw", "clean"])]


def test_route_events_returns_no_rows_without_routes(spark):
    assert (
        shaping.route_events(create_series_df(spark, event_value=["UP"]), {}).count()
        == 0
    )


def test_downsample_labels_windows_by_end_time(spark):
    timestamps = [
        "2024-01-01T00:00:00.000",
        "2024-01-01T00:00:59.9999",
        "2024-01-01T00:01:00.000",
    ]
    means_df = downsample(
        with_event_time(
            create_series_df(spark, time_recorded=timestamps, heat=[10, 20, 40])
        ),
        "key",
        "heat",
    )
    assert collect_sorted(means_df, "time", "heat", by="time") == [
        (datetime(2024, 1, 1, 0, 1), 15),
        (datetime(2024, 1, 1, 0, 2), 40),
    ]


def test_episode_mean_excludes_on_reading_and_includes_off_reading(spark):
    samples_df = create_series_df(spark, pressure=[0.0, 4.0, 6.0, 0.0, 9.0, 0.0, 5.0])
    events_df = episodes.threshold_events(samples_df, "key", "seq", "pressure")
    assert collect_sorted(events_df, "seq", "event_value") == [
        (1, "ON"),
        (3, "OFF"),
        (4, "ON"),
        (5, "OFF"),
        (6, "ON"),
    ]
    assert collect_sorted(
        episodes.episode_stats(samples_df, "key", "seq", "pressure"),
        "mean",
        by="episode_no",
    ) == [(3,), (0,)]


def test_trailing_max_excludes_counts_older_than_one_day(spark):
    frames_df = create_series_df(
        spark, ts_ns=[0, HOUR, 25 * HOUR, 26 * HOUR], car=[0.0, 5.0, 2.0, 1.0]
    )
    peaks_df = maxima.trailing_max(frames_df, "key", ["car", "absent"])
    assert collect_sorted(peaks_df, "max_car", "max_absent") == [
        (0, 0),
        (5, 0),
        (5, 0),
        (2, 0),
    ]
    changes_df = ordering.filter_value_changes(peaks_df, "key", "seq", "max_car")
    assert collect_sorted(changes_df, "seq", "previous_value") == [(1, 0), (3, 5)]


def test_fleet_totals_sum_per_class_maxima_from_different_frames(spark):
    frames_df = create_series_df(
        spark, camera=["A", "A", "B"], car=[3.0, 1.0, 4.0], bus=[0.0, 2.0, 1.0]
    )
    totals_df = maxima.fleet_totals(maxima.high_water_marks(frames_df, "camera"))
    assert select_columns(totals_df, "total_car total_bus total_vehicles") == [
        {"total_car": 7, "total_bus": 3, "total_vehicles": 10}
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 9)), min_size=2, max_size=30),
    st.data(),
)
def test_merged_peak_states_match_full_stream_state(frames, data):
    detector = make_peak_change_detector()

    def compute_state(records):
        state = deepcopy(detector.initial)
        detector.process(
            pa.RecordBatch.from_pylist(
                [{"ts_ns": hour * HOUR, "vehicles": count} for hour, count in records]
            ),
            state,
        )
        return state

    split_index = data.draw(st.integers(1, len(frames) - 1))
    full_state = compute_state(frames)
    assert (
        detector.merge(
            compute_state(frames[:split_index]), compute_state(frames[split_index:])
        )
        == full_state
    )
    assert full_state["times"][-1] - full_state["times"][0] <= 24 * HOUR


def test_keyed_function_in_batch_mode_matches_streaming_reference(
    spark, awkward, tiny_slices
):
    result_df = apply_per_key(
        load(spark, awkward.folder, "camera_counts"),
        "stream_id",
        "seq",
        FIRST_OCCURRENCES,
    )
    assert_same_rows(result_df, awkward.sql(cameras_sql.USER_KEYED_FUNCTION_STREAM))


def test_chunks_are_full_except_the_last(spark):
    chunks_df = (
        ordering.with_sequence(spark.range(23), "id", chunk_size=10)
        .groupBy("chunk_no")
        .count()
    )
    assert collect_sorted(chunks_df, "count", by="chunk_no") == [(10,), (10,), (3,)]


@pytest.mark.parametrize("count", [2, 1_001])
def test_take_first_rows_per_key_and_globally(spark, count):
    df = spark.range(3_000).withColumn("key", col("id") % 2)
    per_key_df = ordering.sort_by_key_and_order(
        ordering.take_first_rows(df, "id", count, "key"), "key", "id"
    )
    assert column(per_key_df, "id") == [
        *range(0, 2 * count, 2),
        *range(1, 2 * count, 2),
    ]
    assert column(ordering.take_first_rows(df, "id", count), "id") == list(range(count))


def test_select_history_pushes_down_time_filter(spark, awkward):
    events_df = load(spark, awkward.folder, "chat_events")
    since = awkward.rows("chat_events")[0]["ts_ns"]
    selected_df = history.select_history(
        events_df, "room", streams=["Lobby"], since_ns=since, tags={"topic": "drafts"}
    ).select("seq")
    expected = awkward.sql(
        f"SELECT seq FROM chat_events WHERE room = 'Lobby' AND ts_ns >= {since} AND topic = 'drafts'"
    )
    assert_same_rows(selected_df, expected)
    assert f"GreaterThanOrEqual(ts_ns,{since})" in get_physical_plan(
        selected_df, "formatted"
    )


def test_neutral_sentiment_counts_as_negative(spark):
    df = create_series_df(
        spark, label=["POSITIVE", "NEGATIVE", "NEUTRAL"], score=[0.9, 0.6, 0.3]
    )
    signed_df = df.withColumn("sentiment", chat.signed_sentiment("label", "score"))
    means_df = ordering.running_mean(
        signed_df, "key", "seq", "sentiment", into="mean"
    ).orderBy("seq")
    assert column(means_df, "mean") == pytest.approx([0.9, 0.15, 0])


def create_chat_df(spark, timestamps_ms, topics="drafts", texts="hello"):
    return create_series_df(
        spark,
        room="lobby",
        user_name="ann",
        topic=topics,
        ts_ns=[ms * MS for ms in timestamps_ms],
        chat_message=texts,
    )


def test_sessions_end_by_timeout_or_by_message(spark):
    sessions_df = typing_activity.typing_sessions(
        create_chat_df(spark, [0, 2_000, 10_000, 11_000], ["drafts"] * 3 + ["messages"])
    )
    assert collect_sorted(
        sessions_df, "start_ns", "end_ns", "ended_by", by="first_seq"
    ) == [
        (0, 5_000 * MS, "timeout"),
        (10_000 * MS, 11_000 * MS, "message"),
    ]


def test_debounce_keeps_last_edit_of_burst_and_drops_first_draft_after_message(spark):
    topics = ["drafts"] * 4 + ["messages", "drafts", "drafts"]
    assert collect_sorted(
        drafts.debounce(
            create_chat_df(spark, [0, 100, 250, 900, 1_000, 2_000, 3_000], topics)
        ),
        "seq",
    ) == [(2,), (3,), (6,)]


def test_sample_active_typists_supports_custom_interval(spark):
    typists_df = typing_activity.sample_active_typists(
        typing_activity.build_typing_spans(create_chat_df(spark, [1])),
        timedelta(milliseconds=1_500),
    )
    assert sorted(column(typists_df, "at_time")) == [
        datetime(1970, 1, 1, 0, 0, 1, 500_000),
        datetime(1970, 1, 1, 0, 0, 3),
    ]


@pytest.mark.parametrize("max_chars", [1_000, 100], ids=["one broadcast", "several"])
def test_censor_matches_applying_terms_sequentially(spark, max_chars):
    rng = random.Random(5)

    def generate_text(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    terms = [generate_text("aaBéßsk  .*$\\_", 3).strip() for _ in range(60)]
    texts = [
        None,
        "",
        *[generate_text("aAbÉéßẞſK    .*$\\_\n𝐀🙂", 14) for _ in range(3_000)],
    ]
    censor = Censor(
        create_df(
            spark,
            [
                {"position": position, "term": term}
                for position, term in enumerate(terms)
            ],
        ),
        max_chars,
    )
    reference_censor = by_hand.make_censor(filter(None, terms))
    # The shuffle keeps Spark from evaluating the rows before it has optimized the expressions.
    masked_df = censor.apply(
        create_series_df(spark, text=texts).repartition(2), "text", "masked"
    )
    assert collect_sorted(masked_df, "masked") == [
        (reference_censor(text),) for text in texts
    ]


def test_empty_word_list_leaves_text_unchanged(spark):
    censor = Censor(create_df(spark, [{"position": 0, "term": ""}]))
    assert column(
        censor.apply(create_series_df(spark, text=["mud"]), "text", "masked"), "masked"
    ) == ["mud"]
