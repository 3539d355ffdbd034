"""Tests for the streaming source that polls a measurement table. All readings are synthetic."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.crashes import delete_last_commit
from tests.support.tables import assert_same_rows, column, select_columns
from tests.test_restarts import RETRY_OPTIONS
from tideweir.functions.columns import to_schema
from tideweir.jobs import machines
from tideweir.sinks.tables import read_table
from tideweir.sources.polling import MISSED_POLL, PollingStreamReader
from tideweir.sources.schemas import MACHINE_READINGS
from tideweir.streaming.progress import ProgressLog

NOON = datetime(2024, 3, 10, 12, tzinfo=UTC)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def at(offset_seconds):
    return NOON + timedelta(seconds=offset_seconds)


def create_reader(table_dir, time_type=TIMESTAMP_TYPE, **overrides):
    schema = pa.schema({"seq": pa.int64(), "time": time_type, MISSED_POLL: pa.bool_()})
    options = {
        "interval": 30 * 10**6,
        "settle": 0,
        "until": 2**62,
        "task_bytes": 1,
    } | overrides
    return PollingStreamReader(schema, table_dir.as_uri(), "time", "seq", **options)


def store(table_dir, first_seq, times, time_type=TIMESTAMP_TYPE):
    table = pa.table(
        {
            "seq": range(first_seq, first_seq + len(times)),
            "time": pa.array(times, time_type),
        }
    )
    pq.write_table(table, table_dir / f"{first_seq}.parquet", row_group_size=2)


def polled(reader, start, end):
    return [
        row
        for partition in reader.partitions(start, end)
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 200), min_size=1, max_size=5), max_size=5),
    st.booleans(),
)
def test_rows_are_read_exactly_once_and_replay_is_deterministic(
    tmp_path_factory, writes, as_string
):
    table_dir = tmp_path_factory.mktemp("measurement")
    time_type = pa.string() if as_string else TIMESTAMP_TYPE
    reader = create_reader(table_dir, time_type)
    offsets = [reader.initialOffset()]
    batches = []
    written_seconds = []
    for seconds in writes:
        times = [
            f"{at(second):%Y-%m-%dT%H:%M:%S.0}" if as_string else at(second)
            for second in seconds
        ]
        store(table_dir, len(written_seconds), times, time_type)
        offsets.append(reader.latestOffset())
        batches.append(polled(reader, *offsets[-2:]))
        last_poll = max(written_seconds, default=-1) // 30 * 30 + 30
        assert column(batches[-1], "seq") == list(
            range(len(written_seconds), len(written_seconds) + len(seconds))
        )
        assert column(batches[-1], MISSED_POLL) == [
            second < last_poll for second in seconds
        ]
        written_seconds += seconds
    assert reader.latestOffset() == offsets[-1]
    assert [
        polled(create_reader(table_dir, time_type), *bounds)
        for bounds in zip(offsets, offsets[1:])
    ] == batches


def test_partitions_include_only_row_groups_in_offset_range(tmp_path):
    store(tmp_path, 0, [at(second) for second in range(0, 120, 15)])
    (tmp_path / "_unfinished").write_text("a writer's own file")
    start_reader, end_reader = (
        create_reader(tmp_path, until=int(at(second).timestamp()) * 10**6)
        for second in (59, 90)
    )
    partitions = end_reader.partitions(
        start_reader.latestOffset(), end_reader.latestOffset()
    )
    assert [list(partition.row_groups.values()) for partition in partitions] == [
        [[1]],
        [[2]],
    ]
    with pytest.raises(ValueError, match="go back"):
        end_reader.partitions(end_reader.latestOffset(), start_reader.latestOffset())


def test_poll_waits_for_wall_clock_and_settle_delay(tmp_path):
    now = datetime.now(UTC)
    store(tmp_path, 0, [now + timedelta(minutes=minutes) for minutes in (-20, -5, 5)])
    for settle_minutes, expected_seqs in ((0, [0, 1]), (10, [0])):
        reader = create_reader(tmp_path, settle=settle_minutes * 60 * 10**6)
        assert (
            column(polled(reader, reader.initialOffset(), reader.latestOffset()), "seq")
            == expected_seqs
        )


def store_readings(table_dir, *readings):
    """Write (seq, machine ID, event time, storage time) tuples to Parquet. Times are in seconds after ``NOON``."""
    rows = [
        {
            "seq": seq,
            "machine_id": machine_id,
            "time_recorded": f"{at(event_sec):%Y-%m-%dT%H:%M:%S.%f}",
            "stored_at": at(stored_sec),
        }
        for seq, machine_id, event_sec, stored_sec in readings
    ]
    schema = to_arrow_schema(to_schema(f"{MACHINE_READINGS}, stored_at timestamp"))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{readings[0][0]}.parquet"
    )


def test_follow_measurement_recovers_from_mid_interval_crash_and_reports_each_run(
    spark, tmp_path
):
    table_dir = tmp_path / "table"
    output_dir = f"{tmp_path}/output"
    store_readings(
        table_dir, (1, "a", 0, 1), (2, "b", 29, 30), (3, None, 31, 31), (4, "a", 30, 35)
    )
    machines.follow_measurement(spark, str(table_dir), output_dir)
    delete_last_commit(f"{output_dir}/polling")
    store_readings(table_dir, (5, "b", 40, 40), (6, "a", 10, 95), (7, "a", 95, 95))
    outputs = machines.follow_measurement(
        spark, str(table_dir), output_dir, options=RETRY_OPTIONS
    )

    def build_poll_rows(*pairs):
        return [
            {"seq": seq, "poll_time": at(second).replace(tzinfo=None)}
            for seq, second in pairs
        ]

    assert_same_rows(
        select_columns(outputs["published"], "seq poll_time"),
        build_poll_rows((1, 30), (4, 60), (5, 60), (7, 120)),
    )
    assert_same_rows(
        select_columns(outputs["late"], "seq poll_time"),
        build_poll_rows((2, 60), (6, 120)),
    )
    assert set(to_schema(MACHINE_READINGS).names) <= set(outputs["late"].columns)
    assert (
        outputs["published"]
        .where("message_key = machine_id")
        .select("uuid")
        .distinct()
        .count()
        == 4
    )
    report_df = (
        ProgressLog(spark, f"{output_dir}/progress")
        .by_run()
        .select("run_no", "counter", "records")
    )
    assert sorted(report_df.collect()) == [
        (1, "late", 1),
        (1, "published", 2),
        (2, "late", 1),
        (2, "published", 2),
    ]


def test_event_time_polling_never_rewinds_and_retains_late_rows(spark, tmp_path):
    runs = [
        ([(1, "a", 0, 0), (2, "a", 40, 40)], None),
        ([(3, "a", 59, 70)], at(0)),
        ([(4, "a", 60, 70)], None),
    ]
    for readings, until in runs:
        store_readings(tmp_path / "table", *readings)
        published_df = machines.poll_measurement(
            spark, f"{tmp_path}/table", f"{tmp_path}/output", until=until
        )
    assert sorted(column(published_df, "seq")) == [1, 2, 4]
    assert column(read_table(spark, tmp_path / "output/late"), "seq") == [3]
