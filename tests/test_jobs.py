"""End-to-end tests for jobs on CSV and text files, their side outputs, and the CLI. All emails are synthetic."""

import json
from datetime import datetime

import pytest

from tests.queries import test_ingestion
from tests.support.tables import (
    assert_same_rows,
    column,
    get_physical_plan,
    select_columns,
    rows_of,
)
from tideweir import cli
from tideweir.jobs import (
    alerts,
    books,
    cameras,
    chat,
    logs,
    machines,
    mail,
    retail,
    telemetry,
    tracks,
)
from tideweir.models.encoders import hashing_encoder
from tideweir.plans import cameras_sql, machines_sql
from tideweir.sinks.tables import read_table

DEGREE_KM = 111.319491


def write(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path.parent)


def read_message_values(spark, topic):
    return [
        json.loads(value) for value in column(read_table(spark, topic), "msg_value")
    ]


def test_polling_resumes_after_last_completed_poll(spark, awkward, tmp_path):
    for until in (
        datetime(1960, 1, 1),
        datetime(2024, 3, 10, 2, 45, 10),
        datetime(2024, 3, 10, 2, 45, 20),
        None,
        None,
    ):
        published = machines.poll_measurement(
            spark, awkward.path("machine_readings"), str(tmp_path), until=until
        )
    test_ingestion.assert_each_reading_polled_once(published, awkward)
    assert len(list(tmp_path.glob("readings/commit=*"))) == 2


def test_store_points_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        points = machines.store_points(
            spark, awkward.path("machine_readings"), str(tmp_path)
        )
    assert_same_rows(
        points.drop("date"), awkward.sql(machines_sql.MACHINE_POINTS_STORE)
    )


def test_strict_downsampling_counts_dropped_late_readings(spark, awkward, tmp_path):
    machines.downsample_strictly(spark, awkward.path("machine_readings"), str(tmp_path))
    expected = awkward.sql(
        f"SELECT machine_id, count(*) AS dropped FROM ({machines_sql.MACHINE_LATE_READINGS}) GROUP BY ALL"
    )
    assert_same_rows(read_table(spark, tmp_path / "dropped"), expected)


def test_traffic_job_writes_fleet_totals(spark, awkward, tmp_path):
    cameras.watch_traffic(spark, awkward.path("camera_counts"), str(tmp_path))
    assert_same_rows(
        read_table(spark, tmp_path / "fleet_totals"),
        awkward.sql(cameras_sql.CAMERA_FLEET_TOTALS_STREAM),
    )


def test_distance_job_resumes_with_new_unit_after_replay(spark, tmp_path):
    header = "point_id,latitude,longitude,track_id,time_text"
    output_dir = f"{tmp_path}/output"
    input_dir = write(
        tmp_path / "points/monday.csv",
        header,
        "1,0,0,7,",
        "2,NaN,0,7,",
        "3,0,1,7,n/a",
        "4,5,5,8,",
    )
    for _ in range(2):
        replayed = tracks.replay_distances(spark, input_dir, output_dir)
    assert_same_rows(
        replayed,
        [
            {
                "track_id": 7,
                "distance": DEGREE_KM / 1.609344,
                "unit": "miles",
                "previous_km": DEGREE_KM,
            }
        ],
        1e-6,
    )
    write(tmp_path / "points/tuesday.csv", header, "5,0,2,7,")
    expected = [{"track_id": 7, "distance": 2 * DEGREE_KM / 1.609344, "unit": "miles"}]
    assert_same_rows(
        tracks.total_distances(spark, input_dir, output_dir), expected, 1e-6
    )


def test_alerts_are_sent_only_when_gateway_is_configured(spark, awkward, tmp_path):
    input_path = awkward.path("sensor_samples")
    params = {
        "threshold": 1_000,
        "sender": "lab",
        "recipient": "night shift",
    }
    outbox = rows_of(
        alerts.queue_cpu_alerts(spark, input_path, f"{tmp_path}/quiet", **params)
    )
    assert json.loads(outbox[0]["body"]) == {
        "from": "lab",
        "to": "night shift",
        "text": outbox[0]["alert_text"],
    }
    assert not (tmp_path / "quiet/deliveries").exists()
    alerts.queue_cpu_alerts(
        spark,
        input_path,
        f"{tmp_path}/loud",
        gateway=lambda alert_id, body: None,
        **params,
    )
    delivered = read_table(spark, tmp_path / "loud/deliveries").where(
        "status = 'delivered'"
    )
    assert_same_rows(delivered.select("alert_id"), select_columns(outbox, "alert_id"))


def test_read_room_uses_partition_pruning(spark, awkward, tmp_path):
    view = chat.build_room_view(
        spark,
        *map(awkward.path, ["chat_events", "chat_scores", "word_list"]),
        str(tmp_path),
    )
    room = chat.read_room(spark, str(tmp_path), "Lobby")
    assert_same_rows(room, view.where("room = 'Lobby'"))
    assert "PartitionFilters: [isnotnull(room_bucket" in get_physical_plan(
        room, "formatted"
    )


def test_flag_spam_deduplicates_emails_and_does_not_publish_bodies(spark, tmp_path):
    header = "email_id,received_at,message,spam_label"
    output_dir = f"{tmp_path}/output"
    bodies = ['"lunch notes,\n""see you"""', "free cash prize"]
    labelled_rows = [
        f"{email_id},2024-03-01T00:00:00Z,{bodies[email_id % 2]},{email_id % 2}"
        for email_id in range(20)
    ]
    input_dir = write(
        tmp_path / "emails/first.csv", header, *labelled_rows, labelled_rows[0]
    )
    mail.flag_spam(spark, input_dir, output_dir)
    write(
        tmp_path / "emails/second.csv",
        header,
        labelled_rows[1],
        "21,2024-03-02T00:00:00Z,CASH!,",
        "20,2024-03-02T00:00:00Z,,",
    )
    expected = [
        {"email_id": email_id, "spam_flag": email_id % 2} for email_id in range(22)
    ]
    assert_same_rows(
        mail.flag_spam(spark, input_dir, output_dir).select("email_id", "spam_flag"),
        expected,
    )
    published = read_message_values(spark, f"{output_dir}/predictions")
    assert_same_rows(select_columns(published, "email_id spam_flag"), expected)
    assert set(published[0]) == {
        "email_id",
        "spam_score",
        "spam_flag",
        "inferred_at_ms",
    }


def test_unscored_emails_keep_their_label(spark, awkward, tmp_path):
    labels = {row["email_id"]: row["spam_label"] for row in awkward.rows("emails")}
    first_id, second_id, *_ = labels
    spark.createDataFrame(
        [(first_id, 0.5), (second_id, 0.75), (-1, 1.0)],
        "email_id long, spam_score double",
    ).write.parquet(f"{tmp_path}/scores")
    for _ in range(2):
        stored = mail.write_back_flags(
            spark, awkward.path("emails"), f"{tmp_path}/scores", f"{tmp_path}/output"
        )
    expected = [
        {"email_id": email_id, "spam_label": label}
        for email_id, label in {**labels, first_id: 0, second_id: 1}.items()
    ]
    assert_same_rows(stored.select("email_id", "spam_label"), expected)


def test_incremental_refresh_updates_top_hit_and_embeds_only_new_books(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"
    schema = "seq long, title string, description string"
    for batch in (
        [(5, "Garden", "a war of roses"), (6, "Soup", "leek")],
        [(1, "Armada", "star war"), (2, "Garden", "roses")],
    ):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        hits = books.refresh_and_search(
            spark, input_dir, output_dir, queries=["Star war"], k=2
        )
    assert column(hits.orderBy("stage", "rank"), "seq") == [5, 6, 1, 2]
    assert read_table(spark, f"{output_dir}/vectors").count() == 4
    rebuilt = books.index_books(
        spark, input_dir, output_dir, encoder=hashing_encoder(8), recreate=True
    )
    assert [len(vector) for vector in column(rebuilt, "embeddings")] == [8, 8, 8]


def test_revenue_is_aggregated_per_chunk_of_each_export(spark, tmp_path):
    lines = [
        "3,1,007,1,,soon",
        "1,1,007,2,1.5,3/1/2024 9:00",
        "2,1,007,-1,1.0,",
        "4,1,,1,1.0,",
        "5,1,7 ,1,NaN,",
    ]
    header = "line_id,invoice_no,stock_code,quantity,price,invoice_date"
    input_dir = write(tmp_path / "export/lines.csv", header, *lines)
    for _ in range(2):
        revenue = retail.revenue_per_chunk(
            spark, input_dir, f"{tmp_path}/output", chunk_rows=2
        )
    assert sorted(map(tuple, revenue.collect())) == [
        (0, "007", 2.0),
        (1, "007", 0.0),
        (2, "7 ", 0.0),
    ]
    write(tmp_path / "export/later.csv", header, "1,2,007,4,2.0,")
    revenue = retail.revenue_per_chunk(
        spark, input_dir, f"{tmp_path}/output", chunk_rows=2
    )
    assert sorted(map(tuple, revenue.collect()))[3:] == [(3, "007", 8.0)]


def test_load_ticks_parses_text_files_and_quarantines_invalid_lines_with_reason(
    spark, tmp_path
):
    input_dir = write(
        tmp_path / "ticks/match.jsonl",
        '{"steamid": "7", "Ping": 12}',
        "{cut off",
        '{"Ping": "high"}',
    )
    table = telemetry.load_ticks(
        spark,
        input_dir,
        f"{tmp_path}/output",
        types={"Ping": "int"},
        load_time=datetime(2024, 3, 12),
    )
    assert select_columns(table, "line_id ping timestamp") == [
        {"line_id": 0, "ping": 12, "timestamp": datetime(2024, 3, 12)}
    ]
    quarantine = read_table(spark, tmp_path / "output/quarantine").select(
        "line_id", "line_text", "problem"
    )
    assert sorted(map(tuple, quarantine.collect())) == [
        (1, "{cut off", "not one JSON object"),
        (2, '{"Ping": "high"}', "Ping is not a valid int"),
    ]


def test_cli_consumes_shipped_logs(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    input_dir = write(
        tmp_path / "logs/edge.log",
        '{"host": "a.example", "request": "GET /"}',
        "",
        "restarted",
    )
    shipped = logs.ship_logs(spark, input_dir, f"{tmp_path}/shipped").orderBy("line_no")
    assert column(shipped, "host") == ["a.example", None, None]
    topic = f"{tmp_path}/shipped/access_log"
    cli.main(
        [
            "--show",
            "5",
            "read-log-topic",
            topic,
            f"{tmp_path}/read",
            "--fields",
            "request",
            "--files-per-batch",
            "1",
        ]
    )
    assert "GET /" in capsys.readouterr().out
    assert sorted(
        column(read_table(spark, tmp_path / "read/requests"), "message_key")
    ) == ["0", "1", "2"]


def test_cli_runs_predefined_query(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(
        [
            "query",
            "camera_high_water_marks",
            awkward.folder,
            "--output",
            f"{tmp_path}/marks",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/marks"),
        awkward.sql(cameras_sql.CAMERA_HIGH_WATER_MARKS),
    )


def test_cli_parses_arguments_by_type():
    parse = cli.build_parser().parse_args
    assert (
        parse(
            ["downsample-to-points", "in", "out", "--window", "0.5"]
        ).window.microseconds
        == 500_000
    )
    assert parse(
        ["handle-events", "in", "out", "--routes", '{"ON": "start"}']
    ).routes == {"ON": "start"}
    assert (
        parse(["queue-cpu-alerts", "in", "out", "--gateway", "builtins:print"]).gateway
        is print
    )
    with pytest.raises(SystemExit):
        parse(["export-samples", "in", "out"])
