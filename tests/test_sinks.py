"""Tests that table, topic, collection and alert sinks write atomically and idempotently."""

import shutil
import urllib.request
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, timestamp_seconds

from tests.support.tables import (
    assert_same_rows,
    column,
    create_df,
    group_rows,
    get_physical_plan,
    select_columns,
    rows_of,
)
from tideweir.operators.messages import decode_records, encode_messages
from tideweir.sinks.alerts import Webhook, deliver_alerts
from tideweir.sinks.collection import VectorCollection
from tideweir.sinks.points import PointTable
from tideweir.sinks.tables import (
    RETAINED_VERSIONS,
    AppendTable,
    KeyedTable,
    list_folders,
    list_superseded,
    read_table,
)
from tideweir.sinks.topics import TopicFolder, kafka_producer_options
from tideweir.sinks.writers import ParquetChunkWriter, write_with


def pairs(spark, **values):
    return create_df(
        spark, [{"key": key, "value": value} for key, value in values.items()]
    )


def as_dict(df):
    return {row["key"]: row["value"] for row in rows_of(df)}


def test_append_table_is_created_from_type_map_and_resolves_columns_by_name(
    spark, tmp_path
):
    table = AppendTable(
        spark, tmp_path, {"value": "double", "key": "string", "note": "string"}
    )
    assert read_table(spark, tmp_path).count() == 0
    table.append(pairs(spark, a=1))
    assert rows_of(read_table(spark, tmp_path)) == [
        {"value": 1.0, "key": "a", "note": None}
    ]
    with pytest.raises(ValueError, match="holds"):
        AppendTable(spark, tmp_path, {"value": "string"})


def test_append_is_idempotent_per_token_across_writers(spark, tmp_path):
    for token in ("first", "first", "second"):
        AppendTable(spark, tmp_path).append(pairs(spark, **{token: 1}), token)
    assert sorted(column(spark.read.parquet(str(tmp_path)), "key")) == [
        "first",
        "second",
    ]
    assert column(AppendTable(spark, tmp_path).read(before="second"), "key") == [
        "first"
    ]


def test_failed_append_commits_no_rows(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    df = spark.range(100, numPartitions=8)
    with pytest.raises(PySparkException):
        table.append(df.where(assert_true(col("id") < 99).isNull()), "batch")
    assert table.read().count() == 0
    table.append(df, "batch")
    assert table.read().count() == 100


def test_upsert_overwrites_by_key_with_snapshot_isolation(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "key")

    def upsert(token, **values):
        table.upsert(pairs(spark, **values).replace("none", None), token)

    upsert("1", a=1, b=1, none=1)
    snapshot_df = table.read()
    upsert("2", b=2, none=2, c=2)
    upsert("3", b=3)
    upsert("2", b=99)
    assert as_dict(snapshot_df) == {"a": 1, "b": 1, None: 1}
    assert as_dict(table.read(before="3")) == {"a": 1, "b": 2, None: 2, "c": 2}
    assert sorted(column(read_table(spark, tmp_path), "value")) == [1, 2, 2, 3]


def test_repeated_upserts_preserve_data_and_clean_up_only_own_old_commits(
    spark, tmp_path
):
    KeyedTable(spark, tmp_path, "key").upsert(pairs(spark, old=0), "earlier-run")
    table = KeyedTable(spark, tmp_path, "key")
    for step in range(10):
        table.upsert(
            pairs(spark, latest=step, **{f"k{step}": step}),
            f"step{step}",
            {"step": step},
        )
    assert as_dict(table.read()) == {
        "old": 0,
        "latest": 9,
        **{f"k{step}": step for step in range(10)},
    }
    assert (
        as_dict(table.read(before="step9"))["latest"]
        == table.notes(before="step9")["step"]
        == 8
    )
    tokens = {folder.name.split("-", 1)[-1] for folder in tmp_path.glob("commit=*")}
    assert "earlier-run" in tokens
    assert "step0" not in tokens


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "key")
    table.upsert(pairs(spark, a=1, b=1, c=1).union(pairs(spark, a=2)))
    table.upsert(
        pairs(spark, a=3).union(pairs(spark, a=4)), remove=pairs(spark, a=0, b=0)
    )
    assert sorted(column(table.read(), "value")) == [1, 3, 4]
    for value in (5, 6):
        table.upsert(pairs(spark, c=value))
    assert sorted(column(table.read(), "value")) == [3, 4, 6]


def test_single_key_lookup_and_upsert_prune_other_partitions(spark, tmp_path):
    def get_partitions(paths):
        return {
            part
            for path in paths
            for part in Path(path).parts
            if part.startswith("range=")
        }

    df = spark.range(10_000).selectExpr(
        "id", "nullif(id div 1000, 0) AS range", "-1 AS value"
    )
    table = KeyedTable(spark, tmp_path, ["range", "id"], divided_by="range")
    table.upsert(df)
    single_key_df = df.where("id = 7")
    for step in range(2):
        table.upsert(single_key_df.withColumn("value", lit(step)))
    first_commit, *later_commits = sorted(tmp_path.glob("commit=*"))
    assert len(get_partitions(first_commit.iterdir())) == 10
    assert len(later_commits) == 2
    assert (
        len(
            get_partitions(
                path for commit in later_commits for path in commit.iterdir()
            )
        )
        == 1
    )
    assert len(get_partitions(table.rows_for(single_key_df).inputFiles())) == 1
    assert column(table.rows_for(single_key_df), "value") == [1]
    assert read_table(spark, tmp_path).count() == 10_000

    table.upsert(df.limit(0), remove=df.where("range = 9"))
    parquet_df = spark.read.parquet(*column(list_folders(spark, tmp_path), "folder"))
    assert sorted(map(tuple, parquet_df.collect())) == [
        (key, 1 if key == 7 else -1) for key in range(9_000)
    ]


def test_lists_superseded_commits_from_previous_runs(spark, tmp_path):
    for run in range(RETAINED_VERSIONS + 2):
        KeyedTable(spark, tmp_path / "keyed", "key").replace(pairs(spark, a=run))
    for folder in column(list_superseded(spark, tmp_path / "keyed"), "folder"):
        shutil.rmtree(folder)
    assert len(list(tmp_path.glob("keyed/commit=*"))) == RETAINED_VERSIONS
    assert as_dict(read_table(spark, tmp_path / "keyed")) == {
        "a": RETAINED_VERSIONS + 1
    }


def test_writer_respects_max_tasks_and_writes_deterministic_chunks(spark, tmp_path):
    for num_partitions in (1, 5):
        writer = ParquetChunkWriter((tmp_path / str(num_partitions)).as_uri())
        write_with(
            spark.range(400, numPartitions=num_partitions),
            writer,
            "id",
            "batch",
            chunk_rows=2,
            max_tasks=3,
        )
    first, second = (
        {file.name: pq.read_table(file) for file in (tmp_path / name).iterdir()}
        for name in "15"
    )
    assert first == second
    assert {name.split("-")[1] for name in first} == {"0", "1", "2"}


def test_offsets_are_contiguous_across_batches_and_writers(
    spark, tmp_path, tiny_slices
):
    batches = [
        [(seq, f"key {seq % 5}") for seq in range(40)],
        [(40, "key 0")],
        [(seq, None) for seq in range(41, 80)],
    ]
    for batch in batches:
        df = spark.createDataFrame(batch, "seq int, key string")
        TopicFolder(spark, tmp_path / "events", partitions=3).publish(
            encode_messages(df, "key"), "seq"
        )
    messages = rows_of(
        decode_records(read_table(spark, tmp_path / "events"), "seq int, key string")
    )
    assert sorted(column(messages, "seq")) == list(range(80))
    assert set(column(messages, "topic")) == {"events"}
    for partition in group_rows(messages, "partition_no", "seq").values():
        assert column(partition, "msg_offset") == list(range(len(partition)))
    for key, df in group_rows(messages, "key").items():
        assert len(set(column(df, "partition_no"))) == (3 if key is None else 1)
    with pytest.raises(ValueError, match="3 partitions"):
        TopicFolder(spark, tmp_path / "events", partitions=4)


def test_large_batch_offsets_are_assigned_with_bounded_task_size(
    spark, tmp_path, tiny_slices, monkeypatch
):
    monkeypatch.setattr("tideweir.sinks.topics.MESSAGES_PER_TASK", 50)
    topic = TopicFolder(spark, tmp_path, partitions=1)
    for start in (0, 1_000):
        topic.publish(
            encode_messages(spark.range(start, start + 1_000), lit("hot")), "id"
        )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("commit=*/*.parquet")
        )
        <= 150
    )
    messages = decode_records(topic.read(), "id long").select("id", "msg_offset")
    assert_same_rows(
        messages, [{"id": offset, "msg_offset": offset} for offset in range(2_000)]
    )


@pytest.mark.parametrize(
    ("compression", "codec"), [("gzip", "GZIP"), ("none", "UNCOMPRESSED")]
)
def test_topic_compression(spark, tmp_path, compression, codec):
    TopicFolder(spark, tmp_path, compression=compression).publish(
        encode_messages(pairs(spark, a=1), "key"), "value"
    )
    footers = [pq.read_metadata(file) for file in tmp_path.glob("commit=*/*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {codec}


def test_kafka_producer_sets_linger_when_compression_is_enabled():
    assert kafka_producer_options("broker:9092", "logs") == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "logs",
    }
    options = kafka_producer_options("broker:9092", "logs", "gzip")
    assert (options["kafka.compression.type"], options["kafka.linger.ms"]) == (
        "gzip",
        "1000",
    )


def test_points_merge_field_by_field_across_writes(spark, tmp_path):
    table = PointTable(spark, tmp_path)

    def write_readings(measurement, fields, *readings):
        df = create_df(spark, readings).withColumn("time", timestamp_seconds(lit(0)))
        table.write_points(df, measurement, ["site", "absent"], fields)

    write_readings(
        "m",
        ["a", "b"],
        {"seq": 1, "site": "x", "a": 1, "b": 1},
        {"seq": 9, "site": "x", "a": 9, "b": None},
    )
    for measurement in ("m", "m", "other"):
        write_readings(
            measurement,
            ["a", "b", "c"],
            {"seq": 5, "site": "x", "a": 5, "b": 5, "c": 5},
        )
    points = table.read_points().where("measurement = 'm' AND date = DATE'1970-01-01'")
    assert select_columns(points, "seq tags fields") == [
        {"seq": 9, "tags": {"site": "x"}, "fields": {"a": 9, "b": 5, "c": 5}}
    ]
    assert (
        "measurement"
        in get_physical_plan(points, "formatted")
        .partition("PartitionFilters")[2]
        .splitlines()[0]
    )


def test_points_are_read_without_shuffle_and_only_duplicates_rewrite_date_partition(
    spark, tmp_path
):
    table = PointTable(spark, tmp_path)
    for seq, second in enumerate([0, 86_400, 60, 120, 60]):
        df = create_df(spark, [{"seq": seq, "heat": seq}]).withColumn(
            "time", timestamp_seconds(lit(second))
        )
        table.write_points(df, "m", [], ["heat"])
    assert "Exchange" not in get_physical_plan(table.read_points())
    assert sorted(column(table.read_points(), "seq")) == [0, 1, 3, 4]
    commits = sorted(tmp_path.glob("commit=*"))
    row_counts = [
        sum(pq.read_metadata(file).num_rows for file in commit.rglob("*.parquet"))
        for commit in commits
    ]
    assert row_counts == [1, 1, 1, 1, 3]


def test_collection_enforces_vector_dimension_until_recreated(spark, tmp_path):
    vectors = {
        1: [3.0, 4.0],
        2: [0.0, 0.0],
        3: [1.0],
        4: [float("nan"), 1.0],
        0: [9.0, 9.0],
    }
    documents = create_df(
        spark,
        [
            {"doc_uuid": "a", "seq": seq, "embeddings": vector}
            for seq, vector in vectors.items()
        ],
    )
    collection = VectorCollection(spark, tmp_path, 2, "seq bigint", "seq")
    collection.upsert(documents.where("seq > 0"))
    collection.upsert(documents.where("seq = 0"))
    assert select_columns(collection.read(), "seq norm") == [{"seq": 1, "norm": 5}]
    assert sorted(column(collection.refused(documents), "seq")) == [2, 3, 4]
    with pytest.raises(ValueError, match="length 2"):
        VectorCollection(spark, tmp_path, 1, "seq bigint", "seq")
    assert (
        VectorCollection(spark, tmp_path, 1, "seq bigint", "seq", recreate=True)
        .read()
        .count()
        == 0
    )


def test_alerts_are_retried_until_delivered_or_max_attempts(spark, tmp_path):
    call_log_path = str(tmp_path / "calls")

    def flaky_gateway(alert_id, body):
        with open(call_log_path, "a") as file:
            file.write(f"{alert_id}\n")
        if body == "never" or (
            body == "second time"
            and Path(call_log_path).read_text().count(alert_id) < 2
        ):
            raise ConnectionError("refused")

    outbox = pairs(spark, a="at once", b="second time", c="never").toDF(
        "alert_id", "body"
    )
    for _ in range(3):
        deliveries = deliver_alerts(
            outbox, tmp_path / "deliveries", flaky_gateway, max_attempts=2
        )
    assert sorted(Path(call_log_path).read_text().split()) == ["a", "b", "b", "c", "c"]
    expected = [
        {"alert_id": "a", "status": "delivered", "attempts": 1, "error": None},
        {"alert_id": "b", "status": "delivered", "attempts": 2, "error": None},
        {
            "alert_id": "c",
            "status": "failed",
            "attempts": 2,
            "error": "ConnectionError: refused",
        },
    ]
    assert_same_rows(deliveries, expected)


def test_webhook_posts_body_with_idempotency_key():
    with mock.patch.object(urllib.request, "urlopen") as urlopen:
        Webhook("https://hooks.example/alerts")("id-1", '{"text": "é"}')
    request = urlopen.call_args.args[0]
    assert (
        request.method,
        request.data.decode(),
        request.get_header("Idempotency-key"),
    ) == ("POST", '{"text": "é"}', "id-1")
