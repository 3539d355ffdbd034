"""Tests for exposing stored results as catalog tables that can be queried with SQL."""

import pytest
from pyspark.errors import PySparkException

from tests.support.tables import get_physical_plan
from tideweir.operators.keyed import split_new_existing
from tideweir.session import overridden
from tideweir.sinks.catalog import BucketedTable, run_sql
from tideweir.sinks.tables import AppendTable, KeyedTable, read_table

SCHEMA = "id bigint, value bigint"


def values(spark, start, end, value):
    return spark.range(start, end).selectExpr("id", f"{value}L AS value")


@pytest.fixture
def table(spark, tmp_path):
    table = BucketedTable(
        spark, "results", f"{tmp_path}/it's here", "id", SCHEMA, buckets=4
    )
    assert spark.sql("SELECT * FROM results").collect() == []
    table.upsert(values(spark, 0, 100, 1), "first")
    yield table
    spark.sql("DROP TABLE IF EXISTS results")


def test_upsert_is_idempotent_and_readers_keep_their_snapshot(spark, table):
    count_query = "SELECT value, count(*) FROM results GROUP BY value ORDER BY value"
    snapshot_df = spark.sql(count_query)
    for value in (2, 99):
        table.upsert(values(spark, 90, 120, value), "second")
    assert spark.sql(count_query).collect() == [(1, 90), (2, 30)]
    assert snapshot_df.collect() == [(1, 100)]
    assert read_table(spark, table.folder.path).count() == 120
    with pytest.raises(PySparkException, match="is null"):
        table.upsert(values(spark, 0, 9, 3).replace(5, None))
    assert spark.sql(count_query).collect() == [(1, 90), (2, 30)]


def test_lookup_prunes_buckets_and_join_does_not_shuffle_bucketed_side(spark, table):
    lookup_df = spark.sql("SELECT * FROM results WHERE id = 7")
    assert (
        lookup_df.rdd.getNumPartitions(),
        spark.table("results").rdd.getNumPartitions(),
    ) == (1, 4)
    # Spark prunes buckets either way, but the plan only reports the selected buckets for a bucketed scan.
    with overridden(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(
            lookup_df.select("value")
        )
    assert lookup_df.collect() == [(7, 1)]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new, existing = split_new_existing(
            values(spark, 95, 110, 2), spark.table("results"), "id", null_keys=False
        )
        assert [get_physical_plan(df).count("Exchange") for df in (new, existing)] == [
            1,
            1,
        ]
        assert all("Bucketed: true" in get_physical_plan(df) for df in (new, existing))
        assert (new.count(), existing.count()) == (10, 5)


def test_new_session_registers_any_table_type_without_copying_data(
    spark, table, tmp_path
):
    KeyedTable(spark, tmp_path / "keyed", "id").upsert(values(spark, 0, 3, 10))
    AppendTable(spark, tmp_path / "appended").append(values(spark, 2, 5, 100))
    spark.sql("DROP TABLE results")
    files_before = sorted(tmp_path.rglob("*.parquet"))
    table_paths = {
        "results": table.folder.path,
        "keyed": f"{tmp_path}/keyed",
        "appended": f"{tmp_path}/appended",
    }
    statement = "SELECT * FROM results JOIN keyed USING (id) JOIN appended USING (id)"
    assert run_sql(spark.newSession(), statement, tables=table_paths).collect() == [
        (2, 1, 10, 100)
    ]
    assert sorted(tmp_path.rglob("*.parquet")) == files_before


def test_rejects_conflicting_table_name(spark, table, tmp_path):
    with pytest.raises(ValueError, match="different table"):
        BucketedTable(spark, "results", f"{tmp_path}/other", "id", SCHEMA, buckets=8)
    assert spark.table("results").count() == 100
