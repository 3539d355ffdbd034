"""Tests that results stay correct when executor loss removes shuffle outputs and cached blocks."""

from unittest import mock

import pytest

from tests.support.tables import assert_same_rows
from tideweir.folders import Location
from tideweir.plans import cameras, cameras_sql, sensors, sensors_sql


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, forcing Spark to recompute any it still needs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (cameras.camera_fleet_totals_running, cameras_sql.CAMERA_FLEET_TOTALS_RUNNING),
        (sensors.pressure_episode_job, sensors_sql.PRESSURE_EPISODE_JOB),
    ],
    ids=["checkpointed table query", "stream with cached batches"],
)
def test_query_recovers_from_executor_loss_between_steps(
    spark, awkward, tiny_slices, query, sql
):
    original_rename = Location.rename_to

    def rename_with_executor_loss(source, destination):
        original_rename(source, destination)
        simulate_executor_loss(spark)

    with mock.patch.object(Location, "rename_to", rename_with_executor_loss):
        result = query(spark, awkward.folder)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(result, awkward.sql(sql))
