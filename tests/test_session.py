"""Test that intermediate results are written only to the cluster's shared directory."""

from unittest import mock

import pytest

from tideweir.session import cached, get_checkpoint_dir, new_work_dir


def create_session(master, checkpoint_dir):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_work_dirs_are_unique_and_under_checkpoint_dir():
    spark = create_session("yarn", "hdfs:///shared/")
    first_dir = new_work_dir(spark, "job")
    second_dir = new_work_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith("hdfs:///shared/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(create_session(master, None))


def test_df_is_unpersisted_only_by_context_that_cached_it(spark):
    with cached(spark.range(5)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
