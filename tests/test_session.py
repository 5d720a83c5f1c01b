from unittest import mock

import pytest

from fairlake import Lake
from fairlake.session import run_concurrently, get_shared_dir, materialize


def create_session(master: str, checkpoint_dir: str | None):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_dir_uses_configured_checkpoint_dir():
    assert get_shared_dir(create_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_session(master, None))


def test_local_session_falls_back_to_temp_dir():
    spark = create_session("local[2]", None)
    shared_dir = get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_scratch_data_is_stored_in_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file://")
    assert shared_dir in Lake.scratch(spark).root
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
