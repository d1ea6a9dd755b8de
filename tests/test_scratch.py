from unittest.mock import Mock

import pytest

from tillstream.scratch import materialize, get_scratch_root
from tillstream.session import overriding


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_root_uses_configured_checkpoint_dir():
    assert (
        get_scratch_root(make_session("yarn", "hdfs:///checkpoints/"))
        == "hdfs:///checkpoints"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session(master))


def test_materialize_writes_files_under_scratch_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_scratch_root(spark).removeprefix("file:") in path for path in files
    )


def test_session_config_is_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.tillstream.test": "1"}
    with pytest.raises(KeyError), overriding(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
