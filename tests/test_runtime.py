import zipfile
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from riskloom import runtime


def build_session_without_shared_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(build_session_without_shared_dir(master))


def test_local_mode_sets_default_checkpoint_dir():
    session = build_session_without_shared_dir("local[2]")
    shared_dir = runtime.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_scratch_table_is_written_to_shared_dir_and_deleted_on_exit(spark):
    with runtime.ScratchTable(spark.range(5)) as df:
        file_path = Path(urlparse(df.inputFiles()[0]).path)
        assert df.count() == 5 and file_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file_path.parent.exists() and file_path.parent.parent.exists()


def test_package_is_shipped_to_executors_once(spark):
    runtime.ship_package(spark)
    runtime.ship_package(spark)
    (archive,) = spark.sparkContext.listFiles
    with zipfile.ZipFile(urlparse(archive).path) as package:
        assert "riskloom/models/trees.py" in package.namelist()


def test_collect_at_most_raises_above_row_limit(spark):
    assert len(runtime.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        runtime.collect_at_most(spark.range(4), 3, "rows")
