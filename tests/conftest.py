import os

import pytest

from riskloom.runtime import build_session
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.helpers")


def pytest_collection_modifyitems(items):
    """Run the runtime tests first: they list the session's files, and some operators add more."""
    items.sort(key=lambda item: item.path.name != "test_runtime.py")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Split small test tables into multiple range partitions, as large tables would be.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def out_dir(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "nested" / "out")
