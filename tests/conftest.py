import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_warehouse, write_empty_warehouse
from tillrank import get_session

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample warehouses."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def warehouse(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_warehouse(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory) -> str:
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory) -> str:
    return write_empty_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["warehouse", "awkward_warehouse"])
def any_warehouse(request) -> str:
    return request.getfixturevalue(request.param)
