import os

import pytest

from larderline.session import get_session
from larderline.storage.warehouse import Warehouse
from tests.support import awkward
from tests.support.tables import low_size_thresholds, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that uses all cores and retries failed tasks, as a cluster would."""
    session = get_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(params=["usual limits", "tiny limits"])
def either_limits(spark, request):
    """Run a test with default size thresholds, then low ones that force large-input code paths."""
    with low_size_thresholds(spark, enabled=request.param == "tiny limits"):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
