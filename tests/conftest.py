import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, settings
from zellige.session import start_session
from zellige.sources.tables import TableFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "zellige-tests",
        {
            # Retry failed tasks once to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler, which is not worth its overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    """Configure Spark so that small inputs exercise the same code paths as large ones."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def folder(spark, tmp_path):
    return TableFolder(spark, str(tmp_path / "tables"))


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def largest_sample_dir():
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory)
    return str(directory)
