import os

import pytest

from tests import compare


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs a streaming job or writes many outputs")


@pytest.fixture(scope="session")
def spark():
    from blotter.session import get_session

    session = get_session(
        "blotter-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the odd tables)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def duck():
    return compare.Duck()
