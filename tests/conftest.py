"""Shared fixtures for the Spark session and the input tables."""

import os
from pathlib import Path

import pytest

from tablelearn.session import session_builder
from tests.builders import write_empty_tables, write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="subfolder of TEST_DATA_DIR to run jobs on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tests")
        # Retry each failed task once, to mimic task retries on a cluster.
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to catch dates that wrongly depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    """Directory of sample tables at the scale factor selected by `--scale`."""
    return sample_data_dir(request.config.getoption("--scale", "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Directory of sample tables with enough photos to evaluate model accuracy."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, data_dir) -> str:
    """Directory of small edge-case tables with malformed rows, duplicates and extreme values."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, data_dir)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_dir) -> str:
    """Directory in which every table is empty, except for the saved models."""
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder, data_dir)
    return str(folder)


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request) -> str:
    """Input directory, parametrized over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
