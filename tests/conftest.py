"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from quern.runtime import build_session
from tests import awkward


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR whose tables the jobs run on",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(request) -> str:
    return str(
        Path(
            os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_all_tables(data_dir)
    return str(data_dir)
