"""Shared fixtures. Job tests run on the smallest provided dataset and on generated edge-case tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tabfit.session import build_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", action="append", help="run the job tests on this folder instead"
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        data_dirs = metafunc.config.getoption("tables", None) or ["sf0.001", None]
        ids = [Path(directory or "built").name for directory in data_dirs]
        metafunc.parametrize("data_dir", data_dirs, ids=ids, indirect=True)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # AQE would otherwise coalesce tiny tables into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.make_all_tables()
    )


@pytest.fixture(scope="session")
def given_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data_dir(request) -> str:
    if request.param is None:
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("given_tables") / request.param)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
