"""Shared fixtures: a single Spark session and the input tables used to test jobs."""

import os
from pathlib import Path

import pytest

from answerlake.session import get_session
from answerlake.sinks.workspace import Workspace
from tests.lakes import write_lake
from tests.odd_lake import generate_edge_case_tables

DEFAULT_LAKES = ["awkward", "sf0.01"]


def pytest_addoption(parser):
    parser.addoption(
        "--lake",
        action="append",
        help="check jobs on these inputs: 'awkward[:seed]', 'empty' or a folder of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "lake" in metafunc.fixturenames:
        lake_names = metafunc.config.getoption("--lake", None) or DEFAULT_LAKES
        metafunc.parametrize("lake", lake_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            # Four cores, and two attempts per task.
            "spark.master": "local[4,2]",
            "spark.sql.shuffle.partitions": "4",
            # The tests run thousands of tiny jobs, so the optimising JIT is not worth its overhead.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def lake(request, spark, tmp_path_factory):
    lake_name, _, seed = request.param.partition(":")
    if lake_name not in ("awkward", "empty"):
        return str(request.getfixturevalue("sample_data") / lake_name)
    tables = generate_edge_case_tables(int(seed or 0)) if lake_name == "awkward" else {}
    return write_lake(tmp_path_factory.mktemp(lake_name), **tables)


@pytest.fixture(scope="session")
def awkward_lake(spark, tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "work")
