"""Shared fixtures: the Spark session and the datasets used by query tests."""

import os
from pathlib import Path

import pytest

from tests.support.awkward_tables import write_edge_case_tables
from tests.support.tables import Tables
from tideweir.operators.timeline import SLICE_ROWS_SETTING
from tideweir.session import build_session, overridden

EDGE_CASES = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=EDGE_CASES,
        help=f"comma-separated folders of TEST_DATA_DIR to check the queries on; '{EDGE_CASES}' is built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    # A time zone with a half-hour offset and DST exposes any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # The suite runs thousands of tiny queries, too short-lived to benefit from the optimizing JIT compiler.
    settings["spark.driver.extraJavaOptions"] = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session(
        master="local[4]", settings=settings | {"spark.driver.memory": "3g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Split every key with more than a few rows to simulate hot-key splitting on a cluster."""
    with overridden(spark, {SLICE_ROWS_SETTING: "7"}):
        yield


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Tables(write_edge_case_tables(tmp_path_factory.mktemp(EDGE_CASES)))


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(request):
    if request.param != EDGE_CASES:
        return Tables(request.getfixturevalue("data_folder") / request.param)
    request.getfixturevalue("tiny_slices")
    return request.getfixturevalue("awkward")
