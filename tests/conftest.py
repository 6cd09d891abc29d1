"""Shared fixtures for the Spark session and test data directories."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from duewatch.session import LOCAL_SETTINGS, build_session
from tests.helpers import write_tables
from tests.odd_rows import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """A session with an unusual time zone and ASCII encoding, to expose dependence on either."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    java_options_key = "spark.driver.extraJavaOptions"
    config_overrides = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        java_options_key: f"{LOCAL_SETTINGS[java_options_key]} -Dfile.encoding=US-ASCII",
    }
    session = build_session("local[*]", LOCAL_SETTINGS | config_overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables with realistic structure and data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """The sample tables at a scale large enough to evaluate models and estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Small tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="module")
def side_by_side():
    """Run all cases of a parametrised test concurrently and wait for the current case's result.

    Small Spark jobs leave most cores idle, so this speeds up tests with many independent cases.
    """
    pool, futures = ThreadPoolExecutor(4), {}

    def run_case(request, check):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    yield run_case
    pool.shutdown(cancel_futures=True)
