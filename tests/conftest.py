"""Fixtures shared by all tests."""

import os

import pytest

from funnelmill import Warehouse
from funnelmill.session import build_session
from tests.odd_data import generate_edge_case_tables
from tests.support import create_data_dir, spark_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a time zone with daylight saving time. Results must not depend on the time zone.

    The other settings are tuned for running thousands of small jobs.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """The sample data directory used to compare queries against their reference SQL."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """A sample data directory large enough for sketches to return approximate results."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A data directory of edge cases: duplicates, ties, nulls and malformed values."""
    return create_data_dir(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory whose datasets have no rows."""
    return create_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_chunks(spark):
    """Disable AQE partition coalescing so that large groups span multiple partitions even on small inputs."""
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield
