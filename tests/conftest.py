"""Shared pytest fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pennant import Warehouse, build_session
from pennant.session import BROADCAST_BYTES, GROUP_ROWS, session_settings
from tests.awkward import write_edge_case_dataset
from tests.builders import TWO_TEAM_SPEC


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local SparkSession that retries failed tasks once to mimic a cluster."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, which the JVM's optimizing JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_datasets() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(sample_datasets) -> str:
    return os.path.join(sample_datasets, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(sample_datasets) -> str:
    return os.path.join(sample_datasets, "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse for a two-team league."""
    return Warehouse(spark, str(tmp_path / "warehouse"), TWO_TEAM_SPEC, buckets=2)


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Disable broadcast joins, treat most keys as hot keys, and use a non-UTC session time zone."""
    settings = {
        BROADCAST_BYTES: "-1",
        GROUP_ROWS: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_scale(request) -> None:
    """Run the test twice: with the query plans for small data and with those for large, skewed data."""
    if request.param == "large":
        request.getfixturevalue("as_on_a_cluster")
