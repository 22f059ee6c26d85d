"""Shared fixtures for the Spark session and test lakes."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from barolake.catalog import QUERIES
from barolake.session import SHARED_FOLDER_KEY, configure
from barolake.sources.lake import Lake
from tests.awkward import write_edge_case_lake
from tests.building import write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={temp_dir}")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_KEY, None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_lake() -> str:
    """A lake with realistic weather data for a few dozen cities."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory) -> str:
    """A small lake with a high proportion of edge-case rows."""
    return write_edge_case_lake(tmp_path_factory.mktemp("awkward")).root


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory) -> str:
    """A lake with one location and all other tables empty."""
    return write_lake(tmp_path_factory.mktemp("empty")).root


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request) -> str:
    """The lake root, parametrised over the sample, edge-case and empty lakes."""
    return request.getfixturevalue(f"{request.param}_lake")


@pytest.fixture
def lake(tmp_path) -> Lake:
    """A lake with no tables, for a test to populate."""
    return Lake(str(tmp_path))


@pytest.fixture(scope="session")
def at_scale(spark) -> SparkSession:
    """A session with automatic broadcast joins disabled, to simulate plans for large tables."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    return session


@pytest.fixture
def query_on(spark, tmp_path) -> Callable[..., DataFrame]:
    """A function that runs a named query on a lake built from the given table rows."""
    return lambda name, **tables: QUERIES[name](
        spark, write_lake(tmp_path, **tables).root
    )
