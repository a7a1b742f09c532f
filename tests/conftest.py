"""Shared fixtures for the Spark session, test data directories and sync targets."""

import os
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_database import write_edge_case_database
from tests.sessions import LARGE_SCALE_CONF, session_settings
from tidemark import JdbcWarehouse, Lake, ParquetWarehouse, RetryPolicy, Targets
from tidemark.runtime.database import EmbeddedDatabase

pytest.register_assert_rewrite("tests.helpers", "tests.sql_comparison")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "large"])
def any_scale(request, spark) -> Iterator[None]:
    """Run a test once with the default config and once with the large-scale config."""
    with session_settings(spark, LARGE_SCALE_CONF if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def databases(test_data, tmp_path_factory) -> dict[str, str]:
    return {
        "typical": str(test_data / "sf0.001"),
        "odd": write_edge_case_database(tmp_path_factory.mktemp("odd")),
        "unstamped": write_edge_case_database(
            tmp_path_factory.mktemp("unstamped"), seed=2, stamped=False
        ),
        "empty": write_edge_case_database(tmp_path_factory.mktemp("empty"), leads=0),
    }


@pytest.fixture(scope="module", params=["typical", "odd", "unstamped", "empty"])
def data_dir(request, spark, databases) -> Iterator[str]:
    """Yield the path of each leads database variant. The edge-case variant ("odd") uses the large-scale config."""
    with session_settings(spark, LARGE_SCALE_CONF if request.param == "odd" else {}):
        yield databases[request.param]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def database(spark) -> Iterator[EmbeddedDatabase]:
    with closing(EmbeddedDatabase(spark)) as embedded_db:
        yield embedded_db


@pytest.fixture
def targets(lake) -> Targets:
    """Return lake-only targets with no retry backoff."""
    return Targets(lake, retry=RetryPolicy(first_wait_seconds=0))


@pytest.fixture(params=["jdbc", "parquet"])
def both_targets(request, spark, lake, tmp_path) -> Targets:
    """Return lake and warehouse targets, parametrized by warehouse type."""
    if request.param == "jdbc":
        warehouse = JdbcWarehouse(request.getfixturevalue("database"))
    else:
        warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    return Targets(lake, warehouse, RetryPolicy(first_wait_seconds=0))
