"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from gridwear.session import session_builder
from gridwear.sources.scratch import create_local_df
from gridwear.sources.warehouse import Warehouse
from tests import rough_data


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="compare the queries with SQL on this folder of TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, to verify that results do not depend on it."""
    session = (
        session_builder("gridwear-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_blocks(spark):
    """Disable AQE coalescing so that small shuffles span multiple partitions, as large ones do."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the smallest dataset plus rows for every boundary case."""
    return rough_data.write(Path(small_dir), tmp_path_factory.mktemp("rough"))
