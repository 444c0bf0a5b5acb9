"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from lotbook.runtime import session_builder
from tests.messy import messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession shared across the test run."""
    session = (
        session_builder("lotbook-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the sample data directory for the smallest scale factor."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Write random source tables with edge-case rows to Parquet and return their directory."""
    return write_tables(tmp_path_factory.mktemp("messy"), messy_tables(1))
