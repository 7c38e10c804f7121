"""Shared fixtures for the Spark session and the test input and output directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from forgelens.session import build_session
from forgelens.sources.outputs import Output
from tests.building import write_tables
from tests.running import large_input_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session whose time zone has a half-hour offset and DST, to catch time zone dependence."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a sample dataset large enough to exercise every job."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return get_test_data_dir("sf0.001")


@pytest.fixture
def as_if_large(spark):
    """Run a test under ``large_input_paths``."""
    with large_input_paths(spark):
        yield


@pytest.fixture
def tables(tmp_path):
    """Provide a function that writes input tables and returns their directory. Repeated calls append files."""
    return lambda **rows_by_table: write_tables(tmp_path / "data", **rows_by_table)


@pytest.fixture
def output(spark, tmp_path) -> Output:
    """Return an empty ``Output`` in a temporary directory."""
    return Output(spark, str(tmp_path / "out"))
