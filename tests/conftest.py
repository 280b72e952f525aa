"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_market
from tests.building import append_input_files
from tickloom.sources.datasets import DATASETS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry to mimic a cluster, and an unusual time zone to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("odd"), **odd_market.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(DATASETS, ())
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def inputs(request) -> str:
    """Parametrize a test over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(f"{request.param}_dir")
