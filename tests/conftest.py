"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from frostline.operators.sequences import HOT_KEY_ROWS_SETTING
from frostline.session import build_session
from tests import odd_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone far from UTC with daylight saving time to expose hidden dependencies on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """Return the path to one week of sample data for 100 trucks."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def small_fleet_dir() -> str:
    """Return the path to one week of sample data for 10 trucks."""
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables that consist mostly of edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with an empty version of every table."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in odd_tables.build()}
    )


@pytest.fixture(params=["fleet_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_chunks(spark: SparkSession) -> Iterator[None]:
    """Treat keys with more than 40 rows as hot keys, so that small tables exercise the skew handling."""
    with settings(spark, {HOT_KEY_ROWS_SETTING: "40"}):
        yield
