"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from nudgescan.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "nudgescan-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session config for the duration of one test."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf) -> None:
    """Disable auto-broadcast joins and partition coalescing to mimic plans for large inputs."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
