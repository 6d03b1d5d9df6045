"""Shared fixtures for Spark sessions and input data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tests import made_up
from tests.helpers import ALL_KEYS_HOT_SETTINGS, new_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: it is not worth its cost for thousands of tiny plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stressed(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that treats all keys as hot and disables auto-broadcast joins."""
    return new_session(
        spark,
        {
            **ALL_KEYS_HOT_SETTINGS,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )


@pytest.fixture(params=["spark", "stressed"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test twice: with the default session and with skew handling forced on."""
    return request.getfixturevalue(request.param)


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
