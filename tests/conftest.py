"""Shared fixtures: the Spark session, sample inputs and an empty warehouse per test."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.lookup import BROADCAST_SETTING
from tallyhouse.session import build_session, session_settings
from tallyhouse.storage.warehouse import Warehouse
from tests.odd_inputs import write_edge_case_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with one task retry and a large UTC offset to expose time zone bugs."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcast joins for the duration of the test."""
    thresholds = {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_SETTING: -1}
    with session_settings(spark, thresholds):
        yield
