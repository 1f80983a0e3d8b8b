"""Shared fixtures: a local Spark session and the test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from covermart.session import build_session
from tests.tangled import generate_random_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "covermart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Disable the optimising JIT compiler: the tests run many small jobs that don't benefit from it.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory) -> str:
    return generate_random_tables(seed=1).write(tmp_path_factory.mktemp("tangled"))
