from __future__ import annotations

import os
from pathlib import Path

import pytest

from offerloom.session import build_session
from tests.messy import messy_tables
from tests.support import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        # The tables are so small that full JIT optimisation would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose any conversion of timezone-naive timestamps.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("offerloom tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return Warehouse(tmp_path_factory.mktemp("messy")).add(**messy_tables())


@pytest.fixture(scope="session")
def reordered(tmp_path_factory) -> str:
    """Build a warehouse with the `messy` rows in reverse order, split round-robin across three files per table."""
    warehouse = Warehouse(tmp_path_factory.mktemp("reordered"))
    for start in (-1, -2, -3):
        warehouse.add(
            **{table: rows[start::-3] for table, rows in messy_tables().items()}
        )
    return warehouse.path


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return Warehouse(tmp_path_factory.mktemp("empty")).add()


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse(tmp_path / "warehouse")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
