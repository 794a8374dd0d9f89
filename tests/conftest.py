"""Shared fixtures: the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from callboard import build_session
from tests.support.hostile import generate_adversarial_tables
from tests.support.tables import write_tables

_PLAN_EVENTS = (
    "SparkListenerSQLExecutionStart",
    "SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with cross joins disabled and a DST time zone, to catch time-zone-dependent results."""
    make_temp_dir = tmp_path_factory.mktemp
    # Most generated code runs once on a few rows, so the optimising JIT compiler would only waste CPU.
    jvm_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -Dderby.system.home={make_temp_dir('derby')}"
    conf = {
        "spark.checkpoint.dir": str(make_temp_dir("shared")),
        "spark.driver.extraJavaOptions": jvm_options,
        "spark.driver.memory": "6g",
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": str(make_temp_dir("events")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.{e}" for e in _PLAN_EVENTS
        ),
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(make_temp_dir("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("callboard tests", "local[*]", conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the root directory of the sample datasets, one per scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small adversarial tables with frequent edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
