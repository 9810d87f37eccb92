"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from meterhouse.session import build_session
from meterhouse.sources.daily_files import Source
from meterhouse.warehouse import Warehouse
from tests import exports
from tests.days import DailyFolder

# Test queries are too short to benefit from the optimizing JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_export(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_export(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory) -> str:
    return exports.write_dirty_export(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return exports.write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def folder(tmp_path) -> DailyFolder:
    return DailyFolder(tmp_path / "source")


@pytest.fixture
def source(spark, folder) -> Source:
    return Source(spark, str(folder.root), "https://store.example/billing")
