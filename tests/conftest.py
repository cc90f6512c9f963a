from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.support import settings, write_extracts
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.memory": "6g",
    # The tests run thousands of tiny jobs, so the optimising JIT compiler is not worth its overhead.
    "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -Xmn1g",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", LOCAL_SETTINGS)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small shuffles still exercise partition boundaries."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def extracts(tmp_path_factory):
    """Return a factory that writes the given tables as extracts and returns the directory. Other tables are empty."""
    return lambda **tables: write_extracts(tmp_path_factory.mktemp("extracts"), tables)


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"), {})
