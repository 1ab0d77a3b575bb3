"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelrank.limits import SETTING_PREFIX
from reelrank.session import build_session, overridden
from reelrank.store import Store
from tests.odd_tables import odd_tables
from tests.support import sample_dir, write_tables

# Small enough that the edge-case tables are partitioned like a cluster-scale input.
_TIGHT_LIMITS = {
    "broadcast_values": 0,
    "tile_rows": 25,
    "block_ratings": 250,
    "hot_ratings": 25,
    "tile_movies": 9,
    "tile_ratings": 200,
}

# Test jobs are too short to benefit from the optimising JIT compiler, and on a local disk the
# default commit protocols spawn several shell commands per file.
_TEST_SPARK_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        " -XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=512m"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            **_TEST_SPARK_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with a small edge-case version of every input table."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of input tables that are empty except for one ``model_params`` row."""
    tables = {
        name: table.slice(0, name == "model_params")
        for name, table in odd_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of the smallest sample large enough for model accuracy checks."""
    return sample_dir("sf0.01")


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasting and force every table to be split into several blocks or tiles."""
    limits = {SETTING_PREFIX + name: value for name, value in _TIGHT_LIMITS.items()}
    with overridden(spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default limits and once with ``tight_limits``."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
