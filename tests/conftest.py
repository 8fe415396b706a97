"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import NO_BROADCAST_CONF
from wardlens.session import settings

# Tests run many tiny queries, which do not benefit from the JVM's optimizing JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{FAST_JIT_OPTIONS} -Dderby.system.home={tmp_dir}",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "500")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        # Use a zone with daylight saving to check that no result depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample tables."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the directory of the sample tables at one tenth the scale of ``sample_dir``."""
    return _sample_data_path("sf0.001")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test twice: with broadcast joins enabled, and disabled to simulate large tables."""
    with settings(spark, NO_BROADCAST_CONF if request.param == "shuffled" else {}):
        yield
