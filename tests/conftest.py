"""Shared fixtures for the Spark session, data directories and test database."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.session import RECOMMENDED_SETTINGS
from skyledger.storage.database import DatabaseConfig
from tests import made_up

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Allow one retry per task, since failed tasks are retried on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # The optimising JIT compiler is not worth its overhead for thousands of tiny queries.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use an unusual session time zone to catch results that incorrectly depend on it.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to directories: three from ``TEST_DATA_DIR`` and two synthetic ones."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "awkward": made_up.write_data_dir(
            tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
        ),
        "empty": made_up.write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def database():
    """Return the config for an empty, in-memory Derby database embedded in the test JVM."""
    return DatabaseConfig(
        f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true", connections=4
    )
