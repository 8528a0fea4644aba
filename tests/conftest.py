"""Shared fixtures for the local Spark session and test directories."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickmill.operators.sizing import TASK_ROWS_SETTING
from clickmill.operators.timeline import MIN_SLICE_ROWS_SETTING
from clickmill.sources.scratch import generate_scratch_name

# Queries on small inputs finish before the optimising JIT compiler would pay off.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Excluding this rule makes in-memory test data run through the same operators as data from files.
_LOCAL_RELATION_RULE = "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python uses UTC in all tests. Spark uses another time zone to verify nothing depends on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.optimizer.excludedRules", _LOCAL_RELATION_RULE)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def small_slices(spark):
    """Lower the minimum slice size so that keys with a few dozen rows count as hot keys."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, 10)
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def small_tasks(spark):
    """Lower the target task size to 100 rows."""
    spark.conf.set(TASK_ROWS_SETTING, 100)
    yield
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture
def table_name() -> str:
    return generate_scratch_name("table")
