"""Shared fixtures: a Spark session and directories of sample, edge-case and empty tables."""

import os
import sys

import pytest
from pyspark.sql import SparkSession

from tests import odd_data

# Test jobs are too short to benefit from the JVM's optimising JIT compiler.
SHORT_JOB_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_JOB_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone other than UTC or the city's to catch any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return odd_data.write_tables(tmp_path_factory.mktemp("odd"), odd_data.make_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return odd_data.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Set Spark configs for one test. They are unset on teardown, so must not already be set."""
    changed_keys = []

    def set_configs(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            changed_keys.append(key)

    yield set_configs
    for key in changed_keys:
        spark.conf.unset(key)
