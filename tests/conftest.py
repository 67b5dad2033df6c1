"""Shared fixtures for a local SparkSession and test data directories."""

import os

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from tastemill.session import configured
from tests import odd_data
from tests.helpers import LOW_LIMITS_CONF


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The JVM's optimizing JIT compiler is not worth its overhead on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(conf=SparkConf().setAll(settings.items()))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cramped(spark):
    """Lower the size limits so that small inputs exercise the code paths used for large inputs on a cluster."""
    with configured(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request):
    """Run a test with both the default and the lowered size limits."""
    if request.param == "cramped":
        request.getfixturevalue("cramped")


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_data.write(tmp_path_factory.mktemp("odd"), odd_data.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
