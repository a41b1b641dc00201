"""Shared Spark session, and fixtures that run small inputs through the large-input code paths."""

import os
from contextlib import ExitStack, chdir
from pathlib import Path

import pytest

from spotledger import build_session
from tests.limits import lowered_limits, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "ERROR",
        # Every sort and aggregation in a task zeroes a memory page, and the default page is far larger than these tables.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
    }
    # Start outside the repository so that Python workers can't import the package, just as on a cluster.
    with chdir(tmp_path_factory.mktemp("session")):
        return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda values: stack.enter_context(settings(spark, values))


@pytest.fixture
def as_if_large(spark):
    with lowered_limits(spark):
        yield
