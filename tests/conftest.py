"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .appName("hopspan-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _sample_data_dir("sf0.01")


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
