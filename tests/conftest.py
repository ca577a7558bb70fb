"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    settings = (SparkSession.builder.master("local[*]").appName("farelane-tests")
                .config("spark.sql.shuffle.partitions", "8")
                .config("spark.ui.enabled", "false")
                .config("spark.sql.session.timeZone", "UTC"))
    session = settings.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()  # a running session does not take this setting
        session = settings.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def store(spark):
    from farelane.session import new_run_dir
    from farelane.sources.store import TableStore

    return TableStore(spark, new_run_dir(spark, "test"))
