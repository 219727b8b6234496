"""Shared fixtures: a local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="natalstat-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def inputs(spark, small):
    from natalstat.plans.context import Inputs

    return Inputs.read(spark, small)


@pytest.fixture(scope="session")
def births(inputs):
    """The fact table of the smallest tables, keyed by entry, cached for the session."""
    return inputs.births(with_entry=True).cache()


@pytest.fixture(scope="session")
def births_pd(births):
    return births.toPandas()
