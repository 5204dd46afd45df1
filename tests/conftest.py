"""Shared Spark session and test-data locations."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tripyard.session import builder


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (builder("tripyard-tests", master="local[4]", shuffle_partitions=8)
               .config("spark.sql.warehouse.dir", f"{work}/warehouse")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{work}/checkpoint")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
