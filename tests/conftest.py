"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from edupanel.sources.schemas import SCHEMAS


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("edupanel-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    root = data_root()
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder")
    return odd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``base`` as views under their names."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
