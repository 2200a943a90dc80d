"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = ["order_feed", "order_files", "catalogue_files", "products", "stores", "categories"]


def data_dir(name: str) -> str:
    """A folder of source tables below ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def oracle():
    """DuckDB connections with the source tables of a folder registered as views."""
    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for t in SOURCE_TABLES:
                path = os.path.join(folder, f"{t}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cache[folder] = con
        return cache[folder]

    return connect
