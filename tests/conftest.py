"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("web_sessions", "intraday_sessions", "visitor_scores", "model_specs")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="visitlens-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("visitlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.conf.set("visitlens.store.dir", os.path.join(work, "store"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_views(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_views(sf_dir)
