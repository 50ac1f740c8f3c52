"""Shared fixtures: one local Spark session, the data folders, and a DuckDB
connection with every input table registered as a view."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from roomcast.session import build_session

TABLES = ["bookings", "booking_loads", "prediction_changes", "scoring_requests", "lookup_requests", "model_configs"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roomcast-tests-")
    session = build_session(
        "local[8]",
        "roomcast-tests",
        8,
        extra={
            "spark.checkpoint.dir": scratch + "/checkpoints",
            "spark.roomcast.workspace": scratch + "/workspace",
            "spark.sql.warehouse.dir": scratch + "/warehouse",
            "spark.driver.memory": "8g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return data_root() + "/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_root() + "/odd"


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
