"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from farebox.session import build_session

TABLES = ("trip_records", "trip_requests", "eta_predictions", "completed_trips")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "farebox-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g",
              # Short test runs gain nothing from compiling large generated methods.
              "spark.driver.extraJavaOptions": ""})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys, when present."""
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_dir("sf0.01")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw tables of a folder loaded as tables.

    Loaded rather than viewed: over a Parquet view DuckDB folds ``isnan`` to
    false from the file statistics and misses NaN values.
    """
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE TABLE {name} AS SELECT * FROM '{path}'")
    return con


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
