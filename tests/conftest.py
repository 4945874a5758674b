"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from mapfold.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app_name="mapfold-tests", cores="8", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mapfold-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


def duck_views(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(folder.glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con
