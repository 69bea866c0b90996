"""Shared fixtures: one local Spark session and DuckDB views over the stored tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from vidlens.session import build_session
from vidlens.sources.tables import TABLES


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("vidlens-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vidlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck_for(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="vidlens-out-")
