"""Shared fixtures: one local Spark session, the test tables, and a DuckDB runner for the expected results."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("player_seasons", "players", "teams", "roster_lines")
SQL_DIR = Path(__file__).resolve().parents[1] / "statline" / "plans" / "sql"


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="statline-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("statline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


def expected_rows(con: duckdb.DuckDBPyConnection, name: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple("" if v is None else f"{v:.6g}" if isinstance(v, float) else str(v) for v in row)


def same_value(a, b, rel=1e-7, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return _norm(a) == _norm(b)


def assert_same_rows(actual: list[tuple], expected: list[tuple], key_len: int | None = None) -> None:
    """Order-insensitive comparison with a float tolerance; rows are matched after sorting."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            assert same_value(va, ve), f"{ra} != {re_}"
