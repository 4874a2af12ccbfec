"""Shared fixtures: a local Spark session, the table folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="canopy-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("canopy-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def duck_connect(root: str, tables: list[str]):
    """A DuckDB connection with the named tables as views."""
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(root, t)}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _sort_key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def rows_of_spark(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_sort_key)


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in cols))
    return sorted(out, key=_sort_key)


def _close(x, y, tol):
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool) and not isinstance(y, bool):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def assert_same_rows(left, right, tol=1e-6):
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b, tol), (a, b)
