"""Shared fixtures: one local Spark session and DuckDB checks over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("listings", "listing_snapshots", "catalog_csv_lines")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gamelens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("gamelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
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
        odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    return odd


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    from decimal import Decimal

    if isinstance(v, Decimal):
        return ("f", round(float(v), 6))
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def assert_same_rows(df, sql: str, data_dir: str, ordered: bool = False):
    """The DataFrame holds exactly the rows of the SQL result (as a multiset)."""
    cols, expected = duck_rows(sql, data_dir)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
