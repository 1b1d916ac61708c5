"""Shared fixtures: one local Spark session, table folders and a DuckDB comparison helper.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from reelflow.session import build_session
from reelflow.sources.schemas import SCHEMAS
from reelflow.sources.tables import table_path


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelflow-test-ck-"))
    session.conf.set("spark.reelflow.warehouse", tempfile.mkdtemp(prefix="reelflow-test-wh-"))
    yield session
    session.stop()


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def canon(value):
    """A comparable, hashable form of a collected value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return (1, f"{v:.4f}")
        if isinstance(v, tuple):
            return (2, repr(_sort_key(v)))
        return (0, "" if v is None else repr(v))
    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, label=""):
    left = sorted((tuple(canon(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(canon(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"{label}: {len(left)} Spark rows vs {len(right)} SQL rows"
    for i, (a, b) in enumerate(zip(left, right)):
        assert _close(a, b), f"{label}: row {i} differs\n spark {dict(zip(columns, a))}\n sql   {dict(zip(columns, b))}"
