"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from reelflow import queries
from reelflow.oracle import reference_sql

from .conftest import assert_same_rows, data_dir, duck_views

SQL = reference_sql()
# Query names whose function in reelflow.queries is named differently.
FUNCTION_NAMES = {"recommend": "recommendations"}
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(queries, FUNCTION_NAMES.get(name, name))(spark, path)
    got = df.collect()
    con = duck_views(path)
    rel = con.sql(SQL[name])
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], f"{name}: columns differ"
    assert_same_rows(got, want, df.columns, f"{name}@{folder}")
