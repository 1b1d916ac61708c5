"""All jobs in a row: each result equals the SQL over the tables that the jobs before it stored."""

from __future__ import annotations

import tempfile

from reelflow.oracle import reference_sql
from reelflow.plans import cycle, daily, weekly
from reelflow.sources.schemas import SCHEMAS
from reelflow.sources.snapshots import Warehouse
from reelflow.sources.tables import Tables

from .conftest import assert_same_rows, data_dir, duck_views

SQL = reference_sql()


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-cycle-"))


def views_of(folder: str, warehouse: Warehouse, names: list[str]):
    """The raw tables, with the named ones as they are stored."""
    con = duck_views(folder)
    for name in names:
        files = [f"{path}/*.parquet" for path in warehouse.current_paths(name)]
        columns = ", ".join(SCHEMAS[name].fieldNames())
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM read_parquet({files}, union_by_name = true)")
    return con


def test_empty_request_batches_leave_the_plan_of_the_raw_tables(spark):
    t = Tables(spark, data_dir("sf0.001"))
    quiet = t.replace(play_requests=t.play_requests.limit(0), purchase_requests=t.purchase_requests.limit(0))
    got = cycle.operations_cycle(quiet, fresh_warehouse(spark))
    warehouse = fresh_warehouse(spark)
    recommendations = daily.daily_refresh(t, warehouse)
    rated = t.replace(films=warehouse.current("films", SCHEMAS["films"]))
    want = weekly.weekly_delivery(rated, fresh_warehouse(spark), recommendations=recommendations)
    assert_same_rows(got.collect(), want.collect(), got.columns, "cycle without requests")
