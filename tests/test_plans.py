"""Physical plan checks: no Python evaluation, no unbounded products, one exchange per raw table in the facts."""

from __future__ import annotations

import pytest

from reelflow import queries

from .conftest import data_dir

PLAN_QUERIES = [
    "playback_facts", "chart_country", "chart_plan", "chart_rating", "top_retention", "favorite_genres",
    "recommendations", "route_requests", "score_servers", "server_hourly_load", "demand_moves", "chart_moves",
    "cache_target", "screen_purchases", "check_foreign_keys", "check_primary_keys",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} evaluates Python: {node}"


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_products_only_over_fixed_tables(spark, name):
    """Cartesian products appear only between countries and servers (fixed reference tables)."""
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        if "Join Cross" in line or "CartesianProduct" in line:
            assert name in ("route_requests", "score_servers", "demand_moves", "chart_moves", "cache_target"), line


def test_facts_shuffle_each_raw_table_once(spark):
    df = queries.playback_facts(spark, data_dir("sf0.01"))
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # one exchange for the playbacks, one for the sessions; the de-duplication and the join reuse them
    assert plan.count("REPARTITION_BY_COL") == 2
    assert plan.count("Exchange hashpartitioning") == 2


def test_items_of_played_films_travel_side_by_side(spark):
    """Rows in the order of their films compress well on the way to their users, however small the catalog is."""
    df = queries.favorite_genres(spark, data_dir("sf0.001"))
    df.count()
    lines = plan_text(df).splitlines()
    joins = [line for line in lines if "Join" in line and "film_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
