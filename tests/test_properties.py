"""Properties: results do not depend on partitioning; prefetching twice adds nothing."""

from __future__ import annotations

import pytest

from reelflow import queries
from reelflow.operators import rebalance
from reelflow.operators.facts import playback_facts
from reelflow.operators.recommend import recommend
from reelflow.plans.weekly import add_to_cache, prefetch_accounts, prefetch_pairs
from reelflow.sources.tables import Tables

from .conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("name", ["chart_country", "recommendations", "route_requests", "check_primary_keys",
                                  "demand_moves", "top_retention"])
def test_results_do_not_depend_on_shuffle_partitions(spark, name):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = getattr(queries, name)(spark, folder)
        rows_one = one.collect()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        rows_seven = getattr(queries, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(rows_one, rows_seven, one.columns, name)


def test_prefetching_twice_adds_nothing(spark):
    t = Tables(spark, data_dir("odd"))
    recs = recommend(t.accounts, playback_facts(t.playbacks, t.sessions, t.media_files), t.films)
    first = prefetch_pairs(t, recs)
    assert first.count() > 0
    cached = add_to_cache(t.media_files, first)
    # nothing is evicted: every earlier cache entry is still there
    before = t.media_files.selectExpr("file_id", "explode(cached_on) AS s")
    after = cached.selectExpr("file_id", "explode(cached_on) AS s")
    assert before.exceptAll(after).count() == 0
    second = prefetch_pairs(t.replace(media_files=cached), recs)
    assert second.count() == 0


def test_prefetching_asks_for_the_recommendations_it_uses_only(spark):
    t = Tables(spark, data_dir("odd"))
    facts = playback_facts(t.playbacks, t.sessions, t.media_files)
    asked = prefetch_accounts(t)
    assert 0 < asked.count() < t.accounts.count()
    every, some = (prefetch_pairs(t, recommend(a, facts, t.films)).collect() for a in (t.accounts, asked))
    assert sorted(every) == sorted(some) != []


def test_cache_target_pick_most_differs_only_in_choice(spark):
    t = Tables(spark, data_dir("odd"))
    least = rebalance.cache_target(t.sessions, t.countries, t.cdn_servers, pick="least")
    most = rebalance.cache_target(t.sessions, t.countries, t.cdn_servers, pick="most")
    assert least.select("user_id").exceptAll(most.select("user_id")).count() == 0
    worse = least.alias("l").join(most.alias("m"), "user_id").where("l.sessions > m.sessions")
    assert worse.count() == 0
