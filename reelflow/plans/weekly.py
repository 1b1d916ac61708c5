"""Weekly jobs: charts, rebalancing advice and cache prefetching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import charts, eviction, rebalance
from ..operators.facts import current_plan, film_views, playback_facts
from ..operators.recommend import recommend
from ..session import checkpoint_root
from ..sources.snapshots import Warehouse, new_run_id
from ..sources.tables import Tables

CHART_TABLES = ("chart_rating", "chart_country", "chart_production_country", "chart_plan", "chart_container")


def _week_facts(t: Tables, week: int) -> DataFrame:
    """The week's playback facts, written once to the shared checkpoint folder.

    All charts of the run then read the same rows, and a lost executor does
    not send the job back to the raw playbacks.
    """
    checkpoint_root(t.spark)
    return charts.weekly_facts(playback_facts(t.playbacks, t.sessions, t.media_files), week).checkpoint()


def compute_charts(t: Tables, week: int = 1, as_of: str | dt.date = "2025-12-31") -> dict[str, DataFrame]:
    facts = _week_facts(t, week)
    return {
        "chart_rating": charts.chart_rating(t.films),
        "chart_country": charts.chart_country(facts, t.countries, week),
        "chart_production_country": charts.chart_production_country(facts, t.countries, t.films, week),
        "chart_plan": charts.chart_plan(facts, t.accounts, t.films, t.payments, t.plans, week, as_of),
        "chart_container": charts.chart_container(facts, t.films, week),
    }


def _labelled(written: dict[str, DataFrame]) -> DataFrame:
    return charts.labelled_charts(*[written[name] for name in CHART_TABLES])


def weekly_charts(t: Tables, warehouse: Warehouse, week: int = 1, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Replace the five stored charts, all computed from one input snapshot; return them labelled."""
    return _labelled(warehouse.commit(compute_charts(t, week, as_of)))


def rebalance_advice(t: Tables, country_chart: DataFrame, week: int = 1) -> DataFrame:
    """Demand and chart moves for the week (advice only)."""
    hourly = rebalance.server_hourly_load(t.playbacks, t.media_files, t.cdn_servers, week)
    classes = rebalance.classify_servers(hourly, t.cdn_servers)
    hot = rebalance.hot_files(t.playbacks, classes)
    demand = rebalance.demand_moves(t.playbacks, t.sessions, t.countries, t.cdn_servers, hot, classes)
    chart = rebalance.chart_moves(t.media_files, t.countries, t.cdn_servers, classes, country_chart)
    return rebalance.rebalance_plan(demand, chart)


def prefetch_accounts(t: Tables, as_of: str | dt.date = "2025-12-31", pick: str = "least") -> DataFrame:
    """The accounts whose recommendations prefetching looks at: those with a server to cache on and a current plan."""
    targets = rebalance.cache_target(t.sessions, t.countries, t.cdn_servers, as_of, pick).where("hosts_server")
    planned = current_plan(t.payments, t.plans, as_of).where(F.col("resolution").isNotNull())
    return t.accounts.join(targets, "user_id", "left_semi").join(planned, "user_id", "left_semi")


def prefetch_pairs(t: Tables, recommendations: DataFrame, as_of: str | dt.date = "2025-12-31",
                   pick: str = "least") -> DataFrame:
    targets = rebalance.cache_target(t.sessions, t.countries, t.cdn_servers, as_of, pick)
    return rebalance.prefetch_plan(targets, recommendations, t.media_files, t.countries, t.payments, t.plans, as_of)


def add_to_cache(media_files: DataFrame, pairs: DataFrame) -> DataFrame:
    """media_files with the new (server, file) pairs added to ``cached_on``; nothing is evicted."""
    extra = pairs.groupBy("file_id").agg(F.collect_set("server_id").alias("_new"))
    cols = media_files.columns
    return (
        media_files.join(extra, "file_id", "left")
        .withColumn(
            "cached_on",
            F.when(F.col("_new").isNull(), F.col("cached_on")).otherwise(
                F.concat(F.col("cached_on"), F.array_except(F.array_sort("_new"), F.col("cached_on")))
            ),
        )
        .select(*cols)
    )


def prefetch(t: Tables, warehouse: Warehouse, recommendations: DataFrame, as_of: str | dt.date = "2025-12-31",
             pick: str = "least") -> DataFrame:
    """Add the new (server, file) pairs to the stored cache contents and return them; nothing is evicted."""
    run_id = new_run_id()
    pairs_path = warehouse.stage(run_id, "prefetch_pairs", prefetch_pairs(t, recommendations, as_of, pick))
    pairs = t.spark.read.parquet(pairs_path)
    files_path = warehouse.stage(run_id, "media_files", add_to_cache(t.media_files, pairs))
    warehouse.publish(run_id, {"prefetch_pairs": pairs_path, "media_files": files_path})
    return pairs


def evict(t: Tables, warehouse: Warehouse, recommendations: DataFrame, as_of: str | dt.date = "2025-12-31",
          pick: str = "least", idle_days: int = 30) -> DataFrame:
    """Take idle copies off the stored cache contents, except those that prefetching would bring back, and return them."""
    run_id = new_run_id()
    uncached = t.media_files.withColumn("cached_on", F.array().cast("array<string>"))
    wanted = prefetch_pairs(t.replace(media_files=uncached), recommendations, as_of, pick)
    gone_path = warehouse.stage(run_id, "evicted_copies", eviction.cache_eviction(t.media_files, t.playbacks, wanted, as_of, idle_days))
    gone = t.spark.read.parquet(gone_path)
    files_path = warehouse.stage(run_id, "media_files", eviction.without_copies(t.media_files, gone))
    warehouse.publish(run_id, {"evicted_copies": gone_path, "media_files": files_path})
    return gone


def weekly_delivery(t: Tables, warehouse: Warehouse, week: int = 1, as_of: str | dt.date = "2025-12-31",
                    pick: str = "least", recommendations: DataFrame | None = None) -> DataFrame:
    """Charts, then rebalancing advice from the chart written in this run, then the prefetch plan.

    Without ``recommendations`` they are computed for the accounts that prefetching looks at.
    The charts and the extended cache contents are published together.
    Columns: kind, source_server, file_id, dest_server.
    """
    run_id = new_run_id()
    staged = {name: warehouse.stage(run_id, name, df) for name, df in compute_charts(t, week, as_of).items()}
    written_country = t.spark.read.parquet(staged["chart_country"])
    advice = rebalance_advice(t, written_country, week)
    if recommendations is None:
        recommendations = recommend(prefetch_accounts(t, as_of, pick), film_views(t.playbacks, t.sessions, t.media_files), t.films)
    pairs_path = warehouse.stage(run_id, "prefetch_pairs", prefetch_pairs(t, recommendations, as_of, pick))
    pairs = t.spark.read.parquet(pairs_path)
    staged["prefetch_pairs"] = pairs_path
    staged["media_files"] = warehouse.stage(run_id, "media_files", add_to_cache(t.media_files, pairs))
    advice_path = warehouse.stage(run_id, "rebalance_advice", advice)
    staged["rebalance_advice"] = advice_path
    warehouse.publish(run_id, staged)
    moves = t.spark.read.parquet(advice_path).select(
        F.lit("rebalance").alias("kind"), "source_server", "file_id", "dest_server"
    )
    prefetch = pairs.select(
        F.lit("prefetch").alias("kind"),
        F.lit(None).cast("string").alias("source_server"),
        "file_id",
        F.col("server_id").alias("dest_server"),
    )
    return moves.unionByName(prefetch)
