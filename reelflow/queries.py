"""Named queries over a folder of service tables.

Each function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``), reads what it needs with the declared schemas,
and returns the query's DataFrame with the documented default parameters.
Jobs that write tables put their snapshots under ``session.warehouse_root``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (
    billing, catalog, charts, delivery, facts, flow, forecast, geo, groups, quality, rating_history, ratings,
    rebalance, recommend, revenue, sharing, viewing,
)
from .plans import audit, backtest, batches, chart_updates, cycle, daily, reach, weekly
from .session import checkpoint_root, warehouse_root
from .sources.snapshots import Warehouse, new_run_id
from .sources.tables import Tables, arrivals_path
from .streaming import jobs as streams
from .streaming import peaks


def _tables(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A fresh warehouse folder for one run of ``job`` under the session's warehouse root."""
    return Warehouse(spark, f"{warehouse_root(spark)}/{job}-{new_run_id()}")


def _facts(t: Tables) -> DataFrame:
    return facts.playback_facts(t.playbacks, t.sessions, t.media_files)


def _views(t: Tables) -> DataFrame:
    return facts.film_views(t.playbacks, t.sessions, t.media_files)


# Shared relations -----------------------------------------------------------


def playback_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _facts(_tables(spark, source_dir))


def locate_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return facts.locate_sessions(t.sessions, t.countries)


def current_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return facts.current_plan(t.payments, t.plans)


def nearest_server(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return geo.nearest_server(t.countries, t.cdn_servers)


# Charts ---------------------------------------------------------------------


def chart_country(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return charts.chart_country(_facts(t), t.countries)


def chart_production_country(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return charts.chart_production_country(_facts(t), t.countries, t.films)


def chart_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return charts.chart_plan(_facts(t), t.accounts, t.films, t.payments, t.plans)


def chart_container(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return charts.chart_container(_facts(t), t.films)


def chart_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.chart_rating(_tables(spark, source_dir).films)


def weekly_charts(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly.weekly_charts(_tables(spark, source_dir), _warehouse(spark, "weekly_charts"))


def chart_delta_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the charts of the playbacks logged before 11 January 2025, then add the later ones."""
    t, wh = _tables(spark, source_dir), _warehouse(spark, "chart_delta_refresh")
    chart_updates.update_charts(t, wh, before=dt.datetime(2025, 1, 11, tzinfo=dt.timezone.utc))
    return chart_updates.update_charts(t, wh)


# Viewing analysis ------------------------------------------------------------


def busiest_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing.busiest_hour(_tables(spark, source_dir).playbacks)


def quietest_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing.quietest_hour(_tables(spark, source_dir).playbacks)


def busiest_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing.busiest_weekday(_tables(spark, source_dir).playbacks)


def quietest_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing.quietest_weekday(_tables(spark, source_dir).playbacks)


def busiest_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing.busiest_month(_tables(spark, source_dir).playbacks)


def quietest_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing.quietest_month(_tables(spark, source_dir).playbacks)


def top_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return viewing.top_retention(t.playbacks, t.media_files, t.films)


def bottom_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return viewing.bottom_retention(t.playbacks, t.media_files, t.films)


def viewing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.viewing_report(_tables(spark, source_dir), _warehouse(spark, "viewing_report"))


# Ratings and recommendations -------------------------------------------------


def review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.review_score(_tables(spark, source_dir).reviews)


def award_bonus(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.award_bonus(_tables(spark, source_dir).films)


def title_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ratings.title_rating(t.films, t.reviews)


def title_rating_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rating_history.title_rating_history(t.films, t.reviews)


def rating_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.rating_refresh(_tables(spark, source_dir), _warehouse(spark, "rating_refresh"))


def favorite_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return recommend.favorite_genres(recommend.user_film_plays(_views(t)), t.films)


def favorite_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return recommend.favorite_actors(recommend.user_film_plays(_views(t)), t.films)


def favorite_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return recommend.favorite_directors(recommend.user_film_plays(_views(t)), t.films)


def recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return recommend.recommend(t.accounts, _views(t), t.films)


def recommendation_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.recommendation_refresh(_tables(spark, source_dir), _warehouse(spark, "recommendation_refresh"))


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.daily_refresh(_tables(spark, source_dir), _warehouse(spark, "daily_refresh"))


def lookup_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    # Only the users of the batch need recommendations.
    asked = t.accounts.join(t.play_requests.select("user_id").distinct(), "user_id", "left_semi")
    recs = recommend.recommend(asked, _views(t), t.films)
    return recommend.lookup_recommendations(t.play_requests, t.accounts, recs)


def title_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return flow.title_flow(_facts(t), t.films)


def viewer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    wh = _warehouse(spark, "viewer_reach")
    reach.add_viewer_days(_facts(t), t.countries, wh)
    return reach.viewer_reach(wh)


def recommendation_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtest.recommendation_backtest(_tables(spark, source_dir))


def subscription_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.subscription_trend(_tables(spark, source_dir).payments)


def subscription_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.subscription_spells(_tables(spark, source_dir).payments)


def film_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return revenue.film_revenue(t.payments, _facts(t))


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return groups.linked_accounts(t.accounts, t.sessions)


def shared_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return sharing.shared_accounts(t.sessions, t.countries)


# Content delivery --------------------------------------------------------------


def _delivery_args(t: Tables):
    return (t.play_requests, t.sessions, t.media_files, t.countries, t.cdn_servers, t.payments, t.plans)


def file_bitrate(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.file_bitrate(_tables(spark, source_dir).media_files)


def eligible_files(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return delivery.eligible_files(t.play_requests, t.media_files, t.countries, t.payments, t.plans)


def score_servers(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.score_servers(*_delivery_args(_tables(spark, source_dir)))


def route_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.route_requests(*_delivery_args(_tables(spark, source_dir)))


def unserved_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.unserved_demand(*_delivery_args(_tables(spark, source_dir)))


def record_playbacks(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.record_playbacks(*_delivery_args(_tables(spark, source_dir)))


def reserve_bandwidth(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return delivery.reserve_bandwidth(delivery.record_playbacks(*_delivery_args(t)), t.media_files, t.cdn_servers)


def release_bandwidth(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return delivery.release_bandwidth(t.playbacks, t.media_files, t.cdn_servers)


def route_playback_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return batches.route_playback_requests(_tables(spark, source_dir), _warehouse(spark, "route_playback_requests"))


# Load and rebalancing --------------------------------------------------------------


def _classes(t: Tables, week: int = 1) -> DataFrame:
    hourly = rebalance.server_hourly_load(t.playbacks, t.media_files, t.cdn_servers, week)
    return rebalance.classify_servers(hourly, t.cdn_servers)


def server_hourly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rebalance.server_hourly_load(t.playbacks, t.media_files, t.cdn_servers)


def classify_servers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _classes(_tables(spark, source_dir))


def hot_files(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rebalance.hot_files(t.playbacks, _classes(t))


def demand_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    classes = _classes(t)
    hot = rebalance.hot_files(t.playbacks, classes)
    return rebalance.demand_moves(t.playbacks, t.sessions, t.countries, t.cdn_servers, hot, classes)


def chart_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    chart = charts.chart_country(_facts(t), t.countries)
    return rebalance.chart_moves(t.media_files, t.countries, t.cdn_servers, _classes(t), chart)


def rebalance_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return weekly.rebalance_advice(t, charts.chart_country(_facts(t), t.countries))


def cache_target(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return rebalance.cache_target(t.sessions, t.countries, t.cdn_servers)


def prefetch_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    recs = recommend.recommend(weekly.prefetch_accounts(t), _views(t), t.films)
    return weekly.prefetch(t, _warehouse(spark, "prefetch_plan"), recs)


def cache_eviction(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    recs = recommend.recommend(weekly.prefetch_accounts(t), _views(t), t.films)
    return weekly.evict(t, _warehouse(spark, "cache_eviction"), recs)


def load_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return forecast.load_forecast(t.playbacks, t.media_files, t.cdn_servers)


def weekly_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly.weekly_delivery(_tables(spark, source_dir), _warehouse(spark, "weekly_delivery"))


def operations_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return cycle.operations_cycle(_tables(spark, source_dir), _warehouse(spark, "operations_cycle"))


# Purchases ---------------------------------------------------------------------


def screen_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return billing.screen_purchases(t.purchase_requests, t.payments, t.plans)


def _accepted(t: Tables) -> DataFrame:
    return billing.accepted_requests(t.purchase_requests, billing.screen_purchases(t.purchase_requests, t.payments, t.plans))


def upsert_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return billing.upsert_accounts(_accepted(t), t.accounts)


def post_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.post_payments(_accepted(_tables(spark, source_dir)))


def purchase_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    return batches.purchase_intake(_tables(spark, source_dir), _warehouse(spark, "purchase_intake"))


# Catalog -------------------------------------------------------------------------


def ingest_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return catalog.ingest_titles(t.films, t.media_files)


def rotate_previews(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return catalog.rotate_previews(t.films, t.media_files)


def title_ingestion(spark: SparkSession, source_dir: str) -> DataFrame:
    return batches.title_ingestion(_tables(spark, source_dir), _warehouse(spark, "title_ingestion"))


# Quality and storage -------------------------------------------------------------


def check_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.check_dates(t.films, t.payments)


def check_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_values(_tables(spark, source_dir))


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_primary_keys(_tables(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, source_dir))


def quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.quality_audit(_tables(spark, source_dir), _warehouse(spark, "quality_audit"))


def load_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.load_tables(spark, source_dir, _warehouse(spark, "load_tables"))


def refresh_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every user's favorite genres as of 1 December 2025, then refresh only the users with playbacks logged since."""
    t, wh = _tables(spark, source_dir), _warehouse(spark, "refresh_table")
    is_new = F.col("logged_at") >= F.lit(dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc))
    favorites = lambda rows: recommend.favorite_genres(recommend.user_film_plays(rows), t.films)
    earlier = facts.playback_facts(t.playbacks.where(~is_new), t.sessions, t.media_files)
    audit.refresh_table(wh, "favorite_genres", favorites(earlier))
    users = facts.playback_facts(t.playbacks.where(is_new), t.sessions, t.media_files).select("user_id").distinct()
    theirs = facts.playback_facts(t.playbacks, t.sessions.join(users, "user_id", "left_semi"), t.media_files)
    return audit.refresh_table(wh, "favorite_genres", favorites(theirs), keys=users, key_columns=("user_id",))


# Streams ---------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{checkpoint_root(spark)}/streams/{name}-{new_run_id()}"
    return f"{base}/out", f"{base}/checkpoint"


def bandwidth_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    out, ck = _stream_dirs(spark, "bandwidth_stream")
    streams.bandwidth_stream(spark, arrivals_path(source_dir, "playbacks"), t.media_files, t.cdn_servers, out, ck)
    return streams.bandwidth_totals(spark, out, t.cdn_servers)


def playback_log_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    out, ck = _stream_dirs(spark, "playback_log_ingest")
    streams.playback_log_ingest(spark, arrivals_path(source_dir, "playbacks"), t.sessions, t.media_files,
                                f"{out}/table", f"{out}/quarantine", ck)
    return spark.read.parquet(f"{out}/table").drop("batch")


def session_log_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    out, ck = _stream_dirs(spark, "session_log_ingest")
    streams.session_log_ingest(spark, arrivals_path(source_dir, "sessions"), t.accounts, f"{out}/table",
                               f"{out}/quarantine", ck)
    return spark.read.parquet(f"{out}/table").drop("batch")


def stream_country_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    out, ck = _stream_dirs(spark, "stream_country_chart")
    streams.stream_country_chart(spark, arrivals_path(source_dir, "playbacks"), t.sessions, t.media_files,
                                 t.countries, out, ck)
    return streams.latest_batch(spark, out)


def server_daily_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    out, ck = _stream_dirs(spark, "server_daily_peak")
    peaks.server_daily_peak(spark, arrivals_path(source_dir, "playbacks"), t.media_files, t.cdn_servers, out, ck)
    return peaks.daily_peaks(spark, out, t.cdn_servers)
