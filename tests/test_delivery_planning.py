"""Evicted copies, load forecast and the backtest of recommendations."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from reelflow.functions.columns import bitrate
from reelflow.operators import eviction, forecast
from reelflow.operators.facts import playback_facts
from reelflow.operators.recommend import recommend
from reelflow.plans import backtest, weekly
from reelflow.sources.snapshots import Warehouse
from reelflow.sources.tables import Tables

from .conftest import data_dir


def test_eviction_leaves_a_copy_and_is_not_undone(spark):
    t = Tables(spark, data_dir("sf0.001"))
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-evict-"))
    recommendations = recommend(t.accounts, playback_facts(t.playbacks, t.sessions, t.media_files), t.films).checkpoint()
    gone = weekly.evict(t, warehouse, recommendations)
    left = t.replace(media_files=warehouse.current("media_files", t.media_files.schema))
    before, after = eviction.cached_copies(t.media_files), eviction.cached_copies(left.media_files)
    assert gone.count() > 0 and after.count() == before.count() - gone.count()
    assert before.select("file_id").distinct().count() == after.select("file_id").distinct().count()
    assert weekly.evict(left, warehouse, recommendations).isEmpty()
    assert weekly.prefetch_pairs(left, recommendations).join(gone, ["server_id", "file_id"]).isEmpty()


def test_forecast_beats_the_mean_and_the_week_before(spark):
    t, start = Tables(spark, data_dir("sf0.1")), dt.datetime(2025, 12, 15)
    args = (t.media_files, t.cdn_servers)
    rows = forecast.load_forecast(t.playbacks, *args).collect()
    known = t.playbacks.where(F.col("logged_at") < F.lit(start.replace(tzinfo=dt.timezone.utc)))
    assert len(rows) == t.cdn_servers.count() * 168 and all(r.forecast >= 0 for r in rows)
    assert {(r.server_id, r.hour): r.forecast for r in forecast.load_forecast(known, *args).collect()} == {(r.server_id, r.hour): r.forecast for r in rows}

    def loads(playbacks):
        rates = playbacks.distinct().join(t.media_files.select("file_id", bitrate("resolution").alias("rate")), "file_id")
        hours = rates.groupBy("server_id", F.date_trunc("hour", "play_start").cast("timestamp_ntz").alias("hour")).agg(F.sum("rate").alias("load"))
        return Counter({(r.server_id, r.hour): r.load for r in hours.collect()})

    actual, past, week = loads(t.playbacks), loads(known), dt.timedelta(weeks=1)
    mean = Counter()
    for (server, hour), load in past.items():
        if start - 4 * week <= hour < start:
            mean[server] += load / (4 * 168)
    error = lambda guess: sum((guess(r) - actual[r.server_id, r.hour]) ** 2 for r in rows)
    mine = error(lambda r: r.forecast)
    assert mine < error(lambda r: mean[r.server_id])
    assert mine <= 0.7 * error(lambda r: past[r.server_id, r.hour - week])


def test_forecast_without_history_is_zero(spark):
    t = Tables(spark, data_dir("odd"))
    rows = forecast.load_forecast(t.playbacks.limit(0), t.media_files, t.cdn_servers).collect()
    assert len(rows) == t.cdn_servers.count() * 168 and {r.forecast for r in rows} == {0.0}


def test_backtest_equals_plain_lists(spark):
    t, cutoff = Tables(spark, data_dir("odd")), dt.date(2025, 7, 1)
    rows = {(r.method, r.rank): (r.users, r.hits) for r in backtest.recommendation_backtest(t, [cutoff], days=60).collect()}
    facts = playback_facts(t.playbacks, t.sessions, t.media_files)
    start = dt.datetime(2025, 7, 1)
    played = [(r.user_id, r.film_id, r.play_start) for r in facts.collect()]
    before = [(u, f) for u, f, at in played if at < start]
    tested = {(u, f) for u, f, at in played if start <= at < start + dt.timedelta(days=60)}
    films = t.films.where(F.col("added_on") < F.lit(cutoff))
    plays, seen = Counter(f for _, f in before), set(before)
    order = sorted((r.film_id for r in films.select("film_id").collect()), key=lambda f: (-plays[f], f))
    active = {u for u, _ in tested} & {r.user_id for r in t.accounts.collect()}
    lists = {("popular", u): [f for f in order if (u, f) not in seen][:5] for u in active}
    for r in recommend(t.accounts, facts.where(F.col("play_start") < F.lit(start)), films).orderBy("rank").collect():
        if r.user_id in active:
            lists.setdefault(("recommend", r.user_id), []).append(r.film_id)
    want = {}
    for (method, user), found in lists.items():
        for rank, film in enumerate(found, 1):
            users, hits = want.get((method, rank), (0, 0))
            want[method, rank] = (users + 1, hits + ((user, film) in tested))
    assert rows == want and len(active) > 5


def test_popular_films_read_no_row_for_each_played_film(spark):
    facts = spark.createDataFrame([(1, f) for f in range(40)] + [(2, f) for f in (0, 1, 3)] + [(9, 0)], "user_id long, film_id long")
    films, users = spark.range(43).withColumnRenamed("id", "film_id"), spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    got = backtest.popular_films(users, facts, films, k=4)
    assert "LeftAnti" not in got._jdf.queryExecution().optimizedPlan().toString()
    lists = {1: [40, 41, 42], 2: [2, 4, 5, 6], 3: [0, 1, 3, 2]}
    assert {tuple(r) for r in got.collect()} == {(u, f, n) for u, found in lists.items() for n, f in enumerate(found, 1)}
