"""The pruned recommendation plan returns exactly what scoring every unseen (account, film) pair returns."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.operators import recommend as R
from reelflow.operators.charts import top_k
from reelflow.operators.facts import playback_facts
from reelflow.sources.schemas import SCHEMAS
from reelflow.sources.tables import Tables

from .conftest import data_dir


def all_pairs(accounts: DataFrame, facts: DataFrame, films: DataFrame, k: int = 5) -> DataFrame:
    """Brute force: score every unseen candidate film for every account."""
    plays = R.user_film_plays(facts)
    users = accounts.select("user_id").distinct()
    prefs = R.user_preferences(users, R.favorite_genres(plays, films), R.favorite_directors(plays, films),
                               R.favorite_actors(plays, films))
    seen = plays.select("user_id", "film_id")
    pairs = users.crossJoin(R.candidate_films(films)).join(seen, ["user_id", "film_id"], "left_anti")
    scored = pairs.join(prefs, "user_id").select("user_id", "film_id", R.score_column().alias("score"))
    ranked = top_k(scored, ["user_id"], [F.desc("score"), F.asc("film_id")], k, "rank")
    return ranked.select("user_id", "film_id", "score", F.col("rank").cast("int"))


def assert_equal(a: DataFrame, b: DataFrame) -> None:
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_pruned_equals_all_pairs_on_irregular_tables(spark):
    t = Tables(spark, data_dir("odd"))
    facts = playback_facts(t.playbacks, t.sessions, t.media_files)
    assert_equal(R.recommend(t.accounts, facts, t.films), all_pairs(t.accounts, facts, t.films))


@pytest.mark.parametrize("few", [0, 2, 100])
def test_pruned_equals_all_pairs_with_heavy_viewers_and_ties(spark, monkeypatch, few):
    """Made-up catalog: few genres and ratings (many ties), users who have seen most films."""
    monkeypatch.setattr(R, "FEW_FILMS", few)
    rng = random.Random(7)
    genres = ["drama", "comedy", "noir", "action"]
    films = []
    for f in range(60):
        g = rng.sample(genres, rng.randint(0, 3)) + (["drama"] if f % 7 == 0 else [])  # repeats inside a list
        films.append((f, f"C{f}", f"T{f}", 2000, "IT", "", 90, False, False, float(rng.choice([6.0, 6.5, 7.31, 8.0])),
                      rng.randint(1, 4), g if f % 11 else None, rng.sample(range(20), 3), [], dt.date(2025, 1, 1)))
    films_df = spark.createDataFrame(films, SCHEMAS["films"])
    accounts = spark.createDataFrame([(u, "a", "b", "e", 0, [], dt.date(2025, 1, 1)) for u in range(12)],
                                     SCHEMAS["accounts"])
    rows = []
    start = dt.datetime(2025, 3, 1)
    for u in range(10):
        watched = rng.sample(range(60), 55 if u < 3 else rng.randint(1, 10))
        for i, f in enumerate(watched):
            rows.append((u, f, start + dt.timedelta(minutes=i)))
    facts = spark.createDataFrame(
        [(ts, ts, u, None, f, None, u, 0.0, 0.0, f, "c") for u, f, ts in rows],
        "play_start timestamp_ntz, session_start timestamp_ntz, device_id bigint, play_end timestamp_ntz, "
        "file_id bigint, server_id string, user_id bigint, lon double, lat double, film_id bigint, container_id string",
    )
    assert_equal(R.recommend(accounts, facts, films_df), all_pairs(accounts, facts, films_df))


def test_a_cast_in_most_films_leaves_few_candidates(spark, monkeypatch):
    """Made-up catalog: the same five actors and director in 900 of 1,000 films, which every user prefers."""
    monkeypatch.setattr(R, "FEW_FILMS", 10)
    films = spark.range(1000).select(
        F.col("id").alias("film_id"), F.expr("id % 50 / 10").alias("rating"), F.array(F.lit("drama")).alias("genres"),
        F.when(F.col("id") < 900, 1).otherwise(F.col("id")).cast("long").alias("director_id"),
        F.when(F.col("id") < 900, F.expr("array(1L, 2L, 3L, 4L, 5L)")).otherwise(F.array("id")).alias("cast_ids"),
    )
    accounts = spark.range(20).select(F.col("id").alias("user_id"))
    facts = accounts.select("user_id", F.explode(F.expr("array(user_id, user_id + 100, 999)")).alias("film_id"))
    assert_equal(R.recommend(accounts, facts, films), all_pairs(accounts, facts, films))
    plays = R.user_film_plays(facts)
    prefs = R.user_preferences(accounts, R.favorite_genres(plays, films), R.favorite_directors(plays, films), R.favorite_actors(plays, films))
    found = R.candidate_pairs(prefs, plays.select("user_id", "film_id"), R.candidate_films(films), 5)
    assert found.groupBy("user_id").count().agg(F.max("count")).first()[0] <= 20


def test_many_genres_leave_few_candidates(spark):
    """Made-up catalog: 600 films over all sets of six genres, each with a cast and a director of its own."""
    sets = "filter(transform(sequence(0, 5), g -> IF(shiftright(id % 64, g) & 1 = 1, concat('g', g), NULL)), g -> g IS NOT NULL)"
    films = spark.range(600).select(
        F.col("id").alias("film_id"), F.expr("id * 7 % 100 / 10").alias("rating"), F.expr(sets).alias("genres"),
        F.col("id").alias("director_id"), F.array("id").alias("cast_ids"),
    )
    accounts = spark.range(20).select(F.col("id").alias("user_id"))
    facts = accounts.select("user_id", F.explode(F.expr("array(user_id + 7, user_id + 100, user_id + 300)")).alias("film_id"))
    assert_equal(R.recommend(accounts, facts, films), all_pairs(accounts, facts, films))
    plays = R.user_film_plays(facts)
    prefs = R.user_preferences(accounts, R.favorite_genres(plays, films), R.favorite_directors(plays, films), R.favorite_actors(plays, films))
    found = R.candidate_pairs(prefs, plays.select("user_id", "film_id"), R.candidate_films(films), 5)
    assert found.groupBy("user_id").count().agg(F.max("count")).first()[0] <= 10


def test_only_the_asked_accounts_are_worked_on(spark, monkeypatch):
    """Made-up histories of 50 viewers, two of whom are asked for."""
    films = spark.range(40).select(
        F.col("id").alias("film_id"), F.expr("id % 10 / 2").alias("rating"), F.array(F.lit("drama")).alias("genres"),
        F.col("id").alias("director_id"), F.array("id").alias("cast_ids"),
    )
    facts = spark.range(50).select(F.col("id").alias("user_id"), F.explode(F.expr("array(id % 40, (id + 3) % 40)")).alias("film_id"))
    asked = spark.range(2).select(F.col("id").alias("user_id"))
    counted = []
    favorites = R.all_favorites
    monkeypatch.setattr(R, "all_favorites", lambda plays, films: counted.append(plays.count()) or favorites(plays, films))
    got = R.recommend(asked, facts, films)
    monkeypatch.undo()
    assert counted == [4]
    assert_equal(got, all_pairs(asked, facts, films))
