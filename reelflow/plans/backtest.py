"""How recommendations would have done in the past, against the most played films."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import to_date
from ..operators.facts import playback_facts
from ..operators.recommend import ranked_lists, recommend
from ..session import checkpoint_root
from ..sources.tables import Tables

CUTOFFS = ("2025-04-01", "2025-07-01", "2025-10-01")


def popular_films(users: DataFrame, facts: DataFrame, films: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played films that each user has not played yet: user_id, film_id, rank.

    Films nobody played count with 0 plays; ties go to the smaller id.  A user reads the
    common list up to the ``k``-th film that is new to them, which is told from the
    places of the films they have played; so only ``k`` rows a user are made.
    """
    plays = facts.groupBy("film_id").agg(F.count("*").alias("rp"))
    counted = films.select("film_id").join(plays, "film_id", "left").select(F.lit(0).alias("list"), "film_id", F.coalesce("rp", F.lit(0)).alias("rp"))
    ranking, _ = ranked_lists(counted, ["list"])
    seen = facts.join(users.select("user_id"), "user_id", "left_semi").select("user_id", "film_id").join(ranking, "film_id")
    places = seen.groupBy("user_id").agg(F.array_sort(F.collect_set("position")).alias("seen"))
    # The i-th played film (from 0) comes before the k-th new one if fewer than k new films precede it.
    passed = F.filter(F.coalesce("seen", F.array().cast("array<bigint>")), lambda place, i: place - i <= k)
    read = users.join(places, "user_id", "left").select("user_id", passed.alias("passed"))
    new = F.array_except(F.sequence(F.lit(1).cast("long"), F.size("passed") + F.lit(k).cast("long")), "passed")
    return read.select("user_id", F.posexplode(new).alias("rank", "position")).join(ranking, "position").select(
        "user_id", "film_id", (F.col("rank") + 1).alias("rank")
    )


def recommendation_backtest(t: Tables, cutoffs: Sequence[str | dt.date] = CUTOFFS, days: int = 30) -> DataFrame:
    """Share of listed films that active users played in the ``days`` days after each cutoff, by method and rank.

    Both lists are made from what was played and listed before the cutoff only.  Active
    users are the accounts that played something in the test time; nobody else needs a list.
    Columns: cutoff, method ('recommend' or 'popular'), rank, users, hits, hit_rate.
    """
    checkpoint_root(t.spark)
    facts = playback_facts(t.playbacks, t.sessions, t.media_files).select("user_id", "film_id", "play_start").checkpoint()
    results = []
    for cutoff in map(to_date, cutoffs):
        start, end = (F.lit(d).cast("timestamp_ntz") for d in (cutoff, cutoff + dt.timedelta(days=days)))
        tested = facts.where((F.col("play_start") >= start) & (F.col("play_start") < end)).select("user_id", "film_id").distinct()
        active = t.accounts.select("user_id").distinct().join(tested, "user_id", "left_semi")
        before, films = facts.where(F.col("play_start") < start), t.films.where(F.col("added_on") < F.lit(cutoff))
        for method, rows in {"recommend": recommend(active, before, films), "popular": popular_films(active, before, films)}.items():
            hits = tested.withColumn("hit", F.lit(1))
            results.append(
                rows.select("user_id", "film_id", "rank").join(hits, ["user_id", "film_id"], "left")
                .groupBy(F.lit(cutoff).alias("cutoff"), F.lit(method).alias("method"), F.col("rank").cast("int").alias("rank"))
                .agg(F.count("*").alias("users"), F.count("hit").alias("hits"))
            )
    out = results[0]
    for rows in results[1:]:
        out = out.unionByName(rows)
    return out.withColumn("hit_rate", F.col("hits") / F.col("users"))
