"""Films that lead viewers on to other films."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Share of a film's score that comes from the films it leads to.
FOLLOWED = 0.85
# Turns between two looks at how much the scores still change, and the relative change at which they are final.
TURNS = 4
SETTLED = 2e-5


def watched_next(facts: DataFrame, films: DataFrame) -> DataFrame:
    """How often viewers went on from one film to another: film_id, next_id, steps.

    A user's views are taken in the order of their start, then film id.
    """
    views = facts.select("user_id", "film_id", "play_start").join(films.select("film_id").distinct(), "film_id", "left_semi")
    following = F.lead("film_id").over(Window.partitionBy("user_id").orderBy("play_start", "film_id"))
    return views.select("film_id", following.alias("next_id")).where("film_id <> next_id").groupBy("film_id", "next_id").agg(
        F.count("*").alias("steps")
    )


def title_flow(facts: DataFrame, films: DataFrame) -> DataFrame:
    """Score of every film by how well it leads on to films that lead on themselves.

    A film passes its score back to the films its viewers came from, in proportion to
    their steps; scores add up to 1.  Columns: film_id, score, steps_out.

    Every film gets the same amount besides what it is passed, so the scores follow from
    x = 1 + 0.85 * (what the film is passed of x), divided by their sum.  Repeating this
    gets the proportions right within a few turns but the sum only slowly.  The sum is
    known, though: scores are passed on whole, except those of films nobody came to from
    another one.  So x is scaled to it after every few turns.
    """
    checkpoint_root(facts.sparkSession)
    steps = watched_next(facts, films).checkpoint()
    into = steps.groupBy("next_id").agg(F.sum("steps").alias("into"))
    passed = steps.join(into, "next_id").select("film_id", "next_id", (F.col("steps") / F.col("into")).alias("share")).checkpoint()
    nodes = films.select("film_id").distinct().join(into, F.col("film_id") == F.col("next_id"), "left").select(
        "film_id", F.col("into").isNotNull().alias("reached")
    ).checkpoint()
    scores = nodes.withColumn("x", F.lit(1.0))
    settled = nodes.isEmpty()
    while not settled:
        before = scores.select("film_id", F.col("x").alias("before"))
        for _ in range(TURNS):
            got = passed.join(scores.select(F.col("film_id").alias("next_id"), "x"), "next_id").groupBy("film_id").agg(
                F.sum(F.col("share") * F.col("x")).alias("got")
            )
            scores = nodes.join(got, "film_id", "left").select("film_id", "reached", (1 + FOLLOWED * F.coalesce("got", F.lit(0.0))).alias("x"))
        turned = scores.join(before, "film_id").checkpoint()
        sums = turned.agg(F.count("*").alias("n"), F.sum("x").alias("x"), F.sum(F.when(F.col("reached"), F.col("x"))).alias("kept")).first()
        factor = sums["n"] / (sums["x"] - FOLLOWED * (sums["kept"] or 0.0))
        scaled = F.col("x") * factor
        settled = turned.agg(F.max(F.abs(scaled / F.col("before") - 1))).first()[0] < SETTLED
        scores = turned.select("film_id", "reached", scaled.alias("x"))
    total = scores.agg(F.sum("x").alias("total"))
    out = steps.groupBy("film_id").agg(F.sum("steps").alias("steps_out"))
    return scores.crossJoin(F.broadcast(total)).join(out, "film_id", "left").select(
        "film_id", (F.col("x") / F.col("total")).alias("score"), F.coalesce("steps_out", F.lit(0)).alias("steps_out")
    )
