"""Film ratings as they stood at the end of each day.

Reviews and awards are summed up per film and day on which something changed, the
sums run on over these days only, and each result is then repeated until the next
change.  No day is computed from all the reviews before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import award_bonus_value, review_weight, to_date
from .facts import distinct_rows
from .ratings import BONUS_CAP, REVIEW_SHARE


def rating_changes(films: DataFrame, reviews: DataFrame) -> DataFrame:
    """Weights, weighted scores and award bonuses that each day adds to a film; ``day`` is null for undated awards."""
    rows = distinct_rows(reviews.withColumn("body", F.sha2("body", 256)))
    weight = review_weight("upvotes", "downvotes")
    reviewed = rows.groupBy("film_id", F.to_date("posted_at").alias("day")).agg(
        F.sum(weight).alias("weight"), F.sum(F.col("score") * weight).alias("scores")
    )
    won = films.select("film_id", F.explode("awards").alias("a")).groupBy("film_id", F.col("a.won_on").alias("day")).agg(
        F.sum(award_bonus_value("a.award_name")).alias("bonus")
    )
    return reviewed.unionByName(won, allowMissingColumns=True)


def title_rating_history(films: DataFrame, reviews: DataFrame, from_day: str | dt.date = "2025-01-01",
                         to_day: str | dt.date = "2025-12-31") -> DataFrame:
    """Rating of every film on every day from ``from_day`` to ``to_day`` on which it was listed.

    A day knows the reviews posted and the awards won up to its end, however old, and
    undated awards.  Without reviews that carry weight the film keeps its own rating.
    Columns: film_id, snapshot_on, weighted_score, bonus, rating.
    """
    first, last = F.lit(to_date(from_day)), F.lit(to_date(to_day))
    listed = films.select("film_id", F.col("rating").alias("old"), F.greatest("added_on", first).alias("listed")).where(F.col("listed") <= last)
    # What happened before the film's first day counts from that day on; each film has a row for it.
    changes = listed.join(rating_changes(films, reviews), "film_id", "left").where(F.col("day").isNull() | (F.col("day") <= last))
    changes = changes.withColumn("day", F.greatest("day", "listed")).unionByName(
        listed.withColumn("day", F.col("listed")), allowMissingColumns=True
    )
    # At most one row for each film and day, however many reviews a film has.
    days = changes.groupBy("film_id", "old", "day").agg(*[F.sum(c).alias(c) for c in ("weight", "scores", "bonus")])
    by_day = Window.partitionBy("film_id").orderBy("day")
    so_far = {c: F.coalesce(F.sum(c).over(by_day), F.lit(0)) for c in ("weight", "scores", "bonus")}
    known = days.select("film_id", "old", "day", F.lead("day").over(by_day).alias("next"), *[v.alias(c) for c, v in so_far.items()])
    score = F.when(F.col("weight") != 0, F.col("scores") / F.col("weight"))
    bonus = F.least(F.lit(BONUS_CAP), F.col("bonus").cast("double"))
    until = F.coalesce(F.date_sub("next", 1), last)
    return known.select(
        "film_id", F.explode(F.sequence("day", until)).alias("snapshot_on"), score.alias("weighted_score"), bonus.alias("bonus"), "old"
    ).select("film_id", "snapshot_on", "weighted_score", "bonus",
             F.coalesce(F.lit(REVIEW_SHARE) * F.col("weighted_score") + F.col("bonus"), "old").alias("rating"))
