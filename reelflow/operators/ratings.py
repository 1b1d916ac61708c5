"""Film ratings from vote-weighted reviews plus a capped award bonus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import award_bonus_value, review_weight
from .facts import distinct_rows

# Share of the weighted review score in the new rating, and the cap of the award bonus.
REVIEW_SHARE = 0.9
BONUS_CAP = 1.0


def review_score(reviews: DataFrame) -> DataFrame:
    """Vote-weighted mean score per film over the distinct review rows.

    Columns: film_id, reviews, weight_sum, weighted_score (null when the weights sum to 0).
    """
    # Repeated rows are recognised by a hash of the review text, so that whole texts are not shuffled.
    weighted = distinct_rows(reviews.withColumn("body", F.sha2("body", 256))).select(
        "film_id", "score", review_weight("upvotes", "downvotes").alias("w")
    )
    agg = weighted.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("w").alias("weight_sum"),
        F.sum(F.col("score") * F.col("w")).alias("_sw"),
    )
    return agg.select(
        "film_id",
        "reviews",
        "weight_sum",
        F.when(F.col("weight_sum") != 0, F.col("_sw") / F.col("weight_sum")).alias("weighted_score"),
    )


def award_bonus(films: DataFrame, cap: float = BONUS_CAP) -> DataFrame:
    """Bonus of every film from the names of its award entries, summed exactly, then capped.

    Columns: film_id, awards, raw_bonus, bonus.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    raw = F.aggregate(
        F.coalesce(F.col("awards"), F.array()),
        zero,
        lambda acc, a: (acc + award_bonus_value(a["award_name"])).cast("decimal(10,2)"),
    )
    return films.select(
        "film_id",
        F.coalesce(F.size("awards"), F.lit(0)).cast("int").alias("awards"),
        raw.cast("double").alias("raw_bonus"),
    ).withColumn("bonus", F.least(F.lit(float(cap)), F.col("raw_bonus")))


def title_rating(films: DataFrame, reviews: DataFrame) -> DataFrame:
    """New rating of every film; films without reviews of non-zero total weight keep the old one.

    Columns: film_id, old_rating, rating, updated.
    """
    scores = review_score(reviews).select("film_id", "weighted_score")
    bonus = award_bonus(films).select("film_id", "bonus")
    base = films.select("film_id", F.col("rating").alias("old_rating"))
    joined = base.join(bonus, "film_id", "left").join(scores, "film_id", "left")
    updated = F.col("weighted_score").isNotNull()
    new = F.lit(REVIEW_SHARE) * F.col("weighted_score") + F.coalesce(F.col("bonus"), F.lit(0.0))
    return joined.select(
        "film_id",
        "old_rating",
        F.when(updated, new).otherwise(F.col("old_rating")).alias("rating"),
        updated.alias("updated"),
    )


def apply_ratings(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """The catalog with its rating column replaced by ``ratings`` (film_id, rating)."""
    cols = films.columns
    return (
        films.drop("rating")
        .join(ratings.select("film_id", "rating"), "film_id", "left")
        .select(*cols)
    )
