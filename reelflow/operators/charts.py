"""Weekly charts: top films per viewer country, production country, plan and
container, and the catalog ranked by rating.

Counting is an aggregation (combined map-side, so a film watched by everyone
is pre-counted in every task before the shuffle); the top ten per group is a
``row_number`` filter, which Spark plans as a window group limit that also
prunes rows before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .facts import current_plan, in_week, locate_points

# Rating buckets per rating unit used to split the global rank into
# independent partitions (see ``chart_rating``).
RATING_BUCKETS_PER_UNIT = 100


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "position") -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (no gaps, ties broken by the order)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def weekly_facts(facts: DataFrame, week: int) -> DataFrame:
    """Playback facts whose session started in ``week``."""
    return facts.where(in_week("session_start", week))


def _plays(df: DataFrame, group: str, item: str) -> DataFrame:
    return df.groupBy(group, item).agg(F.count(F.lit(1)).alias("plays"))


def country_plays(facts: DataFrame, countries: DataFrame, week: int) -> DataFrame:
    return _plays(locate_points(weekly_facts(facts, week), countries), "country_code", "film_id")


def chart_country(facts: DataFrame, countries: DataFrame, week: int = 1, k: int = 10) -> DataFrame:
    """Top ``k`` films per viewer country by playbacks whose session started in ``week``."""
    ranked = top_k(country_plays(facts, countries, week), ["country_code"], [F.desc("plays"), F.asc("film_id")], k)
    return ranked.select("country_code", "film_id", F.col("position").cast("int"), "plays")


def production_plays(facts: DataFrame, countries: DataFrame, films: DataFrame, week: int) -> DataFrame:
    located = locate_points(weekly_facts(facts, week), countries)
    return _plays(located.join(films.select("film_id", "production_country"), "film_id", "inner"), "production_country", "film_id")


def chart_production_country(
    facts: DataFrame, countries: DataFrame, films: DataFrame, week: int = 1, k: int = 10
) -> DataFrame:
    """Top ``k`` films per production country, counting located playbacks of the week."""
    ranked = top_k(production_plays(facts, countries, films, week), ["production_country"], [F.desc("plays"), F.asc("film_id")], k)
    return ranked.select("production_country", "film_id", F.col("position").cast("int"), "plays")


def plan_plays(facts: DataFrame, accounts: DataFrame, films: DataFrame, payments: DataFrame, plans: DataFrame, week: int,
               as_of: str | dt.date) -> DataFrame:
    wk = (
        weekly_facts(facts, week)
        .join(accounts.select("user_id"), "user_id", "left_semi")
        .join(films.select("film_id"), "film_id", "left_semi")
    )
    plan = current_plan(payments, plans, as_of).select("user_id", "plan_name")
    return _plays(wk.join(plan, "user_id", "inner"), "plan_name", "film_id")


def chart_plan(
    facts: DataFrame,
    accounts: DataFrame,
    films: DataFrame,
    payments: DataFrame,
    plans: DataFrame,
    week: int = 1,
    as_of: str | dt.date = "2025-12-31",
    k: int = 10,
) -> DataFrame:
    """Top ``k`` films per current plan of the viewer; viewers without a plan drop out."""
    plays = plan_plays(facts, accounts, films, payments, plans, week, as_of)
    ranked = top_k(plays, ["plan_name"], [F.desc("plays"), F.asc("film_id")], k)
    return ranked.select("plan_name", "film_id", F.col("position").cast("int"), "plays")


def container_plays(facts: DataFrame, films: DataFrame, week: int) -> DataFrame:
    return _plays(weekly_facts(facts, week).join(films.select("film_id"), "film_id", "left_semi"), "film_id", "container_id")


def chart_container(facts: DataFrame, films: DataFrame, week: int = 1, k: int = 10) -> DataFrame:
    """For each film, its ``k`` most played containers in ``week``."""
    ranked = top_k(container_plays(facts, films, week), ["film_id"], [F.desc("plays"), F.asc("container_id")], k)
    return ranked.select("film_id", "container_id", F.col("position").cast("int"), "plays")


def rating_positions(ratings: DataFrame, column: str = "rating") -> DataFrame:
    """Competition rank of every distinct value: 1 + rows with a strictly higher value.

    A single ordered window over the whole table would run in one task.
    Instead the distinct values are counted, grouped into fixed-width value
    buckets, ranked inside each bucket in parallel, and offset by the counts of
    the higher buckets (a table of at most a few thousand bucket rows).
    Columns: ``column``, position.
    """
    per_value = ratings.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_value.withColumn("_bucket", F.floor(F.col(column) * RATING_BUCKETS_PER_UNIT))
    above = Window.partitionBy("_bucket").orderBy(F.desc(column)).rowsBetween(Window.unboundedPreceding, -1)
    within = per_value.withColumn("_higher_in", F.coalesce(F.sum("_n").over(above), F.lit(0)))
    buckets = per_value.groupBy("_bucket").agg(F.sum("_n").alias("_bn"))
    higher_buckets = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        "_bucket", F.coalesce(F.sum("_bn").over(higher_buckets), F.lit(0)).alias("_higher_out")
    )
    return within.join(offsets, "_bucket").select(
        column, (F.lit(1) + F.col("_higher_out") + F.col("_higher_in")).cast("int").alias("position")
    )


def chart_rating(films: DataFrame) -> DataFrame:
    """All films ranked by stored rating; equal ratings share a position and leave gaps."""
    ranks = rating_positions(films.select("rating"))
    return films.select("film_id", "rating").join(ranks, "rating", "inner").select("film_id", "position", "rating")


def as_text(column: str) -> Column:
    return F.col(column).cast("string")


def labelled_charts(
    rating: DataFrame, country: DataFrame, production: DataFrame, plan: DataFrame, container: DataFrame
) -> DataFrame:
    """The five charts as one table of (chart, group_key, item, position, value)."""
    parts = [
        rating.select(F.lit("rating").alias("chart"), F.lit(None).cast("string").alias("group_key"),
                      as_text("film_id").alias("item"), "position", F.col("rating").alias("value")),
        country.select(F.lit("country").alias("chart"), F.col("country_code").alias("group_key"),
                       as_text("film_id").alias("item"), "position", F.col("plays").cast("double").alias("value")),
        production.select(F.lit("production_country").alias("chart"), F.col("production_country").alias("group_key"),
                          as_text("film_id").alias("item"), "position", F.col("plays").cast("double").alias("value")),
        plan.select(F.lit("plan").alias("chart"), F.col("plan_name").alias("group_key"),
                    as_text("film_id").alias("item"), "position", F.col("plays").cast("double").alias("value")),
        container.select(F.lit("container").alias("chart"), as_text("film_id").alias("group_key"),
                         F.col("container_id").alias("item"), "position", F.col("plays").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
