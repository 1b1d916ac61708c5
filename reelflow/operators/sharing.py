"""Accounts in use at several places at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import haversine_km
from .facts import locate_sessions


def clashes(located: DataFrame) -> DataFrame:
    """Pairs of sessions of one user in different countries that share an instant, each pair once.

    Sessions meet by user and day, so that the sessions of a busy account are spread
    over many tasks and a long session is only compared with those of its days.  A pair
    counts on the day on which the later of the two starts.
    Columns: user_id, country_a, country_b, at (the first instant that lies in both).
    """
    end = F.coalesce("session_end", "session_start")
    lasting = located.select("user_id", "country_code", F.col("session_start").alias("start"), end.alias("end")).where("start <= end")
    # Most accounts are only ever used in one country.
    travelled = lasting.groupBy("user_id").agg(F.min("country_code").alias("a"), F.max("country_code").alias("b")).where("a < b")
    days = lasting.join(travelled.select("user_id"), "user_id", "left_semi").withColumn(
        "day", F.explode(F.sequence(F.to_date("start"), F.to_date("end")))
    )
    later = F.greatest("a.start", "b.start")
    met = days.alias("a").join(
        days.alias("b"),
        (F.col("a.user_id") == F.col("b.user_id"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.col("a.country_code") < F.col("b.country_code"))
        & (later <= F.least("a.end", "b.end"))
        & (F.to_date(later) == F.col("a.day")),
    )
    return met.select("a.user_id", F.col("a.country_code").alias("country_a"), F.col("b.country_code").alias("country_b"), later.alias("at"))


def shared_accounts(sessions: DataFrame, countries: DataFrame) -> DataFrame:
    """Users with sessions in two countries at the same time, a sign of shared passwords.

    A session counts from its start to its end, both included; an open one at its
    start only, one that ends before it starts not at all.
    Columns: user_id, clashes, countries, km (the greatest distance of a clash), first_at.
    """
    # At most one row for each user and pair of countries.
    pairs = clashes(locate_sessions(sessions, countries)).groupBy("user_id", "country_a", "country_b").agg(
        F.count("*").alias("clashes"), F.min("at").alias("at")
    )
    for side in ("a", "b"):
        place = countries.select(F.col("country_code").alias(f"country_{side}"), F.col("lon").alias(f"lon_{side}"), F.col("lat").alias(f"lat_{side}"))
        pairs = pairs.join(F.broadcast(place), f"country_{side}")
    km = haversine_km(*map(F.col, ("lon_a", "lat_a", "lon_b", "lat_b")))
    return pairs.groupBy("user_id").agg(
        F.sum("clashes").alias("clashes"),
        F.size(F.array_distinct(F.flatten(F.collect_list(F.array("country_a", "country_b"))))).cast("long").alias("countries"),
        F.max(km).alias("km"),
        F.min("at").alias("first_at"),
    )
