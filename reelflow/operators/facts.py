"""Shared relations: playback facts, session location and current plans.

Every later report starts from these.  Playbacks are the largest table, so
``playback_facts`` is arranged to shuffle it once: the distinct playback rows
are hash-partitioned by the session key, which is also the join key with the
sessions, so neither the de-duplication nor the join needs another exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import norm, sunday_week, to_date

SESSION_KEY = ("session_start", "device_id")
PLAYBACK_KEY = ("play_start", "session_start", "device_id")

FACT_COLUMNS = (
    "play_start",
    "session_start",
    "device_id",
    "play_end",
    "file_id",
    "server_id",
    "user_id",
    "lon",
    "lat",
    "film_id",
    "container_id",
)


def distinct_rows(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Exact repeated rows once.

    With ``partition_keys`` the rows are first hash-partitioned by those keys;
    the de-duplication then runs inside the partitions and a following join or
    aggregation on the same keys reuses the partitioning.
    """
    if partition_keys:
        df = df.repartition(*partition_keys)
    return df.distinct()


def distinct_playbacks(playbacks: DataFrame) -> DataFrame:
    return distinct_rows(playbacks, *SESSION_KEY)


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    return distinct_rows(sessions, *SESSION_KEY)


def playback_facts(playbacks: DataFrame, sessions: DataFrame, media_files: DataFrame) -> DataFrame:
    """Each distinct playback with its session's user and point and its file's film and container.

    Playbacks without a matching session or file drop out; a playback whose
    key matches several distinct session rows gives one row per match.
    """
    pb = distinct_playbacks(playbacks).drop("logged_at")
    ss = distinct_sessions(sessions).select(*SESSION_KEY, "user_id", "lon", "lat")
    files = media_files.select("file_id", "film_id", "container_id")
    return (
        pb.join(ss, list(SESSION_KEY), "inner")
        .join(files, "file_id", "inner")
        .select(*FACT_COLUMNS)
    )


def distinct_content(df: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each distinct row, hash-partitioned by the session key.

    Only a hash of the other columns is shuffled to tell the rows apart.
    """
    others = [c for c in df.columns if c not in columns]
    # A null leaves the hash as it is, so the places of the nulls are hashed, too.
    content = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    return distinct_rows(df.select(*columns, content.alias("_content")), *SESSION_KEY).drop("_content")


def film_views(playbacks: DataFrame, sessions: DataFrame, media_files: DataFrame) -> DataFrame:
    """User and film of every row of ``playback_facts``, for those who need nothing else.  Columns: user_id, film_id."""
    pb = distinct_content(playbacks, *SESSION_KEY, "file_id")
    ss = distinct_content(sessions, *SESSION_KEY, "user_id")
    return (
        pb.join(ss, list(SESSION_KEY), "inner")
        .select("user_id", "file_id")
        .join(media_files.select("file_id", "film_id"), "file_id", "inner")
        .select("user_id", "film_id")
    )


def locate_points(df: DataFrame, countries: DataFrame, keep: str = "inner") -> DataFrame:
    """Attach the country whose point equals the row's (lon, lat) exactly.

    The country table is a fixed reference table (a few dozen rows), so it is
    broadcast.
    """
    pts = F.broadcast(
        countries.select(
            F.col("lon").alias("_c_lon"), F.col("lat").alias("_c_lat"), "country_code"
        )
    )
    cond = (F.col("lon") == F.col("_c_lon")) & (F.col("lat") == F.col("_c_lat"))
    return df.join(pts, cond, keep).drop("_c_lon", "_c_lat")


def locate_sessions(sessions: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct sessions with the country at their exact point; the rest drop out."""
    located = locate_points(distinct_rows(sessions), countries)
    return located.select("session_start", "device_id", "user_id", "session_end", "country_code")


def current_plan(payments: DataFrame, plans: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Plan and resolution of each user's latest payment on or before ``as_of``.

    On the latest date the smallest plan name, then the smallest card, wins.
    One aggregation per user: the minimum of (-day, plan, card) is the pick,
    and Spark combines it map-side, so a user with many payments costs nothing
    extra in the shuffle.
    """
    as_of = to_date(as_of)
    pick = (
        payments.where(F.col("paid_on") <= F.lit(as_of))
        .groupBy("user_id")
        .agg(F.min(F.struct((-F.unix_date("paid_on")).alias("d"), "plan_name", "card_no")).alias("p"))
        .select(
            "user_id",
            F.date_from_unix_date(-F.col("p.d")).alias("paid_on"),
            F.col("p.plan_name").alias("plan_name"),
        )
    )
    plan_res = F.broadcast(plans.select(norm("plan_name").alias("_plan"), "resolution"))
    return pick.join(plan_res, norm("plan_name") == F.col("_plan"), "left").select(
        "user_id", "paid_on", "plan_name", "resolution"
    )


def in_week(column: str, week: int):
    """Predicate: the timestamp column lies in the Sunday-based ``week``."""
    return sunday_week(column) == F.lit(int(week))
