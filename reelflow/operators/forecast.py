"""Forecast of the bandwidth that new playbacks will take from each server."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import bitrate, to_date
from ..session import checkpoint_root
from .facts import distinct_rows

# Weeks from which the servers' shares and the course of a week are taken, and the latest of them, which give its level.
WEEKS = 8
LATEST = 4
HOURS = 7 * 24


def load_forecast(playbacks: DataFrame, media_files: DataFrame, cdn_servers: DataFrame,
                  from_day: str | dt.date = "2025-12-15") -> DataFrame:
    """Expected load of every server in each hour of the week that begins on ``from_day``.

    The load of an hour is the summed bitrate of the playbacks that start in it.  Single
    hours of single servers vary too much to be repeated.  So the forecast is a product:
    the level of the latest weeks, times the share of the server, times the share of the
    hour in a week over all servers.  Only playbacks logged before ``from_day`` count.
    Columns: server_id, hour, forecast.
    """
    day = to_date(from_day)
    start, first = dt.datetime(day.year, day.month, day.day), dt.datetime(day.year, day.month, day.day) - dt.timedelta(weeks=WEEKS)
    known = playbacks.where(
        (F.col("play_start") >= F.lit(first).cast("timestamp_ntz"))
        & (F.col("play_start") < F.lit(start).cast("timestamp_ntz"))
        & (F.col("logged_at") < F.lit(start.replace(tzinfo=dt.timezone.utc)))
    )
    servers = F.broadcast(cdn_servers.select("server_id").distinct())
    rates = media_files.select("file_id", bitrate("resolution").alias("rate"))
    hour = F.timestamp_diff("HOUR", F.lit(first).cast("timestamp_ntz"), F.col("play_start"))
    # At most one row for each server and hour of the weeks looked at.
    loads = distinct_rows(known.join(servers, "server_id", "left_semi")).join(rates, "file_id").groupBy("server_id", hour.alias("n")).agg(
        F.sum("rate").alias("load")
    )
    checkpoint_root(playbacks.sparkSession)
    loads = loads.checkpoint()
    by_server = loads.groupBy("server_id").agg(F.sum("load").alias("of_server"))
    by_hour = loads.groupBy((F.col("n") % HOURS).alias("n")).agg(F.sum("load").alias("of_hour"))
    total = loads.agg(F.sum("load").alias("total"), F.sum(F.when(F.col("n") >= (WEEKS - LATEST) * HOURS, F.col("load"))).alias("latest"))
    hours = cdn_servers.select("server_id", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("n"))
    level = F.col("latest") / LATEST
    expected = level * (F.col("of_server") / F.col("total")) * (F.col("of_hour") / F.col("total"))
    return hours.join(by_server, "server_id", "left").join(by_hour, "n", "left").crossJoin(F.broadcast(total)).select(
        "server_id",
        (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("n"))).alias("hour"),
        F.coalesce(expected, F.lit(0.0)).alias("forecast"),
    )
