"""Server load, rebalancing advice and cache prefetching.

Servers are a fixed reference table (a few dozen rows), so rankings over all
servers are small windows.  Playbacks are pre-aggregated by (server, file,
bucket) before any join with files or sessions, so the hot file is counted
inside every task instead of being shuffled row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import bitrate, norm, to_date
from .charts import top_k
from .facts import SESSION_KEY, current_plan, distinct_rows, distinct_sessions, in_week, locate_points, locate_sessions
from .geo import nearest_server

N_SOURCES = 5
HOT_FILES = 3


def server_hourly_load(playbacks: DataFrame, media_files: DataFrame, cdn_servers: DataFrame, week: int = 1) -> DataFrame:
    """Summed bitrate per (server, weekday, hour) of the week's distinct playback starts.

    Columns: server_id, weekday, hour, playbacks, load.
    """
    servers = F.broadcast(cdn_servers.select("server_id"))
    per_file = (
        distinct_rows(playbacks)
        .where(in_week("play_start", week))
        .join(servers, "server_id", "left_semi")
        .groupBy(
            "server_id",
            "file_id",
            F.dayofweek("play_start").alias("weekday"),
            F.hour("play_start").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    rates = media_files.select("file_id", bitrate("resolution").alias("_rate"))
    return (
        per_file.join(rates, "file_id", "inner")
        .groupBy("server_id", "weekday", "hour")
        .agg(F.sum("_n").alias("playbacks"), F.sum(F.col("_n") * F.col("_rate")).alias("load"))
        .select(
            "server_id",
            F.col("weekday").cast("int"),
            F.col("hour").cast("int"),
            F.col("playbacks").cast("long"),
            F.col("load").cast("long"),
        )
    )


def classify_servers(hourly: DataFrame, cdn_servers: DataFrame, n_sources: int = N_SOURCES) -> DataFrame:
    """Servers ranked by mean load over their buckets with traffic; the top ``n_sources`` are sources.

    Columns: server_id, mean_load, rank, role.
    """
    mean = hourly.groupBy("server_id").agg(F.avg("load").alias("_mean"))
    servers = cdn_servers.select("server_id").join(mean, "server_id", "left").select(
        "server_id", F.coalesce("_mean", F.lit(0.0)).alias("mean_load")
    )
    # One row per server of a fixed-size table: a single window is cheap here.
    w = Window.orderBy(F.desc("mean_load"), F.asc("server_id"))
    ranked = servers.withColumn("rank", F.row_number().over(w).cast("int"))
    role = F.when(F.col("rank") <= n_sources, "source").otherwise("destination")
    return ranked.select("server_id", "mean_load", "rank", role.alias("role"))


def hot_files(playbacks: DataFrame, classes: DataFrame, k: int = HOT_FILES) -> DataFrame:
    """The ``k`` most served files of every source server over all time.

    Columns: server_id, file_id, plays, rank.
    """
    sources = F.broadcast(classes.where(F.col("role") == "source").select("server_id"))
    plays = (
        distinct_rows(playbacks)
        .join(sources, "server_id", "left_semi")
        .groupBy("server_id", "file_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    ranked = top_k(plays, ["server_id"], [F.desc("plays"), F.asc("file_id")], k, "rank")
    return ranked.select("server_id", "file_id", "plays", F.col("rank").cast("int"))


def demand_moves(playbacks: DataFrame, sessions: DataFrame, countries: DataFrame, cdn_servers: DataFrame,
                 hot: DataFrame, classes: DataFrame) -> DataFrame:
    """Each hot file of a source goes to the server nearest most of its located viewers, if a destination.

    Every located playback votes for every server tied nearest to its
    country.  The winner has most votes (ties to the smallest id) and is
    kept only when its role is 'destination'.
    Columns: source_server, file_id, dest_server, votes.
    """
    # At most n_sources x k rows.
    hot_pairs = F.broadcast(hot.select("server_id", "file_id"))
    served = (
        distinct_rows(playbacks)
        .join(hot_pairs, ["server_id", "file_id"], "left_semi")
        .select("server_id", "file_id", *SESSION_KEY)
    )
    points = distinct_sessions(sessions).select(*SESSION_KEY, "lon", "lat")
    per_country = (
        locate_points(served.join(points, list(SESSION_KEY), "inner"), countries)
        .groupBy("server_id", "file_id", "country_code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    near = F.broadcast(nearest_server(countries, cdn_servers).select("country_code", F.col("server_id").alias("dest")))
    votes = (
        per_country.join(near, "country_code")
        .groupBy("server_id", "file_id", "dest")
        .agg(F.sum("_n").alias("votes"))
    )
    winner = votes.groupBy("server_id", "file_id").agg(
        F.min(F.struct((-F.col("votes")).alias("neg"), F.col("dest"))).alias("_w")
    )
    dests = F.broadcast(classes.where(F.col("role") == "destination").select(F.col("server_id").alias("_d")))
    return winner.join(dests, F.col("_w.dest") == F.col("_d"), "inner").select(
        F.col("server_id").alias("source_server"),
        "file_id",
        F.col("_w.dest").alias("dest_server"),
        (-F.col("_w.neg")).cast("long").alias("votes"),
    )


def chart_moves(media_files: DataFrame, countries: DataFrame, cdn_servers: DataFrame,
                classes: DataFrame, country_chart: DataFrame) -> DataFrame:
    """Files cached on a source go to the picked server of every country where their film charts.

    Columns: source_server, file_id, dest_server, country_code.
    """
    sources = F.broadcast(classes.where(F.col("role") == "source").select(F.col("server_id").alias("source_server")))
    cached = media_files.select(
        "file_id", "film_id", F.explode(F.array_distinct("cached_on")).alias("source_server")
    ).join(sources, "source_server", "left_semi")
    picked = F.broadcast(
        nearest_server(countries, cdn_servers).where("picked").select("country_code", F.col("server_id").alias("dest_server"))
    )
    charted = country_chart.select("country_code", "film_id").join(picked, "country_code")
    return (
        cached.join(charted, "film_id")
        .select("source_server", "file_id", "dest_server", "country_code")
        .distinct()
    )


def rebalance_plan(demand: DataFrame, chart: DataFrame) -> DataFrame:
    """Distinct (source, file, destination) advice labelled 'demand', 'chart' or 'both'."""
    key = ["source_server", "file_id", "dest_server"]
    d = demand.select(*key).distinct().withColumn("_d", F.lit(True))
    c = chart.select(*key).distinct().withColumn("_c", F.lit(True))
    both = d.join(c, key, "full_outer")
    kind = (
        F.when(F.col("_d").isNotNull() & F.col("_c").isNotNull(), "both")
        .when(F.col("_d").isNotNull(), "demand")
        .otherwise("chart")
    )
    return both.select(*key, kind.alias("kind"))


def cache_target(sessions: DataFrame, countries: DataFrame, cdn_servers: DataFrame,
                 as_of: str | dt.date = "2025-12-31", pick: str = "least") -> DataFrame:
    """Per user, the country of this calendar month's located sessions chosen for caching.

    ``pick`` 'least' takes the country with the fewest sessions, 'most' the
    most; ties go to the smallest country code.
    Columns: user_id, country_code, sessions, server_id, hosts_server.
    """
    if pick not in ("least", "most"):
        raise ValueError("pick must be 'least' or 'most'")
    month = to_date(as_of).month
    located = locate_sessions(sessions, countries).where(F.month("session_start") == F.lit(month))
    counts = located.groupBy("user_id", "country_code").agg(F.count(F.lit(1)).alias("sessions"))
    order = F.col("sessions") if pick == "least" else -F.col("sessions")
    chosen = counts.groupBy("user_id").agg(F.min(F.struct(order.alias("o"), "country_code", "sessions")).alias("_c"))
    picked = F.broadcast(nearest_server(countries, cdn_servers).where("picked").select("country_code", "server_id"))
    hosting = F.broadcast(cdn_servers.select("country_code").distinct().withColumn("hosts_server", F.lit(True)))
    return (
        chosen.select("user_id", F.col("_c.country_code").alias("country_code"), F.col("_c.sessions").alias("sessions"))
        .join(picked, "country_code", "left")
        .join(hosting, "country_code", "left")
        .select(
            "user_id", "country_code", "sessions", "server_id",
            F.coalesce("hosts_server", F.lit(False)).alias("hosts_server"),
        )
    )


def prefetch_plan(targets: DataFrame, recommendations: DataFrame, media_files: DataFrame, countries: DataFrame,
                  payments: DataFrame, plans: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """New (server, file) cache pairs putting users' recommended films on their target server.

    Files must speak the target country's language, match the user's plan
    resolution and use a container allowed there; pairs already cached are
    left out.  Columns: server_id, file_id.
    """
    plan = current_plan(payments, plans, as_of).select("user_id", F.col("resolution").alias("plan_resolution"))
    lang = F.broadcast(countries.select("country_code", "primary_language", "banned_containers"))
    users = (
        targets.where("hosts_server")
        .select("user_id", "country_code", "server_id")
        .join(plan, "user_id", "inner")
        .join(lang, "country_code", "inner")
    )
    wanted = users.join(recommendations.select("user_id", "film_id"), "user_id", "inner")
    files = media_files.select("file_id", "film_id", "container_id", "resolution", "audio_languages", "cached_on")
    lang_n = norm("primary_language")
    speaks = F.exists(F.coalesce("audio_languages", F.array().cast("array<string>")), lambda l: norm(l) == lang_n)
    banned = F.exists(
        F.coalesce("banned_containers", F.array().cast("array<string>")), lambda b: norm(b) == norm("container_id")
    )
    cached = F.array_contains(F.coalesce("cached_on", F.array().cast("array<string>")), F.col("server_id"))
    ok = speaks & (norm("resolution") == norm("plan_resolution")) & ~banned & ~cached
    return wanted.join(files, "film_id", "inner").where(ok).select("server_id", "file_id").distinct()
