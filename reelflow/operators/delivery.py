"""Routing playback requests to delivery servers, and server bandwidth.

A batch of requests is scored against one snapshot of server bandwidth.
Countries, plans and servers are fixed reference tables and are broadcast;
requests, payments and files grow with the audience and catalog and are
joined by key (AQE broadcasts them at run time only when they are measured
small, and splits the partition of a film everyone requests).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import bitrate, norm
from .facts import SESSION_KEY, current_plan, distinct_rows, locate_points
from .geo import server_distances


def _request_context(play_requests: DataFrame, countries: DataFrame, payments: DataFrame, plans: DataFrame,
                     as_of: str | dt.date) -> DataFrame:
    """Requests with their country (exact point), its language and bans, and the plan resolution."""
    lang = F.broadcast(countries.select(
        F.col("country_code").alias("_cc"), "primary_language", "banned_containers"
    ))
    located = locate_points(play_requests.select("request_id", "user_id", "film_id", "lon", "lat"), countries)
    located = located.join(lang, F.col("country_code") == F.col("_cc")).drop("_cc")
    plan = current_plan(payments, plans, as_of).where(F.col("resolution").isNotNull())
    return located.join(plan.select("user_id", F.col("resolution").alias("plan_resolution")), "user_id", "inner")


def file_bitrate(media_files: DataFrame) -> DataFrame:
    """Bitrate every media file reserves while played, from its resolution.

    Columns: file_id, resolution, bitrate.
    """
    return media_files.select("file_id", "resolution", bitrate("resolution").alias("bitrate"))


def eligible_file_rows(play_requests: DataFrame, media_files: DataFrame, countries: DataFrame,
                       payments: DataFrame, plans: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Eligible (request, file) rows with the request country and the file's servers and bitrate."""
    ctx = _request_context(play_requests, countries, payments, plans, as_of)
    files = media_files.select("file_id", "film_id", "container_id", "resolution", "audio_languages", "cached_on")
    joined = ctx.join(files, "film_id", "inner")
    lang = norm("primary_language")
    speaks = F.exists(F.coalesce("audio_languages", F.array().cast("array<string>")), lambda l: norm(l) == lang)
    banned = F.exists(
        F.coalesce("banned_containers", F.array().cast("array<string>")), lambda b: norm(b) == norm("container_id")
    )
    ok = speaks & (norm("resolution") == norm("plan_resolution")) & ~banned
    return joined.where(ok).select(
        "request_id", "file_id", "country_code", "cached_on", bitrate("resolution").alias("bitrate")
    )


def eligible_files(play_requests: DataFrame, media_files: DataFrame, countries: DataFrame,
                   payments: DataFrame, plans: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Files of the requested film playable in the viewer's country under the viewer's plan."""
    return eligible_file_rows(play_requests, media_files, countries, payments, plans, as_of).select(
        "request_id", "file_id"
    )


def server_candidates(eligible: DataFrame, countries: DataFrame, cdn_servers: DataFrame) -> DataFrame:
    """Every (request, server) where the server caches an eligible file and has free bandwidth.

    Columns: request_id, server_id, km, index, files, min_file, free_bandwidth.
    """
    dist = F.broadcast(
        server_distances(countries, cdn_servers)
        .where(F.col("free_bandwidth") > 0)
        .select("country_code", "server_id", "km", "total_bandwidth", "free_bandwidth")
    )
    cached = eligible.select(
        "request_id", "file_id", "country_code",
        F.explode(F.array_distinct(F.coalesce("cached_on", F.array().cast("array<string>")))).alias("server_id"),
    )
    per_server = (
        cached.join(dist, ["country_code", "server_id"], "inner")
        .groupBy("request_id", "server_id", "km", "total_bandwidth", "free_bandwidth")
        .agg(F.count(F.lit(1)).alias("files"), F.min("file_id").alias("min_file"))
    )
    km = F.round("km", 0).cast("long")
    km = F.when(km == 0, F.lit(1).cast("long")).otherwise(km)
    return per_server.select(
        "request_id",
        "server_id",
        km.alias("km"),
        ((F.lit(1.0) - F.col("total_bandwidth").cast("double") / F.col("free_bandwidth")) / (km * km)).alias("index"),
        "files",
        "min_file",
        "free_bandwidth",
    )


def session_decisions(play_requests: DataFrame, sessions: DataFrame, routable: DataFrame) -> DataFrame:
    """Session-key ownership of each request.

    ``routable`` holds the request_id of requests that have a candidate.  A
    request conflicts when its (session_start, device_id) belongs to a
    session row of another user, or - for a key with no session row - to the
    first routable request (by request_id) of another user.
    Columns: request_id, conflict, new_session.
    """
    reqs = play_requests.select("request_id", "user_id", *SESSION_KEY)
    owners_on_record = distinct_rows(sessions.select(*SESSION_KEY, F.col("user_id").alias("_s_user")))
    on_record = (
        reqs.join(owners_on_record, list(SESSION_KEY), "left")
        .groupBy("request_id")
        .agg(
            F.max(F.col("_s_user").isNotNull()).alias("_on_record"),
            F.max(F.coalesce(F.col("_s_user") != F.col("user_id"), F.lit(False))).alias("_other_owner"),
        )
    )
    first_routable = (
        reqs.join(routable.select("request_id"), "request_id", "left_semi")
        .groupBy(*SESSION_KEY)
        .agg(F.min(F.struct("request_id", "user_id")).alias("_owner"))
    )
    d = reqs.join(on_record, "request_id").join(first_routable, list(SESSION_KEY), "left")
    new_key_conflict = (
        ~F.col("_on_record")
        & F.col("_owner").isNotNull()
        & (F.col("request_id") > F.col("_owner.request_id"))
        & (F.col("user_id") != F.col("_owner.user_id"))
    )
    return d.select(
        "request_id",
        (F.col("_other_owner") | F.coalesce(new_key_conflict, F.lit(False))).alias("conflict"),
        (~F.col("_on_record") & F.coalesce(F.col("request_id") == F.col("_owner.request_id"), F.lit(False))).alias(
            "new_session"
        ),
    )


def _route(play_requests, sessions, media_files, countries, cdn_servers, payments, plans, as_of):
    eligible = eligible_file_rows(play_requests, media_files, countries, payments, plans, as_of)
    cands = server_candidates(eligible, countries, cdn_servers)
    best = cands.groupBy("request_id").agg(F.min(F.struct("index", "server_id", "min_file")).alias("_best"))
    decisions = session_decisions(play_requests, sessions, best)
    routed = (
        play_requests.select("request_id")
        .join(decisions, "request_id", "left")
        .join(best, "request_id", "left")
    )
    status = (
        F.when(F.col("conflict"), "session_conflict")
        .when(F.col("_best").isNotNull(), "routed")
        .otherwise("unavailable")
    )
    return routed.withColumn("status", status), cands, decisions


def route_table(play_requests: DataFrame, sessions: DataFrame, media_files: DataFrame, countries: DataFrame,
                cdn_servers: DataFrame, payments: DataFrame, plans: DataFrame,
                as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Every routing decision of a batch in one table.

    Columns: request_id, status, server_id, file_id (null unless routed), new_session.
    """
    routed, _, _ = _route(play_requests, sessions, media_files, countries, cdn_servers, payments, plans, as_of)
    is_routed = F.col("status") == "routed"
    return routed.select(
        "request_id",
        "status",
        F.when(is_routed, F.col("_best.server_id")).alias("server_id"),
        F.when(is_routed, F.col("_best.min_file")).alias("file_id"),
        (is_routed & F.coalesce("new_session", F.lit(False))).alias("new_session"),
    )


def route_requests(play_requests: DataFrame, sessions: DataFrame, media_files: DataFrame, countries: DataFrame,
                   cdn_servers: DataFrame, payments: DataFrame, plans: DataFrame,
                   as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Server and file per request, or 'session_conflict' / 'unavailable'.

    Lowest index wins, ties to the smallest server id; the file is the
    smallest eligible file cached on that server.
    Columns: request_id, status, server_id, file_id.
    """
    return route_table(play_requests, sessions, media_files, countries, cdn_servers, payments, plans, as_of).drop(
        "new_session"
    )


def score_servers(play_requests: DataFrame, sessions: DataFrame, media_files: DataFrame, countries: DataFrame,
                  cdn_servers: DataFrame, payments: DataFrame, plans: DataFrame,
                  as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Candidate servers of every request that is not a session conflict.

    Columns: request_id, server_id, km, index, files.
    """
    routed, cands, _ = _route(play_requests, sessions, media_files, countries, cdn_servers, payments, plans, as_of)
    keep = routed.where(F.col("status") != "session_conflict").select("request_id")
    return cands.join(keep, "request_id", "left_semi").select("request_id", "server_id", "km", "index", "files")


def playback_records(decisions: DataFrame, play_requests: DataFrame) -> DataFrame:
    """Session and open playback rows of the routed requests of a decision table (see ``route_table``)."""
    ok = decisions.where(F.col("status") == "routed").select("request_id", "new_session", "server_id", "file_id")
    return ok.join(play_requests, "request_id").select(
        "request_id",
        "new_session",
        "user_id",
        "session_start",
        "device_id",
        "session_end",
        "lon",
        "lat",
        "play_start",
        F.lit(None).cast("timestamp_ntz").alias("play_end"),
        "file_id",
        "server_id",
    )


def record_playbacks(play_requests: DataFrame, sessions: DataFrame, media_files: DataFrame, countries: DataFrame,
                     cdn_servers: DataFrame, payments: DataFrame, plans: DataFrame,
                     as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """The session and open playback rows that the routed requests add.

    Columns: request_id, new_session, user_id, session_start, device_id,
    session_end, lon, lat, play_start, play_end, file_id, server_id.
    """
    decisions = route_table(play_requests, sessions, media_files, countries, cdn_servers, payments, plans, as_of)
    return playback_records(decisions, play_requests)


def reserve_bandwidth(playbacks: DataFrame, media_files: DataFrame, cdn_servers: DataFrame) -> DataFrame:
    """Free bandwidth of every server after debiting the bitrates of new playbacks.

    ``playbacks`` are those that ``record_playbacks`` gives.  A request that a
    client sent again records the same playback and reserves nothing more.
    Columns: server_id, reserved, free_bandwidth.
    """
    per_file = (
        playbacks.select("play_start", "session_start", "device_id", "file_id", "server_id")
        .distinct()
        .groupBy("server_id", "file_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    rates = media_files.select("file_id", bitrate("resolution").alias("_rate"))
    reserved = (
        per_file.join(rates, "file_id", "left")
        .groupBy("server_id")
        .agg(F.sum(F.col("_n") * F.coalesce("_rate", F.lit(0))).alias("_reserved"))
    )
    return cdn_servers.select("server_id", "free_bandwidth").join(reserved, "server_id", "left").select(
        "server_id",
        F.coalesce("_reserved", F.lit(0)).cast("long").alias("reserved"),
        (F.col("free_bandwidth") - F.coalesce("_reserved", F.lit(0))).cast("long").alias("free_bandwidth"),
    )


def release_bandwidth(playbacks: DataFrame, media_files: DataFrame, cdn_servers: DataFrame) -> DataFrame:
    """Bandwidth each server gets back for its distinct playbacks that have an end.

    Columns: server_id, ended, released, free_bandwidth.
    """
    ended = (
        distinct_rows(playbacks)
        .where(F.col("play_end").isNotNull() & F.col("server_id").isNotNull())
        .groupBy("server_id", "file_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    rates = media_files.select("file_id", bitrate("resolution").alias("_rate"))
    per_server = (
        ended.join(rates, "file_id", "left")
        .groupBy("server_id")
        .agg(F.sum("_n").alias("_ended"), F.sum(F.col("_n") * F.coalesce("_rate", F.lit(0))).alias("_released"))
    )
    return cdn_servers.select("server_id", "free_bandwidth").join(per_server, "server_id", "left").select(
        "server_id",
        F.coalesce("_ended", F.lit(0)).cast("long").alias("ended"),
        F.coalesce("_released", F.lit(0)).cast("long").alias("released"),
        (F.col("free_bandwidth") + F.coalesce("_released", F.lit(0))).cast("long").alias("free_bandwidth"),
    )


def unserved_demand(play_requests: DataFrame, sessions: DataFrame, media_files: DataFrame, countries: DataFrame,
                    cdn_servers: DataFrame, payments: DataFrame, plans: DataFrame,
                    as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Why requests are unavailable: per film, country and resolution, what is missing first.

    Reasons, in this order: 'place' (no country), 'plan' (no plan resolution), 'film'
    (no file at all), 'language', 'resolution', 'container' (no file left that speaks the
    country's language, has the plan's resolution, is allowed there) and 'cache' (no
    usable server holds one).  They depend on film, country and resolution alone, so
    requests are counted first and each combination is looked up once.
    Columns: film_id, country_code, resolution, reason, requests, users.
    """
    args = (play_requests, sessions, media_files, countries, cdn_servers, payments, plans, as_of)
    unavailable = route_requests(*args).where(F.col("status") == "unavailable").select("request_id")
    asked = play_requests.select("request_id", "user_id", "film_id", "lon", "lat").join(unavailable, "request_id", "left_semi")
    plan = current_plan(payments, plans, as_of).select("user_id", "resolution")
    key = ["film_id", "country_code", "resolution"]
    demand = locate_points(asked, countries, keep="left").join(plan, "user_id", "left").groupBy(*key).agg(
        F.count("*").alias("requests"), F.count_distinct("user_id").alias("users")
    )
    place = F.broadcast(countries.select("country_code", "primary_language", "banned_containers"))
    files = media_files.select("film_id", "file_id", "container_id", F.col("resolution").alias("offered"), "audio_languages")
    held = demand.join(place, "country_code", "left").join(files, "film_id", "left")
    none = F.array().cast("array<string>")
    speaks = F.exists(F.coalesce("audio_languages", none), lambda l: norm(l) == norm("primary_language"))
    fits = speaks & (norm("offered") == norm("resolution"))
    allowed = fits & ~F.exists(F.coalesce("banned_containers", none), lambda b: norm(b) == norm("container_id"))
    some = lambda ok: F.coalesce(F.bool_or(ok), F.lit(False))
    reason = (
        F.when(F.col("country_code").isNull(), "place")
        .when(F.col("resolution").isNull(), "plan")
        .when(~F.col("known"), "film")
        .when(~F.col("speaks"), "language")
        .when(~F.col("fits"), "resolution")
        .when(~F.col("allowed"), "container")
        .otherwise("cache")
    )
    found = held.groupBy(*key, "requests", "users").agg(
        some(F.col("file_id").isNotNull()).alias("known"), some(speaks).alias("speaks"), some(fits).alias("fits"), some(allowed).alias("allowed")
    )
    return found.select(*key, reason.alias("reason"), "requests", "users")
