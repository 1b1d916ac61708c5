"""Cached copies of media files that nobody uses any more."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import to_date


def cached_copies(media_files: DataFrame) -> DataFrame:
    """Each copy once: server_id, file_id, size_mb."""
    held = F.array_distinct(F.array_compact("cached_on"))
    return media_files.select(F.explode(held).alias("server_id"), "file_id", "size_mb")


def cache_eviction(media_files: DataFrame, playbacks: DataFrame, wanted: DataFrame, as_of: str | dt.date = "2025-12-31",
                   idle_days: int = 30) -> DataFrame:
    """The copies that can go: not served for more than ``idle_days`` days before ``as_of``, or never.

    ``wanted`` holds the (server_id, file_id) pairs that prefetching would bring back;
    they stay.  A file never loses its last copy: of copies that would all go, the one
    served last stays, then the one on the smallest server id.
    Columns: server_id, file_id, size_mb, last_served.
    """
    as_of = to_date(as_of)
    # Reduced to one row per server and file within the tasks, before any join.
    served = playbacks.where((F.to_date("play_start") <= F.lit(as_of)) & F.col("server_id").isNotNull()).groupBy("server_id", "file_id").agg(
        F.max("play_start").alias("last_served")
    )
    copies = cached_copies(media_files).join(served, ["server_id", "file_id"], "left").join(
        wanted.select("server_id", "file_id", F.lit(True).alias("wanted")).distinct(), ["server_id", "file_id"], "left"
    )
    idle = F.coalesce(F.datediff(F.lit(as_of), F.to_date("last_served")) > idle_days, F.lit(True)) & F.col("wanted").isNull()
    # A file has at most one copy on each server.
    of_file = Window.partitionBy("file_id")
    latest = F.row_number().over(of_file.orderBy(F.desc_nulls_last("last_served"), "server_id"))
    marked = copies.withColumn("idle", idle).withColumn("all_idle", F.bool_and("idle").over(of_file)).withColumn("latest", latest)
    return marked.where(F.col("idle") & ~(F.col("all_idle") & (F.col("latest") == 1))).select("server_id", "file_id", "size_mb", "last_served")


def without_copies(media_files: DataFrame, gone: DataFrame) -> DataFrame:
    """media_files with the given (server_id, file_id) copies taken out of ``cached_on``; other entries stay in place."""
    lost = gone.groupBy("file_id").agg(F.collect_set("server_id").alias("_gone"))
    left = F.filter("cached_on", lambda s: F.coalesce(~F.array_contains("_gone", s), F.lit(True)))
    return media_files.join(lost, "file_id", "left").withColumn("cached_on", left).select(*media_files.columns)
