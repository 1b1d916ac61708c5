"""Viewing analysis: busiest and quietest time buckets, and film retention.

The time reports reduce the distinct playbacks to at most 24, 7 or 12
buckets with a map-side combined count, then pick one bucket.  Retention is
pre-aggregated per file (sum of whole minutes, counts) before the join with
the catalog, so the file that carries a large share of all playbacks is
combined inside every task rather than shuffled row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import to_date, whole_minutes
from .facts import distinct_rows

BUCKETS = {"hour": F.hour, "weekday": F.dayofweek, "month": F.month}


def playbacks_around(playbacks: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Distinct playbacks whose start month is within three of ``as_of``'s month, any year, no wrap."""
    m = to_date(as_of).month
    start_month = F.month("play_start")
    return distinct_rows(playbacks).where(start_month.between(m - 3, m + 3))


def bucket_counts(playbacks: DataFrame, bucket: str, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Playback starts per hour, weekday (Sunday = 1) or month around ``as_of``."""
    fn = BUCKETS[bucket]
    return (
        playbacks_around(playbacks, as_of)
        .groupBy(fn("play_start").cast("int").alias(bucket))
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def extreme_bucket(playbacks: DataFrame, bucket: str, busiest: bool, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """The one bucket with the most (or fewest, among those with any) starts; ties to the lowest."""
    counts = bucket_counts(playbacks, bucket, as_of)
    order = F.desc("plays") if busiest else F.asc("plays")
    return counts.orderBy(order, F.asc(bucket)).limit(1)


def busiest_hour(playbacks: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    return extreme_bucket(playbacks, "hour", True, as_of)


def quietest_hour(playbacks: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    return extreme_bucket(playbacks, "hour", False, as_of)


def busiest_weekday(playbacks: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    return extreme_bucket(playbacks, "weekday", True, as_of)


def quietest_weekday(playbacks: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    return extreme_bucket(playbacks, "weekday", False, as_of)


def busiest_month(playbacks: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    return extreme_bucket(playbacks, "month", True, as_of)


def quietest_month(playbacks: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    return extreme_bucket(playbacks, "month", False, as_of)


def film_retention(playbacks: DataFrame, media_files: DataFrame, films: DataFrame) -> DataFrame:
    """Mean retention per film over all time.

    Retention of one playback is ``w * 0.95 * 100 / duration_min`` with ``w``
    its whole minutes; open playbacks and zero durations give null.  Films
    with at least one distinct playback of a known file appear, with a null
    mean when none of their playbacks has a retention.
    Columns: film_id, title, duration_min, mean_retention.
    """
    per_file = (
        distinct_rows(playbacks)
        .select(
            "file_id",
            F.when(F.col("play_end").isNotNull(), whole_minutes("play_start", "play_end")).alias("w"),
        )
        .groupBy("file_id")
        .agg(
            F.count("w").alias("n_ended"),
            F.sum("w").alias("sum_w"),
        )
    )
    per_film = (
        per_file.join(media_files.select("file_id", "film_id"), "file_id", "inner")
        .groupBy("film_id")
        .agg(F.sum("n_ended").alias("n_ended"), F.sum("sum_w").alias("sum_w"))
    )
    cat = films.select("film_id", "title", "duration_min")
    mean = F.when(
        (F.col("duration_min") != 0) & (F.col("n_ended") > 0),
        F.col("sum_w").cast("double") * F.lit(0.95) * F.lit(100.0) / F.col("duration_min") / F.col("n_ended"),
    )
    return per_film.join(cat, "film_id", "inner").select(
        "film_id", "title", "duration_min", mean.alias("mean_retention")
    )


def _ranked_retention(retention: DataFrame, top: bool, k: int) -> DataFrame:
    order = [F.desc_nulls_last("mean_retention") if top else F.asc_nulls_first("mean_retention"), F.asc("film_id")]
    best = retention.orderBy(*order).limit(k)
    # The k rows are numbered after the distributed top-k; this window sees only k rows.
    return best.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_retention(playbacks: DataFrame, media_files: DataFrame, films: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` films with the highest mean retention (nulls last)."""
    return _ranked_retention(film_retention(playbacks, media_files, films), True, k)


def bottom_retention(playbacks: DataFrame, media_files: DataFrame, films: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` films with the lowest mean retention (nulls first)."""
    return _ranked_retention(film_retention(playbacks, media_files, films), False, k)


def viewing_report(playbacks: DataFrame, media_files: DataFrame, films: DataFrame,
                   as_of: str | dt.date = "2025-12-31", k: int = 20) -> DataFrame:
    """Busiest and quietest hour, weekday and month, and both retention lists, labelled by metric.

    Columns: metric, position, bucket, film_id, value.
    """
    parts = []
    for bucket in ("hour", "weekday", "month"):
        for busiest in (True, False):
            metric = f"{'busiest' if busiest else 'quietest'}_{bucket}"
            parts.append(
                extreme_bucket(playbacks, bucket, busiest, as_of).select(
                    F.lit(metric).alias("metric"),
                    F.lit(1).alias("position"),
                    F.col(bucket).cast("int").alias("bucket"),
                    F.lit(None).cast("long").alias("film_id"),
                    F.col("plays").cast("double").alias("value"),
                )
            )
    retention = film_retention(playbacks, media_files, films)
    for top in (True, False):
        parts.append(
            _ranked_retention(retention, top, k).select(
                F.lit("top_retention" if top else "bottom_retention").alias("metric"),
                "position",
                F.lit(None).cast("int").alias("bucket"),
                "film_id",
                F.col("mean_retention").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
