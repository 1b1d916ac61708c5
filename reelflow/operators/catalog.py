"""Catalog ingestion: screening a batch of newly listed films and rotating previews.

The batch is the set of films listed on or after ``batch_start``; the
catalog before it is everything listed earlier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import to_date


def split_batch(films: DataFrame, batch_start: str | dt.date = "2025-12-01") -> tuple[DataFrame, DataFrame]:
    """(catalog before the batch, batch rows)."""
    start = F.lit(to_date(batch_start))
    return films.where(F.col("added_on") < start), films.where(F.col("added_on") >= start)


def ingest_titles(films: DataFrame, media_files: DataFrame, batch_start: str | dt.date = "2025-12-01") -> DataFrame:
    """Accept batch films with new codes; reject codes present in the catalog or accepted earlier in the batch.

    Batch rows are taken in (added_on, film_id) order, so of several batch
    rows with one new code the first is accepted.
    Columns: film_id, film_code, status, genres, cast, awards, files.
    """
    catalog, batch = split_batch(films, batch_start)
    known_codes = catalog.select("film_code").distinct().withColumn("_known", F.lit(True))
    first = batch.groupBy("film_code").agg(F.min(F.struct("added_on", "film_id")).alias("_first"))
    files = media_files.groupBy("film_id").agg(F.count(F.lit(1)).alias("_files"))
    screened = (
        batch.join(known_codes, "film_code", "left")
        .join(first, "film_code", "left")
        .join(files, "film_id", "left")
    )
    accepted = F.col("_known").isNull() & (F.col("film_id") == F.col("_first.film_id"))
    return screened.select(
        "film_id",
        "film_code",
        F.when(accepted, "accepted").otherwise("duplicate_code").alias("status"),
        F.coalesce(F.size(F.array_distinct("genres")), F.lit(0)).cast("int").alias("genres"),
        F.coalesce(F.size(F.array_distinct("cast_ids")), F.lit(0)).cast("int").alias("cast"),
        F.coalesce(F.size("awards"), F.lit(0)).cast("int").alias("awards"),
        F.coalesce("_files", F.lit(0)).cast("int").alias("files"),
    )


def rotated_catalog(films: DataFrame, statuses: DataFrame) -> DataFrame:
    """Films with ``is_preview`` cleared on every film not accepted in the batch, if any was accepted.

    Adds the column ``_cleared`` (true where the flag turns from true to false).
    """
    accepted = statuses.where(F.col("status") == "accepted").select("film_id").withColumn("_acc", F.lit(True))
    # A one-row global aggregate: whether this batch accepted anything.
    any_accepted = F.broadcast(accepted.agg((F.count(F.lit(1)) > 0).alias("_any")))
    marked = films.join(accepted, "film_id", "left").crossJoin(any_accepted)
    cleared = F.col("_any") & F.col("_acc").isNull() & F.coalesce(F.col("is_preview"), F.lit(False))
    return marked.withColumn("_cleared", cleared).withColumn(
        "is_preview", F.when(F.col("_cleared"), F.lit(False)).otherwise(F.col("is_preview"))
    ).drop("_acc", "_any")


def rotate_previews(films: DataFrame, media_files: DataFrame, batch_start: str | dt.date = "2025-12-01") -> DataFrame:
    """Films whose preview flag is cleared because the batch accepted a film.  Columns: film_id, film_code."""
    statuses = ingest_titles(films, media_files, batch_start)
    return rotated_catalog(films, statuses).where("_cleared").select("film_id", "film_code")


def ingested_catalog(films: DataFrame, media_files: DataFrame, statuses: DataFrame,
                     batch_start: str | dt.date = "2025-12-01") -> tuple[DataFrame, DataFrame]:
    """(films, media_files) after the batch: the earlier catalog plus accepted films, previews rotated."""
    catalog, _ = split_batch(films, batch_start)
    accepted = statuses.where(F.col("status") == "accepted").select("film_id")
    kept = catalog.unionByName(films.join(accepted, "film_id", "left_semi"))
    new_films = rotated_catalog(kept, statuses).drop("_cleared").select(*films.columns)
    rejected = statuses.where(F.col("status") != "accepted").select("film_id")
    new_files = media_files.join(rejected, "film_id", "left_anti")
    return new_films, new_files
