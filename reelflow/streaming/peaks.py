"""Peak reserved bandwidth of every server and day, kept current as playbacks arrive.

A playback adds its bitrate to its server when it starts and takes it off when it
ends.  An hour of a server is summed up by how much its load changes in total, how
far above the load at its start it gets, and when; such summaries can be put in a
row, so that the peak of a day follows from those of its hours and the load carried
over from before.  A micro-batch stores the changes it brings and sums up anew only
the hours that they touch, from all changes stored so far.  Late rows therefore
correct the hours they belong to, and with them every later day, whenever they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import bitrate
from .jobs import _run, distinct_arrivals, read_arrivals

HOUR = ("server_id", "day", "hour")


def load_changes(playbacks: DataFrame, media_files: DataFrame, cdn_servers: DataFrame) -> DataFrame:
    """What distinct playbacks add to and take off the load of their server, summed up for each instant.

    Playbacks without an end are never taken off; those that end before or when they
    start change nothing, but their start is still counted.  Rows of unknown servers
    and files are left out.  Columns: server_id, day, hour, at, change, starts.
    """
    rates = media_files.select("file_id", bitrate("resolution").alias("rate"))
    servers = F.broadcast(cdn_servers.select("server_id").distinct())
    known = playbacks.join(servers, "server_id").join(rates, "file_id")
    lasts = F.coalesce(F.col("play_end") > F.col("play_start"), F.lit(True))
    start = F.struct(F.col("play_start").alias("at"), F.when(lasts, F.col("rate")).otherwise(0).alias("change"), F.lit(1).alias("starts"))
    end = F.struct(F.col("play_end").alias("at"), F.when(lasts, -F.col("rate")).otherwise(0).alias("change"), F.lit(0).alias("starts"))
    events = known.select("server_id", F.inline(F.array(start, end))).where("at IS NOT NULL AND (change <> 0 OR starts > 0)")
    instants = events.groupBy("server_id", "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    return instants.select("server_id", F.to_date("at").alias("day"), F.hour("at").alias("hour"), "at", "change", "starts")


def hour_summaries(changes: DataFrame) -> DataFrame:
    """Each touched hour of a server: total change, ``highest`` load above that before the hour, when first ``at``, and starts."""
    begin = F.expr("CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour)")
    # The load at the very start of an hour counts as well, after what changes at that instant.
    starts = changes.select(*HOUR).distinct().select(*HOUR, begin.alias("at"), F.lit(0).alias("change"), F.lit(0).alias("starts"))
    instants = changes.unionByName(starts).groupBy(*HOUR, "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    so_far = F.sum("change").over(Window.partitionBy(*HOUR).orderBy("at"))
    top = F.min(F.struct((-F.col("so_far")).alias("below"), "at"))
    return (
        instants.withColumn("so_far", so_far)
        .groupBy(*HOUR)
        .agg(F.sum("change").alias("total"), top.alias("top"), F.sum("starts").alias("starts"))
        .select(*HOUR, "total", (-F.col("top.below")).alias("highest"), F.col("top.at").alias("at"), "starts")
    )


def server_daily_peak(spark: SparkSession, folder: str, media_files: DataFrame, cdn_servers: DataFrame, out: str,
                      checkpoint: str, name_glob: str | None = None, files_per_batch: int | None = None,
                      available_now: bool = True):
    """Start the stream; returns the streaming query (finished when ``available_now``).

    A batch that is repeated after a failure writes the same folders again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = f"{out}/changes/batch={batch_id}"
        rows = load_changes(batch, media_files, cdn_servers).withColumn("month", F.trunc("day", "month"))
        rows.write.mode("overwrite").partitionBy("month").parquet(changes)
        session = batch.sparkSession
        schema = "server_id string, day date, hour int, at timestamp_ntz, change long, starts long, batch long, month date"
        stored = session.read.schema(schema).parquet(f"{out}/changes")
        # Earlier changes are only read from the folders of the months that this batch touches.
        touched = stored.where(F.col("batch") == batch_id).select("month", *HOUR).distinct()
        known = stored.where(F.col("batch") <= batch_id).join(touched, ["month", *HOUR], "left_semi")
        hours = hour_summaries(known.drop("batch", "month"))
        hours.write.mode("overwrite").parquet(f"{out}/hours/batch={batch_id}")

    arrivals = read_arrivals(spark, folder, "playbacks", name_glob, files_per_batch)
    builder = distinct_arrivals(arrivals.where(F.col("server_id").isNotNull())).writeStream.outputMode("append").foreachBatch(write)
    return _run(builder, checkpoint, available_now)


def daily_peaks(spark: SparkSession, out: str, cdn_servers: DataFrame) -> DataFrame:
    """The peak of every server and day so far, from the stored hours.

    Days run from the first to the last one on which a playback started.
    Columns: server_id, day, peak_reserved, peak_at (the first instant of the day
    with that load; midnight if it holds then).
    """
    schema = "server_id string, day date, hour int, total long, highest long, at timestamp_ntz, starts long, batch long"
    newest = F.max_by(F.struct("total", "highest", "at", "starts"), "batch")
    hours = spark.read.schema(schema).parquet(f"{out}/hours").groupBy(*HOUR).agg(newest.alias("h")).select(*HOUR, "h.*")
    days = hours.where("starts > 0").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = F.broadcast(days.select(F.explode(F.sequence("first", "last")).alias("day")))
    # An hour without changes keeps the load; the first one of each day must be there all the same.
    midnights = F.broadcast(cdn_servers.select("server_id")).crossJoin(days).select(
        "server_id", "day", F.lit(0).alias("hour"), F.lit(0).alias("total"), F.lit(0).alias("highest"), F.col("day").cast("timestamp_ntz").alias("at")
    )
    missing = midnights.join(hours.select(*HOUR), list(HOUR), "left_anti")
    rows = hours.drop("starts").unionByName(missing)
    # One row for each server and hour, however many playbacks there are.
    before = Window.partitionBy("server_id").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    load = F.coalesce(F.sum("total").over(before), F.lit(0)) + F.col("highest")
    top = F.min(F.struct((-F.col("load")).alias("below"), "at")).alias("top")
    peaks = rows.withColumn("load", load).join(days, "day", "left_semi").groupBy("server_id", "day").agg(top)
    return peaks.select("server_id", "day", (-F.col("top.below")).alias("peak_reserved"), F.col("top.at").alias("peak_at"))
