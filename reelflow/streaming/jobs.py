"""Structured Streaming jobs over arriving playback and session files.

Every job reads a folder where new Parquet files arrive (optionally only the
files matching a name pattern), keeps its state and progress in a checkpoint
folder, and writes each micro-batch to ``<out>/batch=<id>`` with an
overwrite of that one folder.  A batch replayed after a failure rewrites the
same folder, so a restart from the checkpoint neither loses nor doubles rows.

Exact repeated rows count once wherever and in whatever order they arrive, and
late rows count like any other, so the state keeps a mark of every distinct row:
its 256-bit hash, not the row.  The state is partitioned by that hash across the
shuffle partitions; the recommended session settings keep it in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import bitrate
from ..operators.charts import top_k
from ..operators.facts import SESSION_KEY, in_week, locate_points
from ..sources.schemas import SCHEMAS


def read_arrivals(spark: SparkSession, folder: str, table: str, name_glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of ``table`` arriving as Parquet files in ``folder``, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def distinct_arrivals(stream: DataFrame) -> DataFrame:
    """Exact repeated rows once."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    row = F.to_json(F.struct(*stream.columns), exact)
    return stream.withColumn("_row", F.sha2(row, 256)).dropDuplicates(["_row"]).drop("_row")


def _batch_writer(out: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if transform is None else transform(batch)
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Bandwidth ------------------------------------------------------------------


def bandwidth_updates(playbacks: DataFrame, media_files: DataFrame, cdn_servers: DataFrame) -> DataFrame:
    """Streaming per-server totals: started, ended and the bitrate reserved by open playbacks."""
    rates = media_files.select("file_id", bitrate("resolution").alias("_rate"))
    servers = F.broadcast(cdn_servers.select("server_id").distinct())
    events = (
        distinct_arrivals(playbacks.where(F.col("server_id").isNotNull()))
        .join(servers, "server_id", "inner")
        .join(rates, "file_id", "inner")
    )
    is_open = F.col("play_end").isNull()
    return events.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("started"),
        F.sum(F.when(~is_open, 1).otherwise(0)).alias("ended"),
        F.sum(F.when(is_open, F.col("_rate")).otherwise(0)).alias("reserved"),
    )


def bandwidth_stream(spark: SparkSession, folder: str, media_files: DataFrame, cdn_servers: DataFrame,
                     out: str, checkpoint: str, name_glob: str | None = None,
                     files_per_batch: int | None = None, available_now: bool = True):
    """Start the bandwidth stream; returns the streaming query (finished when ``available_now``)."""
    updates = bandwidth_updates(read_arrivals(spark, folder, "playbacks", name_glob, files_per_batch),
                                media_files, cdn_servers)
    # One row for each server: every batch writes the whole current table.
    builder = updates.writeStream.outputMode("complete").foreachBatch(_batch_writer(out))
    return _run(builder, checkpoint, available_now)


def bandwidth_totals(spark: SparkSession, out: str, cdn_servers: DataFrame) -> DataFrame:
    """Current totals of every server from the stream output.

    Columns: server_id, started, ended, open_playbacks, reserved, free_bandwidth.
    """
    latest = latest_batch(spark, out)
    return cdn_servers.select("server_id", "free_bandwidth").join(latest, "server_id", "left").select(
        "server_id",
        F.coalesce("started", F.lit(0)).cast("long").alias("started"),
        F.coalesce("ended", F.lit(0)).cast("long").alias("ended"),
        (F.coalesce("started", F.lit(0)) - F.coalesce("ended", F.lit(0))).cast("long").alias("open_playbacks"),
        F.coalesce("reserved", F.lit(0)).cast("long").alias("reserved"),
        (F.col("free_bandwidth") - F.coalesce("reserved", F.lit(0))).cast("long").alias("free_bandwidth"),
    )


# Log ingestion -----------------------------------------------------------------


def _split_valid(batch: DataFrame, rules: dict, checks) -> DataFrame:
    flagged = checks(batch)
    failed = F.filter(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules.items()]),
        lambda r: r.isNotNull(),
    )
    return flagged.withColumn("failed_rules", failed)


def _ingest(spark: SparkSession, stream: DataFrame, columns: list[str], checks, rules: dict,
            table_out: str, quarantine_out: str, checkpoint: str, available_now: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = _split_valid(batch, rules, checks).persist()
        try:
            flagged.where(F.size("failed_rules") == 0).select(*columns).write.mode("overwrite").parquet(
                f"{table_out}/batch={batch_id}"
            )
            flagged.where(F.size("failed_rules") > 0).select(*columns, "failed_rules").write.mode(
                "overwrite"
            ).parquet(f"{quarantine_out}/batch={batch_id}")
        finally:
            flagged.unpersist()

    builder = distinct_arrivals(stream).writeStream.outputMode("append").foreachBatch(write)
    return _run(builder, checkpoint, available_now)


def playback_log_ingest(spark: SparkSession, folder: str, sessions: DataFrame, media_files: DataFrame,
                        table_out: str, quarantine_out: str, checkpoint: str, name_glob: str | None = None,
                        files_per_batch: int | None = None, available_now: bool = True):
    """Append arriving distinct playback rows; quarantine rows breaking a rule with the rules they break."""
    keys = sessions.select(*SESSION_KEY)
    files = media_files.select("file_id").distinct().withColumn("_has_file", F.lit(True))

    def checks(batch: DataFrame) -> DataFrame:
        # Only the sessions of this batch are looked up and made distinct.
        asked = keys.join(batch.select(*SESSION_KEY).distinct(), list(SESSION_KEY), "left_semi")
        known = asked.distinct().withColumn("_has_session", F.lit(True))
        return batch.join(known, list(SESSION_KEY), "left").join(files, "file_id", "left")

    rules = {
        "start_end": F.col("play_end").isNull() | (F.col("play_start") <= F.col("play_end")),
        "known_session": F.col("_has_session").isNotNull(),
        "known_file": F.col("_has_file").isNotNull(),
    }
    stream = read_arrivals(spark, folder, "playbacks", name_glob, files_per_batch)
    return _ingest(spark, stream, SCHEMAS["playbacks"].fieldNames(), checks, rules, table_out, quarantine_out,
                   checkpoint, available_now)


def session_log_ingest(spark: SparkSession, folder: str, accounts: DataFrame, table_out: str,
                       quarantine_out: str, checkpoint: str, name_glob: str | None = None,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Append arriving distinct session rows; quarantine rows breaking a rule with the rules they break."""
    users = accounts.select("user_id").distinct().withColumn("_known_user", F.lit(True))

    def checks(batch: DataFrame) -> DataFrame:
        return batch.join(users, "user_id", "left")

    rules = {
        "start_end": F.col("session_end").isNull() | (F.col("session_start") <= F.col("session_end")),
        "latitude": F.col("lat").between(-90, 90),
        "longitude": F.col("lon").between(-180, 180),
        "known_user": F.col("_known_user").isNotNull(),
    }
    stream = read_arrivals(spark, folder, "sessions", name_glob, files_per_batch)
    return _ingest(spark, stream, SCHEMAS["sessions"].fieldNames(), checks, rules, table_out, quarantine_out,
                   checkpoint, available_now)


# Country chart -------------------------------------------------------------------


def stream_country_chart(spark: SparkSession, folder: str, sessions: DataFrame, media_files: DataFrame,
                         countries: DataFrame, out: str, checkpoint: str, week: int = 1,
                         name_glob: str | None = None, files_per_batch: int | None = None,
                         available_now: bool = True, k: int = 10):
    """Keep the weekly per-country top ``k`` current as playback rows arrive.

    The stream keeps (country, film) play counts in its state (complete
    mode: at most countries x films rows); every micro-batch ranks them and
    writes the current chart.
    """
    ss = sessions.where(in_week("session_start", week)).distinct().select(*SESSION_KEY, "lon", "lat")
    files = media_files.select("file_id", "film_id")
    arrivals = read_arrivals(spark, folder, "playbacks", name_glob, files_per_batch)
    plays = distinct_arrivals(arrivals.where(in_week("session_start", week)))
    located = locate_points(
        plays.join(ss, list(SESSION_KEY), "inner").join(files, "file_id"),
        countries,
    )
    counts = located.groupBy("country_code", "film_id").agg(F.count(F.lit(1)).alias("plays"))

    def rank(batch: DataFrame) -> DataFrame:
        ranked = top_k(batch, ["country_code"], [F.desc("plays"), F.asc("film_id")], k)
        return ranked.select("country_code", "film_id", F.col("position").cast("int"), "plays")

    builder = counts.writeStream.outputMode("complete").foreachBatch(_batch_writer(out, rank))
    return _run(builder, checkpoint, available_now)


def latest_batch(spark: SparkSession, out: str) -> DataFrame:
    """Rows of the newest batch folder written by a complete-mode stream."""
    rows = spark.read.parquet(out)
    newest = rows.agg(F.max("batch").alias("_b"))
    return rows.join(F.broadcast(newest), F.col("batch") == F.col("_b")).drop("batch", "_b")
