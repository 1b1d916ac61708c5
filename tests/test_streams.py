"""Streaming jobs: arriving files, a stop and a restart from the checkpoint give the batch result."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelflow import queries
from reelflow.operators import charts, facts
from reelflow.oracle import reference_sql
from reelflow.sources.schemas import SCHEMAS
from reelflow.sources.tables import Tables, table_path
from reelflow.streaming import jobs, peaks

from .conftest import assert_same_rows, data_dir, duck_views


def split_into(folder_in: str, table: str, parts: int, order_by: str | None = None) -> list[str]:
    """Cut a table into ``parts`` Parquet files under a new folder; return the file paths.

    Rows keep file order, or are sorted by ``order_by`` first.
    """
    rows = pq.read_table(table_path(folder_in, table))
    if order_by:
        rows = rows.sort_by(order_by)
    out = tempfile.mkdtemp(prefix=f"run-arrivals-{table}-")
    step = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = rows.slice(i * step, step)
        # repeat the first rows of the table in a later file, as a late duplicate delivery
        if i == parts - 1:
            chunk = pa.concat_tables([chunk, rows.slice(0, 25)])
        path = f"{out}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def arrive(paths: list[str], upto: int) -> str:
    """A landing folder holding the first ``upto`` files."""
    landing = tempfile.mkdtemp(prefix="run-landing-")
    for p in paths[:upto]:
        shutil.copy(p, landing)
    return landing


def add_files(landing: str, paths: list[str]) -> None:
    for p in paths:
        shutil.copy(p, landing)


def test_bandwidth_stream_restart_equals_batch(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    paths = split_into(folder, "playbacks", 4)
    landing = arrive(paths, 2)
    run = tempfile.mkdtemp(prefix="run-bw-")
    jobs.bandwidth_stream(spark, landing, t.media_files, t.cdn_servers, f"{run}/out", f"{run}/ck", files_per_batch=1)
    first = {r.server_id: r.started for r in jobs.bandwidth_totals(spark, f"{run}/out", t.cdn_servers).collect()}
    add_files(landing, paths[2:])
    jobs.bandwidth_stream(spark, landing, t.media_files, t.cdn_servers, f"{run}/out", f"{run}/ck", files_per_batch=1)
    got = jobs.bandwidth_totals(spark, f"{run}/out", t.cdn_servers)
    assert sum(first.values()) < sum(r.started for r in got.collect())
    want = duck_views(folder).sql(reference_sql()["bandwidth_stream"]).fetchall()
    assert_same_rows(got.collect(), want, got.columns, "bandwidth_stream after restart")


def test_playback_ingest_restart_keeps_each_row_once(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    paths = split_into(folder, "playbacks", 3)
    landing = arrive(paths, 1)
    run = tempfile.mkdtemp(prefix="run-ingest-")
    args = (t.sessions, t.media_files, f"{run}/table", f"{run}/quarantine", f"{run}/ck")
    jobs.playback_log_ingest(spark, landing, *args)
    add_files(landing, paths[1:])
    jobs.playback_log_ingest(spark, landing, *args)
    # a third start with nothing new adds nothing
    jobs.playback_log_ingest(spark, landing, *args)
    got = spark.read.parquet(f"{run}/table").drop("batch")
    assert got.count() == got.distinct().count()
    want = duck_views(folder).sql(reference_sql()["playback_log_ingest"]).fetchall()
    assert_same_rows(got.collect(), want, got.columns, "playback_log_ingest")
    quarantined = spark.read.parquet(f"{run}/quarantine")
    assert quarantined.count() > 0
    assert quarantined.where("size(failed_rules) = 0").count() == 0


def test_stream_country_chart_equals_batch_chart(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    paths = split_into(folder, "playbacks", 3)
    landing = arrive(paths, 3)
    run = tempfile.mkdtemp(prefix="run-chart-")
    jobs.stream_country_chart(spark, landing, t.sessions, t.media_files, t.countries, f"{run}/out", f"{run}/ck",
                              files_per_batch=1)
    got = jobs.latest_batch(spark, f"{run}/out")
    want = charts.chart_country(facts.playback_facts(t.playbacks, t.sessions, t.media_files), t.countries)
    assert_same_rows(got.collect(), want.collect(), got.columns, "stream_country_chart")


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_bandwidth_stream_equals_batch_for_every_arrival_order(spark, order):
    """Rows cut by arrival time into three files, which the stream takes in the order of their file times."""
    folder = data_dir("odd")
    t = Tables(spark, folder)
    landing = arrive(split_into(folder, "playbacks", 3, order_by="logged_at"), 3)
    for age, i in enumerate(order):
        path = sorted(glob.glob(f"{landing}/*.parquet"))[i]
        os.utime(path, (1_700_000_000 + 60 * age,) * 2)
    run = tempfile.mkdtemp(prefix="run-bw-order-")
    jobs.bandwidth_stream(spark, landing, t.media_files, t.cdn_servers, f"{run}/out", f"{run}/ck", files_per_batch=1)
    got = jobs.bandwidth_totals(spark, f"{run}/out", t.cdn_servers)
    want = duck_views(folder).sql(reference_sql()["bandwidth_stream"]).fetchall()
    assert_same_rows(got.collect(), want, got.columns, f"bandwidth_stream in order {order}")


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 2, 0)])
def test_daily_peaks_are_corrected_by_late_rows_after_a_restart(spark, order):
    """The last two files arrive after the stream has stopped; in the second order they hold the earliest playbacks."""
    folder = data_dir("odd")
    t = Tables(spark, folder)
    paths = split_into(folder, "playbacks", 4, order_by="play_start")
    paths = [paths[i] for i in order]
    landing = arrive(paths, 2)
    run = tempfile.mkdtemp(prefix="run-peaks-")
    args = (t.media_files, t.cdn_servers, f"{run}/out", f"{run}/ck")
    peaks.server_daily_peak(spark, landing, *args, files_per_batch=1)
    early = peaks.daily_peaks(spark, f"{run}/out", t.cdn_servers).collect()
    add_files(landing, paths[2:])
    peaks.server_daily_peak(spark, landing, *args, files_per_batch=1)
    got = peaks.daily_peaks(spark, f"{run}/out", t.cdn_servers)
    want = duck_views(folder).sql(reference_sql()["server_daily_peak"]).fetchall()
    assert_same_rows(got.collect(), want, got.columns, f"server_daily_peak in order {order}")
    assert len(early) > 0 and set(early) != set(got.collect())


def test_daily_peak_of_hand_made_playbacks(spark):
    """Made-up rows: one playback over midnight, one that hands over to the next in the same instant, one that never lasted."""
    at = lambda day, hour, minute=0: dt.datetime(2025, 3, day, hour, minute)
    folder = tempfile.mkdtemp(prefix="run-peak-case-")
    rows = [
        (at(1, 23), at(2, 1), 1, "s1"), (at(2, 1), at(2, 2), 2, "s1"), (at(2, 5), at(2, 5), 2, "s1"), (at(4, 9), None, 1, "s1"),
        (at(2, 3), at(2, 4), 9, "s1"), (at(2, 3), at(2, 4), 1, "gone"), (at(2, 3), at(2, 4), 1, None),
    ]
    schema = SCHEMAS["playbacks"]
    full = [(start, start, 1, end, file_id, server, dt.datetime(2025, 3, 5)) for start, end, file_id, server in rows]
    spark.createDataFrame([*full, full[0]], schema).coalesce(1).write.parquet(f"{folder}/in")
    files = spark.createDataFrame([(1, "720p"), (2, "1080P ")], "file_id long, resolution string")
    servers = spark.createDataFrame([("s1",), ("idle",)], "server_id string")
    peaks.server_daily_peak(spark, f"{folder}/in", files, servers, f"{folder}/out", f"{folder}/ck")
    got = {(r.server_id, r.day.day): (r.peak_reserved, r.peak_at) for r in peaks.daily_peaks(spark, f"{folder}/out", servers).collect()}
    assert got == {
        ("s1", 1): (3, at(1, 23)), ("s1", 2): (5, at(2, 1)), ("s1", 3): (0, at(3, 0)), ("s1", 4): (3, at(4, 9)),
        **{("idle", d): (0, at(d, 0)) for d in (1, 2, 3, 4)},
    }


@pytest.mark.parametrize("name", ["bandwidth_stream", "server_daily_peak", "playback_log_ingest", "session_log_ingest", "stream_country_chart"])
def test_streams_read_tables_stored_as_folders(spark, name):
    """A table may be one file or a folder of part files; both give the same rows."""
    plain, folder = data_dir("odd"), tempfile.mkdtemp(prefix="run-folders-")
    for table in SCHEMAS:
        if table in ("playbacks", "sessions"):
            shutil.copytree(os.path.dirname(split_into(plain, table, 3)[0]), table_path(folder, table))
        else:
            os.symlink(table_path(plain, table), table_path(folder, table))
    query = getattr(queries, name)
    want, got = query(spark, plain), query(spark, folder)
    assert want.count() > 0
    assert_same_rows(got.collect(), want.collect(), want.columns, name)
