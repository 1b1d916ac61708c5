"""Jobs write new snapshots, publish them together, and re-running on their own output adds nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelflow.operators import ratings
from reelflow.plans import audit, batches, chart_updates, daily, weekly
from reelflow.sources.schemas import SCHEMAS
from reelflow.sources.snapshots import Warehouse
from reelflow.sources.tables import SchemaMismatch, Tables, table_path

from .conftest import data_dir


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-"))


def test_rating_refresh_publishes_a_new_catalog(spark):
    t = Tables(spark, data_dir("odd"))
    wh = fresh_warehouse(spark)
    out = daily.rating_refresh(t, wh)
    new = wh.current("films")
    assert new.count() == t.films.count()
    expected = ratings.title_rating(t.films, t.reviews).select("film_id", "rating")
    assert out.exceptAll(expected).count() == 0
    # every column but the rating is unchanged
    cols = [c for c in t.films.columns if c != "rating"]
    assert new.select(*cols).exceptAll(t.films.select(*cols)).count() == 0


def test_purchase_intake_twice_accepts_nothing_new(spark):
    t = Tables(spark, data_dir("odd"))
    wh = fresh_warehouse(spark)
    first = batches.purchase_intake(t, wh)
    accepted = first.where("status = 'accepted'").count()
    assert accepted > 0
    assert wh.current("payment_due").count() == accepted
    t2 = t.replace(accounts=wh.current("accounts", SCHEMAS["accounts"]),
                   payments=wh.current("payments", SCHEMAS["payments"]))
    second = batches.purchase_intake(t2, wh)
    assert second.where("status = 'accepted'").count() == 0
    # due rows are replaced per user, not added again
    assert wh.current("payment_due").count() == accepted


def test_route_playback_requests_rerun_adds_nothing(spark):
    t = Tables(spark, data_dir("odd"))
    wh = fresh_warehouse(spark)
    first = batches.route_playback_requests(t, wh)
    routed = first.where("status = 'routed'").count()
    stored = wh.current("playbacks", SCHEMAS["playbacks"])
    # The stored table holds the earlier rows and those of the batch.
    assert t.playbacks.exceptAll(stored).isEmpty()
    added = stored.exceptAll(t.playbacks)
    assert added.count() == routed > 0
    servers = wh.current("cdn_servers")
    debit = t.cdn_servers.agg(F.sum("free_bandwidth")).first()[0] - servers.agg(F.sum("free_bandwidth")).first()[0]
    assert debit > 0
    t2 = t.replace(
        sessions=wh.current("sessions", SCHEMAS["sessions"]),
        playbacks=wh.current("playbacks", SCHEMAS["playbacks"]),
        cdn_servers=wh.current("cdn_servers", SCHEMAS["cdn_servers"]),
    )
    batches.route_playback_requests(t2, wh)
    assert wh.current("playbacks").count() == stored.count()
    assert wh.current("cdn_servers").agg(F.sum("free_bandwidth")).first()[0] == servers.agg(
        F.sum("free_bandwidth")).first()[0]


def test_load_refuses_a_missing_column_and_publishes_nothing(spark):
    broken = tempfile.mkdtemp(prefix="run-broken-")
    source = data_dir("sf0.001")
    for name in SCHEMAS:
        table = pq.read_table(table_path(source, name))
        if name == "plans":
            table = table.drop(["resolution"])
        pq.write_table(table, table_path(broken, name))
    wh = fresh_warehouse(spark)
    with pytest.raises(SchemaMismatch):
        audit.load_tables(spark, broken, wh)
    assert not os.path.exists(os.path.join(wh.root, "_manifests"))


@pytest.mark.parametrize("lacking", ["part-0.parquet", "part-1.parquet"])
def test_load_refuses_a_part_file_that_lacks_a_column(spark, lacking):
    broken = tempfile.mkdtemp(prefix="run broken part-")
    source = data_dir("sf0.001")
    for name in SCHEMAS:
        table = pq.read_table(table_path(source, name))
        if name != "plans":
            pq.write_table(table, table_path(broken, name))
            continue
        os.mkdir(table_path(broken, name))
        for part in ("part-0.parquet", "part-1.parquet"):
            pq.write_table(table.drop(["resolution"]) if part == lacking else table, os.path.join(table_path(broken, name), part))
    wh = fresh_warehouse(spark)
    with pytest.raises(SchemaMismatch, match="resolution"):
        audit.load_tables(spark, broken, wh)
    assert not os.path.exists(os.path.join(wh.root, "_manifests"))


def test_title_ingestion_writes_accepted_films_and_rotates_previews(spark):
    t = Tables(spark, data_dir("odd"))
    wh = fresh_warehouse(spark)
    statuses = batches.title_ingestion(t, wh)
    films = wh.current("films")
    accepted = {r.film_id for r in statuses.where("status = 'accepted'").collect()}
    rejected = {r.film_id for r in statuses.where("status <> 'accepted'").collect()}
    ids = {r.film_id for r in films.select("film_id").collect()}
    assert accepted <= ids and not (rejected & ids)
    if accepted:
        assert films.where(~F.col("film_id").isin(list(accepted)) & F.col("is_preview")).count() == 0


def test_quality_audit_quarantines_failing_rows(spark):
    t = Tables(spark, data_dir("odd"))
    wh = fresh_warehouse(spark)
    counts = audit.quality_audit(t, wh)
    quarantine = wh.current("quarantine")
    values = {(r.table, r.rule): r.violations for r in counts.where("check = 'check_values'").collect()}
    q = {(r.table, r.rule): r.n for r in quarantine.groupBy("table", "rule").agg(F.count("*").alias("n")).collect()}
    for key, n in values.items():
        assert q.get(key, 0) == n


def test_keyed_refresh_replaces_only_given_keys(spark):
    wh = fresh_warehouse(spark)
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    audit.refresh_table(wh, "t", old)
    new = spark.createDataFrame([(2, "B"), (3, "C"), (4, "D")], "k bigint, v string")
    keys = spark.createDataFrame([(2,), (4,)], "k bigint")
    out = audit.refresh_table(wh, "t", new, keys=keys, key_columns=("k",))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "B"), (3, "c"), (4, "D")]


def test_reserving_then_releasing_restores_bandwidth(spark):
    from reelflow.operators import delivery

    t = Tables(spark, data_dir("odd"))
    wh = fresh_warehouse(spark)
    batches.route_playback_requests(t, wh)
    debited = wh.current("cdn_servers", SCHEMAS["cdn_servers"])
    # the batch's playbacks end ten minutes after they start
    ended = wh.current("playbacks", SCHEMAS["playbacks"]).exceptAll(t.playbacks).withColumn(
        "play_end", F.col("play_start") + F.expr("INTERVAL 10 MINUTES")
    )
    released = delivery.release_bandwidth(ended, t.media_files, debited)
    restored = {r.server_id: r.free_bandwidth for r in released.collect()}
    original = {r.server_id: r.free_bandwidth for r in t.cdn_servers.collect()}
    assert restored == original


def test_reader_refuses_a_changed_type(spark):
    import pyarrow as pa

    from reelflow.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="run-typed-")
    plans = pq.read_table(table_path(data_dir("sf0.001"), "plans"))
    # price stored as a double instead of decimal(7,2)
    plans = plans.set_column(plans.schema.get_field_index("price"), "price", plans.column("price").cast(pa.float64()))
    pq.write_table(plans, table_path(folder, "plans"))
    with pytest.raises(SchemaMismatch, match="price"):
        read_table(spark, folder, "plans")


def test_chart_updates_count_only_new_playbacks(spark):
    t, wh = Tables(spark, data_dir("odd")), fresh_warehouse(spark)
    cut = dt.datetime(2025, 1, 8, tzinfo=dt.timezone.utc)
    chart_updates.update_charts(t, wh, before=cut)
    old = wh.current("charts").collect()
    # The second run gets the new playbacks only: what is stored stands for the others.
    later = t.replace(playbacks=t.playbacks.where(F.col("logged_at") >= F.lit(cut)))
    changes = chart_updates.update_charts(later, wh).collect()
    assert changes
    want = weekly.weekly_charts(t, fresh_warehouse(spark)).where("chart <> 'rating'")
    got = wh.current("charts").select("chart", "group_key", "item", "position", F.col("plays").cast("double").alias("value"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    entered = {(r.chart, r.group_key, r.item) for r in changes if r.old_position is None}
    assert entered.isdisjoint({(r.chart, r.group_key, r.item) for r in old})
    # Nothing was logged since.
    assert chart_updates.update_charts(t, wh).isEmpty()
