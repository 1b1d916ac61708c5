"""Jobs keep little on disk while they run.  All tables are made up for these tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from reelflow.operators.facts import film_views, playback_facts
from reelflow.plans import batches, daily
from reelflow.session import SHUFFLE_CLEANUP_CONF
from reelflow.sources.schemas import SCHEMAS
from reelflow.sources.snapshots import Warehouse
from reelflow.sources.tables import Tables

START = dt.datetime(2025, 3, 1, 20)


def at(minute: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def rows_of(spark, name: str, rows: list[dict]):
    """Rows of a table; columns that are not given are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])


def service_tables(spark, folder: str = "/none") -> Tables:
    """Six viewers, twelve films and a server that caches all of them."""
    place = {"lon": 12.5, "lat": 41.9}
    tables = {
        "countries": [{"country_code": "IT", "name": "Italy", "primary_language": "it", "banned_containers": [], **place}],
        "plans": [{"plan_name": "basic", "price": Decimal("5.00"), "resolution": "720p"}],
        "cdn_servers": [{"server_id": "s1", "max_capacity": 9, "total_bandwidth": 9000, "free_bandwidth": 8000, "country_code": "IT"}],
        "films": [{"film_id": f, "rating": f / 2, "genres": ["drama", "noir"][: 1 + f % 2], "director_id": f % 3, "cast_ids": [f % 4], "awards": []} for f in range(12)],
        "media_files": [{"file_id": f, "film_id": f, "container_id": "mp4", "resolution": "720p", "audio_languages": ["it"], "cached_on": ["s1"]} for f in range(12)],
        "accounts": [{"user_id": u} for u in range(6)],
        "payments": [{"user_id": u, "paid_on": dt.date(2025, 2, 1), "amount": Decimal("5.00"), "card_no": u, "plan_name": "basic"} for u in range(6)],
        "sessions": [{"session_start": START, "device_id": u, "user_id": u, **place} for u in range(6)],
        "playbacks": [{"play_start": at(i), "session_start": START, "device_id": u, "file_id": (u + i) % 12, "logged_at": at(i)} for u in range(6) for i in range(3)],
        "reviews": [{"film_id": f, "user_id": 1, "score": 7.0, "body": "good", "upvotes": 2, "downvotes": 0, "posted_at": START} for f in range(12)],
        "play_requests": [{"request_id": u, "user_id": u, "session_start": START, "device_id": u, "film_id": 9, "play_start": at(60), **place} for u in range(6)],
    }
    return Tables(spark, folder).replace(**{name: rows_of(spark, name, rows) for name, rows in tables.items()})


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-disk-"))


def shuffle_files(spark) -> set[str]:
    """Names of the shuffle files that Spark holds."""
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_daily_refresh_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP_CONF)
    recommended = daily.daily_refresh(service_tables(spark), fresh_warehouse(spark))
    assert not shuffle_files(spark) - before
    assert recommended.count() == 6 * 5
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting


def test_film_views_are_those_of_the_playback_facts(spark):
    """Repeated rows count once, rows that differ in any column count each, nulls included."""
    play = {"play_start": at(1), "session_start": START, "device_id": 1, "file_id": 3, "play_end": at(9), "server_id": "s1", "logged_at": at(9)}
    playbacks = rows_of(spark, "playbacks", [
        play, play, play | {"play_end": None}, play | {"logged_at": None}, play | {"server_id": None}, play | {"play_start": at(2)},
        play | {"file_id": None}, play | {"device_id": 2}, play | {"device_id": None}, play | {"file_id": 99},
    ])
    session = {"session_start": START, "device_id": 1, "user_id": 5, "ip": "::1", "lon": 1.0, "lat": None}
    sessions = rows_of(spark, "sessions", [
        session, session, session | {"lon": None, "lat": 1.0}, session | {"user_id": 6}, session | {"device_id": 2, "user_id": None},
    ])
    files = service_tables(spark).media_files
    views = film_views(playbacks, sessions, files).collect()
    facts = playback_facts(playbacks, sessions, files).select("user_id", "film_id").collect()
    assert sorted(map(repr, views)) == sorted(map(repr, facts)) and len(views) == 5 * 3 + 1


def test_routing_reads_the_stored_playbacks_once(spark):
    t, read = service_tables(spark), spark.sparkContext.accumulator(0)
    rows = t.playbacks.collect()
    counted = spark.sparkContext.parallelize(rows, 2).map(lambda row: (read.add(1), row)[1])
    t = t.replace(playbacks=spark.createDataFrame(counted, SCHEMAS["playbacks"]))
    routes = batches.route_playback_requests(t, fresh_warehouse(spark))
    assert routes.where("status = 'routed'").count() == 6
    assert read.value == len(rows)
