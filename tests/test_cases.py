"""Hand-computed cases on small tables built here (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelflow.functions.columns import haversine_km, rating_points, sunday_week
from reelflow.operators import billing, delivery, rating_history, ratings, recommend, viewing
from reelflow.operators.facts import current_plan
from reelflow.sources.schemas import SCHEMAS
from reelflow.sources.tables import Tables

from .conftest import data_dir

TS = dt.datetime


def frame(spark, table, rows):
    """A DataFrame of ``table``'s declared schema from partial rows (missing columns are null)."""
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def film(film_id, **kw):
    base = dict(film_id=film_id, film_code=f"F{film_id}", title=f"T{film_id}", release_year=2020,
                production_country="IT", description="", duration_min=120, is_exclusive=False,
                is_preview=False, rating=5.0, director_id=1, genres=["drama"], cast_ids=[], awards=[],
                added_on=dt.date(2025, 1, 1))
    base.update(kw)
    return base


def award(name, win_id=1):
    return (win_id, dt.date(2020, 1, 1), name, "best", None)


def test_rating_one_review_and_an_oscar(spark):
    films = frame(spark, "films", [film(1, awards=[award("Oscar")]), film(2, rating=3.0)])
    reviews = frame(spark, "reviews", [
        dict(film_id=1, user_id=10, score=8.7, body="", upvotes=25, downvotes=3, posted_at=TS(2025, 1, 1)),
    ])
    out = {r.film_id: r for r in ratings.title_rating(films, reviews).collect()}
    assert out[1].rating == pytest.approx(8.03)
    assert out[1].updated
    assert out[2].rating == 3.0 and not out[2].updated


def test_rating_weights(spark):
    films = frame(spark, "films", [film(1), film(2)])
    reviews = frame(spark, "reviews", [
        dict(film_id=1, user_id=10, score=5.5, body="", upvotes=8, downvotes=11, posted_at=TS(2025, 1, 1)),
        dict(film_id=2, user_id=10, score=8.0, body="", upvotes=5, downvotes=2, posted_at=TS(2025, 1, 1)),
        dict(film_id=2, user_id=11, score=2.0, body="", upvotes=1, downvotes=3, posted_at=TS(2025, 1, 1)),
        dict(film_id=2, user_id=12, score=10.0, body="", upvotes=4, downvotes=4, posted_at=TS(2025, 1, 1)),
        # an exact repeat counts once
        dict(film_id=2, user_id=12, score=10.0, body="", upvotes=4, downvotes=4, posted_at=TS(2025, 1, 1)),
    ])
    out = {r.film_id: r for r in ratings.title_rating(films, reviews).collect()}
    assert out[1].rating == pytest.approx(4.95)
    assert out[2].rating == pytest.approx(0.9 * 25 / 3.5)
    scores = {r.film_id: r for r in ratings.review_score(reviews).collect()}
    assert scores[2].reviews == 3


def test_zero_weights_keep_the_old_rating(spark):
    films = frame(spark, "films", [film(1, rating=6.5, awards=[award("Oscar")])])
    reviews = frame(spark, "reviews", [
        dict(film_id=1, user_id=10, score=9.0, body="", upvotes=2, downvotes=2, posted_at=TS(2025, 1, 1)),
    ])
    row = ratings.title_rating(films, reviews).collect()[0]
    assert row.rating == 6.5 and not row.updated


def test_award_bonus_sums_then_caps(spark):
    films = frame(spark, "films", [
        film(1, awards=[award("Oscar", 1), award("bafta  ", 2)]),
        film(2, awards=[award("OSCAR", i) for i in range(6)]),
        film(3, awards=[award("Unknown Prize")]),
        film(4, awards=[]),
    ])
    out = {r.film_id: r for r in ratings.award_bonus(films).collect()}
    assert out[1].bonus == pytest.approx(0.36)
    assert out[2].raw_bonus == pytest.approx(1.2) and out[2].bonus == 1.0
    assert out[3].bonus == 0.0 and out[4].awards == 0


def test_recommendation_score_adds_all_parts(spark):
    row = spark.createDataFrame(
        [(["a", "b", "c"], {"a": 100, "b": 85, "c": 70}, 7, [7, 8], [3, 4, 9], [3, 4], 375)],
        "f_genres array<string>, genre_points map<string,int>, director_id bigint, fav_directors array<bigint>, "
        "f_cast array<bigint>, fav_actors array<bigint>, rp bigint",
    )
    # the film has the first and third genres ("a", "c") - drop "b" from its genres
    row = row.withColumn("f_genres", F.array(F.lit("a"), F.lit("c")))
    assert row.select(recommend.score_column()).first()[0] == 100 + 70 + 35 + 50 + 375


def test_rating_points_round_half_up_on_the_decimal_value(spark):
    df = spark.createDataFrame([(7.31,), (7.5,), (0.01,)], "rating double")
    assert [r[0] for r in df.select(rating_points("rating")).collect()] == [366, 375, 1]


def test_haversine(spark):
    df = spark.createDataFrame([(12.5674, 41.8719, 10.4515, 51.1657)], "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert km == pytest.approx(1045.906, abs=0.01)


def test_sunday_weeks(spark):
    df = spark.createDataFrame(
        [(TS(2023, 1, 1, 10),), (TS(2025, 1, 1),), (TS(2025, 1, 4, 23),), (TS(2025, 1, 5),), (TS(2025, 1, 12),)],
        "t timestamp_ntz",
    )
    assert [r[0] for r in df.select(sunday_week("t")).collect()] == [1, 0, 0, 1, 2]


def test_busier_server_wins_at_equal_distance(spark):
    countries = spark.createDataFrame(
        [("AA", "A", 0.0, 0.0, "en", []), ("BB", "B", 0.0, 0.8993, "en", [])], SCHEMAS["countries"]
    )
    servers = spark.createDataFrame(
        [("S1", 10, 10000, 5000, "BB"), ("S2", 10, 10000, 8000, "BB")], SCHEMAS["cdn_servers"]
    )
    eligible = spark.createDataFrame(
        [(1, 100, "AA", ["S1", "S2"], 15)], "request_id bigint, file_id bigint, country_code string, "
        "cached_on array<string>, bitrate bigint",
    )
    rows = {r.server_id: r for r in delivery.server_candidates(eligible, countries, servers).collect()}
    assert rows["S1"].km == 100 and rows["S2"].km == 100
    assert rows["S1"]["index"] == pytest.approx(-1e-4)
    assert rows["S2"]["index"] == pytest.approx(-2.5e-5)


def test_retention_and_month_window(spark):
    films = frame(spark, "films", [film(1, duration_min=120), film(2, duration_min=0)])
    files = frame(spark, "media_files", [
        dict(file_id=11, film_id=1, size_mb=1, container_id="c", video_codec="v", audio_codec="a",
             resolution="4k", audio_languages=[], subtitle_languages=[], cached_on=[]),
        dict(file_id=21, film_id=2, size_mb=1, container_id="c", video_codec="v", audio_codec="a",
             resolution="4k", audio_languages=[], subtitle_languages=[], cached_on=[]),
    ])
    start = TS(2025, 4, 2, 10)
    plays = frame(spark, "playbacks", [
        dict(play_start=start, session_start=start, device_id=1, play_end=start + dt.timedelta(minutes=180, seconds=59),
             file_id=11, server_id="S", logged_at=start),
        dict(play_start=start, session_start=start, device_id=2, play_end=start + dt.timedelta(minutes=60),
             file_id=11, server_id="S", logged_at=start),
        dict(play_start=start, session_start=start, device_id=3, play_end=start + dt.timedelta(minutes=60),
             file_id=11, server_id="S", logged_at=start),
        dict(play_start=start, session_start=start, device_id=4, play_end=None, file_id=11, server_id="S",
             logged_at=start),
        dict(play_start=TS(2024, 12, 5), session_start=TS(2024, 12, 5), device_id=5, play_end=TS(2024, 12, 6),
             file_id=21, server_id="S", logged_at=start),
    ])
    ret = {r.film_id: r for r in viewing.top_retention(plays, files, films).collect()}
    assert ret[1].mean_retention == pytest.approx(79.1667, abs=1e-4)
    assert ret[2].mean_retention is None
    assert viewing.bottom_retention(plays, files, films).first().film_id == 2
    # as_of in January: months 1-4 of any year count, December does not
    month = viewing.busiest_month(plays, "2025-01-15").first()
    assert (month.month, month.plays) == (4, 4)


def test_purchase_screening_dates(spark):
    payments = frame(spark, "payments", [
        dict(user_id=1, paid_on=dt.date(2023, 1, 10), amount=None, card_no=5, plan_name="Plus"),
    ])
    plans = spark.createDataFrame([("Plus", 12.5, "1080p", True, False)],
                                  "plan_name string, price double, resolution string, has_previews boolean, "
                                  "has_exclusives boolean").withColumn("price", F.col("price").cast("decimal(7,2)"))
    req = frame(spark, "purchase_requests", [
        dict(request_id=1, user_id=1, first_name="A", last_name="B", email="a@example.invalid", default_card=5,
             card=(5, 2024, 11, "credit", "visa"), plan_name="plus "),
    ])
    status = {d: billing.screen_purchases(req, payments, plans, d).first() for d in
              ("2023-02-08", "2023-02-09", "2024-12-01")}
    assert status["2023-02-08"].status == "active_subscription"
    assert status["2023-02-09"].status == "accepted"
    assert status["2023-02-09"].amount == pytest.approx(12.5)
    assert status["2024-12-01"].status == "card_expired"
    accepted = billing.accepted_requests(req, billing.screen_purchases(req, payments, plans, "2023-02-09"))
    due = billing.post_payments(accepted, "2023-02-09").where("kind = 'due'").first()
    assert due.on_date == dt.date(2023, 3, 11)


def test_batch_accepts_one_purchase_per_user(spark):
    plans = spark.createDataFrame([("Plus", "1080p")], "plan_name string, resolution string").withColumn(
        "price", F.lit(10).cast("decimal(7,2)"))
    payments = frame(spark, "payments", [])
    card = (5, 2030, 1, "credit", "visa")
    expired = (6, 2020, 1, "credit", "visa")
    req = frame(spark, "purchase_requests", [
        dict(request_id=1, user_id=1, first_name="A", last_name="B", email="e", default_card=5, card=expired,
             plan_name="Plus"),
        dict(request_id=2, user_id=1, first_name="A", last_name="B", email="e", default_card=5, card=card,
             plan_name="Plus"),
        dict(request_id=3, user_id=1, first_name="A", last_name="B", email="e", default_card=5, card=expired,
             plan_name="Plus"),
        dict(request_id=4, user_id=2, first_name="C", last_name="D", email="e", default_card=5, card=card,
             plan_name="Legacy"),
        # a past year expires the card even without a month
        dict(request_id=5, user_id=3, first_name="C", last_name="D", email="e", default_card=5,
             card=(7, 2020, None, "credit", "visa"), plan_name="Plus"),
        # this year without a month, or no year at all: never expired
        dict(request_id=6, user_id=4, first_name="C", last_name="D", email="e", default_card=5,
             card=(8, 2025, None, "credit", "visa"), plan_name="Plus"),
        dict(request_id=7, user_id=5, first_name="C", last_name="D", email="e", default_card=5,
             card=(9, None, 1, "credit", "visa"), plan_name="Plus"),
    ])
    out = {r.request_id: r.status for r in billing.screen_purchases(req, payments, plans).collect()}
    assert out == {1: "card_expired", 2: "accepted", 3: "active_subscription", 4: "unknown_plan", 5: "card_expired",
                   6: "accepted", 7: "accepted"}


def test_session_conflicts_and_ownership(spark):
    t0 = TS(2025, 12, 28, 10)
    sessions = frame(spark, "sessions", [
        dict(session_start=t0, device_id=1, user_id=100, ip="x", session_end=None, lon=0.0, lat=0.0),
    ])
    requests = frame(spark, "play_requests", [
        # key on record for user 100: another user conflicts, the owner does not
        dict(request_id=1, user_id=200, session_start=t0, device_id=1, ip="x", lon=0.0, lat=0.0, film_id=1,
             play_start=t0),
        dict(request_id=2, user_id=100, session_start=t0, device_id=1, ip="x", lon=0.0, lat=0.0, film_id=1,
             play_start=t0),
        # new key: request 3 is not routable, request 4 owns the key, request 5 of another user conflicts
        dict(request_id=3, user_id=300, session_start=t0, device_id=2, ip="x", lon=0.0, lat=0.0, film_id=1,
             play_start=t0),
        dict(request_id=4, user_id=400, session_start=t0, device_id=2, ip="x", lon=0.0, lat=0.0, film_id=1,
             play_start=t0),
        dict(request_id=5, user_id=300, session_start=t0, device_id=2, ip="x", lon=0.0, lat=0.0, film_id=1,
             play_start=t0),
    ])
    routable = spark.createDataFrame([(2,), (4,), (5,)], "request_id bigint")
    out = {r.request_id: (r.conflict, r.new_session) for r in
           delivery.session_decisions(requests, sessions, routable).collect()}
    assert out == {1: (True, False), 2: (False, False), 3: (False, False), 4: (False, True), 5: (True, False)}


def test_current_plan_takes_latest_on_or_before(spark):
    plans = spark.createDataFrame([("Plus", "1080p"), ("Standard", "720p")], "plan_name string, resolution string")
    payments = frame(spark, "payments", [
        dict(user_id=1, paid_on=dt.date(2025, 11, 1), card_no=2, plan_name="Standard"),
        dict(user_id=1, paid_on=dt.date(2025, 11, 1), card_no=1, plan_name="Plus"),
        dict(user_id=1, paid_on=dt.date(2026, 1, 5), card_no=1, plan_name="Standard"),
        dict(user_id=2, paid_on=dt.date(2026, 2, 1), card_no=1, plan_name="Plus"),
        dict(user_id=3, paid_on=dt.date(2024, 1, 1), card_no=1, plan_name="Legacy"),
    ])
    out = {r.user_id: r for r in current_plan(payments, plans).collect()}
    assert set(out) == {1, 3}
    assert (out[1].plan_name, out[1].resolution) == ("Plus", "1080p")
    assert out[3].resolution is None


def test_rating_history_repeats_until_something_changes(spark):
    won = lambda day, name: (1, day, name, "best", None)
    films = frame(spark, "films", [
        film(1, rating=4.0, added_on=dt.date(2025, 1, 3), awards=[won(dt.date(2025, 1, 5), "Oscar"), won(None, "BAFTA")]),
        film(2, rating=6.0, added_on=dt.date(2024, 1, 1)),
        film(3, added_on=dt.date(2025, 1, 9)),
    ])
    review = lambda film_id, day, score, up: dict(film_id=film_id, user_id=1, score=score, body="", upvotes=up, downvotes=0, posted_at=TS(*day, 23, 59))
    reviews = frame(spark, "reviews", [
        review(1, (2025, 1, 1), 5.0, 1), review(1, (2025, 1, 6), 8.0, 2), review(1, (2025, 1, 6), 8.0, 2),
        review(2, (2023, 1, 1), 7.0, 0), review(2, (2025, 1, 8), 9.0, 3),
    ])
    rows = rating_history.title_rating_history(films, reviews, "2025-01-01", "2025-01-07").orderBy("film_id", "snapshot_on").collect()
    assert [(r.film_id, r.snapshot_on.day) for r in rows] == [*((1, d) for d in range(3, 8)), *((2, d) for d in range(1, 8))]
    assert [r.rating for r in rows] == pytest.approx([0.9 * 5 + 0.16] * 2 + [0.9 * 5 + 0.36] + [0.9 * 7 + 0.36] * 2 + [6.0] * 7)
    assert all(r.weighted_score is None for r in rows if r.film_id == 2)


def test_unserved_demand_counts_every_unavailable_request(spark):
    t = Tables(spark, data_dir("odd"))
    args = (t.play_requests, t.sessions, t.media_files, t.countries, t.cdn_servers, t.payments, t.plans)
    demand = delivery.unserved_demand(*args)
    missed = delivery.route_requests(*args).where("status = 'unavailable'").count()
    assert demand.agg(F.sum("requests")).first()[0] == missed > 0
    assert demand.groupBy("film_id", "country_code", "resolution").count().where("count > 1").isEmpty()
