"""Shared accounts and subscription spells on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from reelflow.operators import billing, sharing

from .test_cases import frame

T0 = dt.datetime(2025, 1, 1)
POINTS = {"IT": (12.0, 42.0), "DE": (10.0, 51.0), "FR": (2.0, 46.0)}


@pytest.fixture(scope="module")
def countries(spark):
    return frame(spark, "countries", [dict(country_code=c, name=c, lon=x, lat=y, primary_language="xx", banned_containers=[]) for c, (x, y) in POINTS.items()])


def session(user, device, start, end, country):
    lon, lat = POINTS.get(country, (0.5, 0.5))
    return dict(session_start=T0 + dt.timedelta(hours=start), device_id=device, user_id=user, ip="",
                session_end=None if end is None else T0 + dt.timedelta(hours=end), lon=lon, lat=lat)


def test_shared_accounts_equal_comparing_all_pairs(spark, countries):
    rng = random.Random(5)
    rows = []
    for user in range(12):
        for device in range(12):
            start = rng.randrange(0, 24 * 20)
            length = rng.choice([0, 1, 5, 30, None, -2] + ([24 * 60] if user == 3 else []))
            rows.append(session(user, device, start, None if length is None else start + length, rng.choice(["IT", "DE", "FR", "??"])))
    got = {r.user_id: r for r in sharing.shared_accounts(frame(spark, "sessions", rows + rows[:20]), countries).collect()}
    place = {v: k for k, v in POINTS.items()}
    want = {}
    for a, b in itertools.combinations(rows, 2):
        one, two = place.get((a["lon"], a["lat"])), place.get((b["lon"], b["lat"]))
        ends = [r["session_end"] or r["session_start"] for r in (a, b)]
        at = max(a["session_start"], b["session_start"])
        valid = all(r["session_start"] <= e for r, e in zip((a, b), ends))
        if a["user_id"] == b["user_id"] and one and two and one != two and valid and at <= min(ends):
            n, seen, first = want.get(a["user_id"], (0, set(), at))
            want[a["user_id"]] = (n + 1, seen | {one, two}, min(first, at))
    assert {u: (r.clashes, r.countries, r.first_at) for u, r in got.items()} == {u: (n, len(c), at) for u, (n, c, at) in want.items()}


def test_sessions_that_touch_in_one_instant_clash(spark, countries):
    rows = [session(1, 1, 0, 5, "IT"), session(1, 2, 5, 6, "DE"), session(2, 1, 0, 5, "IT"), session(2, 2, 5.1, 6, "DE")]
    (row,) = sharing.shared_accounts(frame(spark, "sessions", rows), countries).collect()
    assert (row.user_id, row.clashes, row.countries, row.first_at) == (1, 1, 2, T0 + dt.timedelta(hours=5))


def payment(user, day, plan="Basic"):
    return dict(user_id=user, paid_on=dt.date(2025, 1, 1) + dt.timedelta(days=day), amount=None, card_no=1, plan_name=plan)


def test_spells_with_gaps_switches_and_open_ends(spark):
    rows = [
        # Three payments, then a gap of 38 days, then one more: two spells.
        payment(1, 0), payment(1, 30), payment(1, 67), payment(1, 105),
        # Starts on Basic, goes on with another plan, still open.
        payment(2, 280, "basic  "), payment(2, 310, "Premium"), payment(2, 340, "Premium"),
        # Two payments on one day are one; the smaller name is the plan.
        payment(3, 10, "Premium"), payment(3, 10, "Basic"),
        # A single payment that may still be followed by another: nothing is known yet.
        payment(4, 350, "Premium"),
    ]
    got = billing.subscription_spells(frame(spark, "payments", rows), as_of="2025-12-31").orderBy("plan", "term").collect()
    assert [tuple(r)[:4] for r in got] == [("basic", 1, 4, 2), ("basic", 2, 2, 2), ("basic", 3, 1, 0)]
    assert [r.survival for r in got] == pytest.approx([0.5, 0.5, 0.0])
