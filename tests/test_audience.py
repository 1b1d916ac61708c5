"""Viewer reach and the flow between films, against exact counts and a dense solution."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.operators import flow
from reelflow.operators.facts import locate_points, playback_facts
from reelflow.plans import reach
from reelflow.sources.snapshots import Warehouse
from reelflow.sources.tables import Tables

from .conftest import data_dir


def facts_of(spark, name):
    t = Tables(spark, data_dir(name))
    return t, playback_facts(t.playbacks, t.sessions, t.media_files)


def test_viewer_reach_is_within_its_error_and_takes_further_days(spark):
    t, facts = facts_of(spark, "sf0.01")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-reach-"))
    early = F.to_date("play_start") < F.lit(dt.date(2025, 8, 20))
    reach.add_viewer_days(facts.where(early), t.countries, warehouse)
    first = warehouse.current_paths(reach.TABLE)
    reach.add_viewer_days(facts.where(~early), t.countries, warehouse)
    assert warehouse.current_paths(reach.TABLE)[:1] == first
    spans = [("2025-01-01", "2025-12-31"), ("2025-08-01", "2025-08-31"), ("2025-03-03", "2025-03-03")]
    got = {(str(r.from_day), str(r.to_day), r.country_code, r.film_id): r.viewers for r in reach.viewer_reach(warehouse, spans).collect()}
    want = {}
    for a, b in spans:
        within = locate_points(facts, t.countries, keep="left").where(F.to_date("play_start").between(a, b))
        for rows in (within.where("country_code IS NOT NULL"), within.withColumn("country_code", F.lit(None).cast("string"))):
            for r in rows.groupBy("country_code", "film_id").agg(F.count_distinct("user_id").alias("n")).collect():
                want[a, b, r.country_code, r.film_id] = r.n
    assert got.keys() == want.keys() and max(want.values()) > 300
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_calendar_spans():
    spans = reach.calendar_spans(2024)
    assert len(spans) == 17 and spans[1] == (dt.date(2024, 2, 1), dt.date(2024, 2, 29)) and spans[-1] == (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def dense_scores(films, steps):
    """Scores from the full matrix: what each film is passed, with unreached films' scores shared by all."""
    at = {f: i for i, f in enumerate(films)}
    matrix = np.zeros((len(films), len(films)))
    for a, b, n in steps:
        matrix[at[a], at[b]] = n
    into = matrix.sum(0)
    matrix = np.where(into > 0, matrix / np.where(into > 0, into, 1), 1 / len(films))
    return dict(zip(films, np.linalg.solve(np.eye(len(films)) - 0.85 * matrix, np.full(len(films), 0.15 / len(films)))))


def check_flow(facts, films):
    rows = flow.title_flow(facts, films).collect()
    steps = flow.watched_next(facts, films).collect()
    want = dense_scores([r.film_id for r in rows], steps)
    assert len(rows) == films.count() and sum(r.score for r in rows) == pytest.approx(1)
    for r in rows:
        assert r.score == pytest.approx(want[r.film_id], rel=1e-4)
        assert r.steps_out == sum(s.steps for s in steps if s.film_id == r.film_id)


def test_title_flow_equals_the_dense_solution(spark):
    t, facts = facts_of(spark, "odd")
    check_flow(facts, t.films)


def test_title_flow_of_a_chain_and_of_no_steps(spark):
    """Made-up views: 1 to 2 to 3 and back to 2; film 4 is never seen, 9 is not in the catalog, and 2 is seen twice in a row."""
    day = lambda d: dt.datetime(2025, 1, d)
    views = [(1, 1, day(1)), (1, 9, day(2)), (1, 2, day(3)), (1, 2, day(4)), (1, 3, day(5)), (1, 2, day(6)), (2, 3, day(1))]
    facts = spark.createDataFrame(views, "user_id long, film_id long, play_start timestamp_ntz")
    films = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "film_id long")
    steps = {tuple(r) for r in flow.watched_next(facts, films).collect()}
    assert steps == {(1, 2, 1), (2, 3, 1), (3, 2, 1)}
    check_flow(facts, films)
    check_flow(facts.limit(0), films)
    assert flow.title_flow(facts, films.limit(0)).count() == 0
