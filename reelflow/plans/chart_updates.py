"""Weekly charts kept up to date from newly logged playbacks alone.

The plays behind the charts are stored beside them.  A run counts only the playbacks
logged since the last one, adds their plays to the stored ones and ranks again.  A
repeated playback row carries the same log time, so it falls into the same run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import charts
from ..operators.facts import playback_facts
from ..session import checkpoint_root
from ..sources.snapshots import Warehouse
from ..sources.tables import Tables

ENTRY = ["chart", "group_key", "item"]
PLAYS = "chart string, group_key string, item string, film_id long, plays long"


def chart_plays(t: Tables, playbacks: DataFrame, week: int, as_of: str | dt.date) -> DataFrame:
    """Plays of every possible entry of the country, production-country, plan and container charts.

    Columns: chart, group_key, item, film_id (null for containers; ties go by it), plays.
    """
    checkpoint_root(t.spark)
    facts = charts.weekly_facts(playback_facts(playbacks, t.sessions, t.media_files), week).checkpoint()
    counted = {
        "country": (charts.country_plays(facts, t.countries, week), "country_code", "film_id"),
        "production_country": (charts.production_plays(facts, t.countries, t.films, week), "production_country", "film_id"),
        "plan": (charts.plan_plays(facts, t.accounts, t.films, t.payments, t.plans, week, as_of), "plan_name", "film_id"),
        "container": (charts.container_plays(facts, t.films, week), "film_id", "container_id"),
    }
    out = t.spark.createDataFrame([], PLAYS)
    for chart, (plays, group, item) in counted.items():
        film = F.col("film_id") if item == "film_id" else F.lit(None).cast("long")
        out = out.unionByName(plays.select(
            F.lit(chart).alias("chart"), charts.as_text(group).alias("group_key"), charts.as_text(item).alias("item"), film.alias("film_id"), "plays"
        ))
    return out


def ranked(plays: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` entries of each group: chart, group_key, item, position, plays."""
    top = charts.top_k(plays, ["chart", "group_key"], [F.desc("plays"), F.asc("film_id"), F.asc("item")], k)
    return top.select(*ENTRY, F.col("position").cast("int").alias("position"), "plays")


def update_charts(t: Tables, warehouse: Warehouse, before: dt.datetime | None = None, week: int = 1,
                  as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Add the playbacks logged since the last run, and before ``before`` if given, to the stored charts.

    Returns the entries that changed, entered or left: chart, group_key, item,
    old_position, new_position, old_plays, new_plays.  A run without new playbacks
    changes nothing.  The first run counts all playbacks there are.
    """
    stored = {name: warehouse.current(name) for name in ("chart_plays", "charts", "charts_until")}
    since = None if stored["charts_until"] is None else stored["charts_until"].first()["until"]
    new = t.playbacks if since is None else t.playbacks.where(F.col("logged_at") >= F.lit(since))
    new = new if before is None else new.where(F.col("logged_at") < F.lit(before))
    plays = chart_plays(t, new, week, as_of)
    if stored["chart_plays"] is not None:
        plays = stored["chart_plays"].unionByName(plays).groupBy(*ENTRY, "film_id").agg(F.sum("plays").alias("plays"))
    plays = plays.checkpoint()
    # Playbacks are logged in order of time, so the next run starts behind the last one seen.
    last = new.agg((F.max("logged_at") + F.expr("INTERVAL '0.000001' SECOND")).alias("until")).select(
        F.coalesce(F.lit(before).cast("timestamp"), "until", F.lit(since).cast("timestamp")).alias("until")
    )
    run = warehouse.commit({"chart_plays": plays, "charts": ranked(plays), "charts_until": last})
    none = t.spark.createDataFrame([], run["charts"].schema)
    old = (none if stored["charts"] is None else stored["charts"]).withColumnsRenamed({"position": "old_position", "plays": "old_plays"})
    both = old.join(run["charts"].withColumnsRenamed({"position": "new_position", "plays": "new_plays"}), ENTRY, "full")
    same = F.col("old_position").eqNullSafe(F.col("new_position")) & F.col("old_plays").eqNullSafe(F.col("new_plays"))
    return both.where(~same).select(*ENTRY, "old_position", "new_position", "old_plays", "new_plays")
