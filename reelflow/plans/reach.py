"""Distinct viewers of films over any span of days, from summaries stored by day.

Distinct counts of single days cannot be added up, but sketches of them can be
merged.  One sketch per day, country and film is stored; every question is answered
from these alone, and further days are added without touching the earlier ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import to_date
from ..operators.facts import locate_points
from ..sources.snapshots import Warehouse

# Size of a sketch, as a power of two: an estimate is off by 0.8 % on average, by 5 % practically never.
SKETCH_SIZE = 14

TABLE = "viewer_days"


def _month(year: int, month: int) -> dt.date:
    return dt.date(year + (month - 1) // 12, (month - 1) % 12 + 1, 1)


def calendar_spans(year: int = 2025) -> list[tuple[dt.date, dt.date]]:
    """First and last days of the months, the quarters and the whole of a year."""
    steps = [(m, 1) for m in range(1, 13)] + [(m, 3) for m in (1, 4, 7, 10)] + [(1, 12)]
    return [(_month(year, m), _month(year, m + n) - dt.timedelta(days=1)) for m, n in steps]


def viewer_days(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """A sketch of the viewers of each film by day and country (null where the session is in none)."""
    return locate_points(facts, countries, keep="left").groupBy(F.to_date("play_start").alias("day"), "country_code", "film_id").agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("viewers")
    )


def add_viewer_days(facts: DataFrame, countries: DataFrame, warehouse: Warehouse) -> None:
    """Store the summaries of further playbacks beside those already there.

    Rows of a day that is stored already may follow late; both sketches then count.
    """
    # Sorted by day, so that a span reads only the parts of the files that hold its days.
    warehouse.commit({TABLE: viewer_days(facts, countries).repartitionByRange("day").sortWithinPartitions("day")}, appended=(TABLE,))


def viewer_reach(warehouse: Warehouse, spans: Sequence[tuple[str | dt.date, str | dt.date]] | None = None) -> DataFrame:
    """Estimated distinct viewers of each film in each span of days, by country and over all (country null).

    Spans hold their first and last day; by default they are ``calendar_spans``.
    Columns: from_day, to_day, country_code, film_id, viewers.
    """
    days = [(to_date(a), to_date(b)) for a, b in (calendar_spans() if spans is None else spans)]
    listed = F.array(*[F.struct(F.lit(a).alias("from_day"), F.lit(b).alias("to_day")) for a, b in days])
    asked = F.filter(listed, lambda s: F.col("day").between(s["from_day"], s["to_day"]))
    stored = warehouse.current(TABLE).where(F.col("day").between(min(a for a, _ in days), max(b for _, b in days)))
    by_country = (
        stored.select("country_code", "film_id", "viewers", F.explode(asked).alias("span"))
        .groupBy("span", "country_code", "film_id")
        .agg(F.hll_union_agg("viewers").alias("viewers"))
    )
    total = by_country.groupBy("span", F.lit(None).cast("string").alias("country_code"), "film_id").agg(F.hll_union_agg("viewers").alias("viewers"))
    return by_country.where("country_code IS NOT NULL").unionByName(total).select(
        "span.from_day", "span.to_day", "country_code", "film_id", F.hll_sketch_estimate("viewers").cast("double").alias("viewers")
    )
