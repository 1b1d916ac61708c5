"""Subscription revenue of films, by what paying customers watched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import to_date, whole_minutes
from .facts import distinct_rows

# Days that a payment covers, the day it is made being the first.
PAID_DAYS = 30

PAYMENT = ("user_id", "paid_on", "amount", "card_no", "plan_name")


def minutes_watched(facts: DataFrame) -> DataFrame:
    """Whole minutes per user, film and day of the start; open playbacks and ends before the start have none."""
    minutes = F.greatest(F.lit(0), F.coalesce(whole_minutes("play_start", "play_end"), F.lit(0)))
    days = facts.groupBy("user_id", "film_id", F.to_date("play_start").alias("day")).agg(F.sum(minutes).alias("minutes"))
    return days.where("minutes > 0")


def film_revenue(payments: DataFrame, facts: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Every payment shared out among the films its user watched on the days it covers, in proportion to minutes.

    A payment without a watched minute goes to no film (film_id null).
    Columns: month (first day of the month of the payments), film_id, revenue, payers.
    """
    paid = distinct_rows(payments.select(*PAYMENT).where(F.col("paid_on") <= F.lit(to_date(as_of))), "user_id")
    watched = minutes_watched(facts).withColumnRenamed("user_id", "viewer_id")
    covered = (F.col("user_id") == F.col("viewer_id")) & F.col("day").between(F.col("paid_on"), F.date_add("paid_on", PAID_DAYS - 1))
    shares = paid.join(watched, covered, "left").groupBy(*PAYMENT, "film_id").agg(F.sum("minutes").alias("minutes"))
    # One row for each film that the payment's user watched, or a single one without a film.
    total = F.sum("minutes").over(Window.partitionBy(*PAYMENT))
    share = F.col("amount").cast("double") * F.coalesce(F.col("minutes") / total, F.lit(1.0))
    return shares.withColumn("share", share).groupBy(F.trunc("paid_on", "month").alias("month"), "film_id").agg(
        F.sum("share").alias("revenue"), F.count_distinct("user_id").alias("payers")
    )
