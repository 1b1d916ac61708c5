"""Subscription purchases: screening, account upserts and payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import norm, to_date
from ..sources.schemas import CARD

# A subscription paid less than this many days ago is still active; the next
# payment falls due this many days after a purchase.
ACTIVE_DAYS = 30
DUE_AFTER_DAYS = 30


def screen_purchases(purchase_requests: DataFrame, payments: DataFrame, plans: DataFrame,
                     as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Decide each purchase request.

    First rule that applies: 'active_subscription' (last payment under 30
    days before ``as_of``, or an earlier request of the user in this batch was
    accepted), 'card_expired' (expiry year before ``as_of``'s, or the same year
    and an earlier month; a null field never expires a card on its own), 'unknown_plan', else 'accepted'.
    Columns: request_id, user_id, status, plan_name, amount.
    """
    as_of = to_date(as_of)
    last = payments.where(F.col("paid_on") <= F.lit(as_of)).groupBy("user_id").agg(F.max("paid_on").alias("_last"))
    plan = F.broadcast(plans.select(norm("plan_name").alias("_pn"), F.col("plan_name").alias("_plan"), "price"))
    reqs = purchase_requests.select("request_id", "user_id", "card", norm("plan_name").alias("_req_plan"))
    y, m = as_of.year, as_of.month
    ey, em = F.col("card.expiry_year"), F.col("card.expiry_month")
    # Before (year, month) of as_of; a comparison that depends on a null field does not expire the card.
    expired = F.coalesce(ey < y, F.lit(False)) | F.coalesce((ey == y) & (em < m), F.lit(False))
    recent = F.coalesce(F.datediff(F.lit(as_of), F.col("_last")) < ACTIVE_DAYS, F.lit(False))
    base = (
        reqs.join(last, "user_id", "left")
        .join(plan, F.col("_req_plan") == F.col("_pn"), "left")
        .withColumn(
            "_base",
            F.when(recent, "active_subscription")
            .when(expired, "card_expired")
            .when(F.col("_plan").isNull(), "unknown_plan")
            .otherwise("accepted"),
        )
    )
    first_ok = (
        base.where(F.col("_base") == "accepted").groupBy("user_id").agg(F.min("request_id").alias("_first_ok"))
    )
    decided = base.join(first_ok, "user_id", "left").withColumn(
        "status",
        F.when(F.col("request_id") > F.col("_first_ok"), "active_subscription").otherwise(F.col("_base")),
    )
    accepted = F.col("status") == "accepted"
    return decided.select(
        "request_id",
        "user_id",
        "status",
        F.when(accepted, F.col("_plan")).alias("plan_name"),
        F.when(accepted, F.col("price")).cast("decimal(7,2)").alias("amount"),
    )


def accepted_requests(purchase_requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """The accepted requests with their request columns and matched plan and amount."""
    ok = decisions.where(F.col("status") == "accepted").select(
        "request_id", F.col("plan_name").alias("matched_plan"), "amount"
    )
    return purchase_requests.join(ok, "request_id", "inner")


def upsert_accounts(accepted: DataFrame, accounts: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Inserted or updated account rows from accepted requests (one per user).

    Columns: the account columns and action ('insert' or 'update').
    """
    as_of = to_date(as_of)
    req = accepted.select(
        "user_id",
        F.col("first_name").alias("_fn"),
        F.col("last_name").alias("_ln"),
        F.col("email").alias("_em"),
        F.col("default_card").alias("_dc"),
        F.col("card").alias("_card"),
    )
    known = accounts.withColumn("_known", F.lit(True))
    joined = req.join(known, "user_id", "left")
    exists = F.coalesce(F.col("_known"), F.lit(False))
    cards = F.coalesce(F.col("cards"), F.array().cast(T.ArrayType(CARD)))
    has_card = F.exists(cards, lambda c: c["card_no"] == F.col("_card.card_no"))
    new_cards = F.when(has_card, cards).otherwise(F.concat(cards, F.array("_card")))
    return joined.select(
        "user_id",
        F.when(exists, F.col("first_name")).otherwise(F.col("_fn")).alias("first_name"),
        F.when(exists, F.col("last_name")).otherwise(F.col("_ln")).alias("last_name"),
        F.when(exists, F.col("email")).otherwise(F.col("_em")).alias("email"),
        F.when(exists, F.col("_dc")).otherwise(F.col("_card.card_no")).alias("default_card"),
        F.when(exists, new_cards).otherwise(F.array("_card")).alias("cards"),
        F.when(exists, F.col("signed_up_on")).otherwise(F.lit(as_of)).alias("signed_up_on"),
        F.when(exists, "update").otherwise("insert").alias("action"),
    )


def post_payments(accepted: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """A 'payment' row today and a 'due' row in 30 days for every accepted request.

    Columns: kind, user_id, on_date, amount, card_no, plan_name.
    """
    as_of = to_date(as_of)
    pay = accepted.select(
        F.lit("payment").alias("kind"),
        "user_id",
        F.lit(as_of).alias("on_date"),
        F.col("amount").cast("decimal(7,2)").alias("amount"),
        F.col("card.card_no").alias("card_no"),
        F.col("matched_plan").alias("plan_name"),
    )
    due = accepted.select(
        F.lit("due").alias("kind"),
        "user_id",
        F.date_add(F.lit(as_of), DUE_AFTER_DAYS).alias("on_date"),
        F.col("amount").cast("decimal(7,2)").alias("amount"),
        F.lit(None).cast("long").alias("card_no"),
        F.col("matched_plan").alias("plan_name"),
    )
    return pay.unionByName(due)


def subscription_trend(payments: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Subscribers, gains, losses and revenue of each plan at every month end up to ``as_of``.

    A user is subscribed at a month end by the latest payment until then (on
    equal days the smallest plan name, then card), if it is under 30 days old.
    A payment therefore counts for at most two month ends, and each user's rows
    are compared with those of the month before.
    Columns: month_end, plan, subscribers, joined, switched_in, lost, switched_out, revenue.
    """
    as_of = F.lit(to_date(as_of))
    paid = payments.distinct().withColumn("plan", norm("plan_name"))
    first = F.last_day("paid_on")
    active = (
        paid.withColumn("month_end", F.explode(F.array(first, F.last_day(F.date_add(first, 1)))))
        .where((F.datediff("month_end", "paid_on") < ACTIVE_DAYS) & (F.col("month_end") <= as_of))
        .groupBy("user_id", "month_end")
        .agg(F.min(F.struct((-F.unix_date("paid_on")).alias("d"), "plan_name", "card_no", "plan")).alias("p"))
        .select("user_id", "month_end", F.col("p.plan").alias("plan"))
    )
    by_user = Window.partitionBy("user_id").orderBy("month_end")
    following = F.last_day(F.date_add("month_end", 1))
    moves = active.withColumns({
        "before": F.when(F.lag("month_end").over(by_user) == F.last_day(F.add_months("month_end", -1)), F.lag("plan").over(by_user)),
        "after": F.when(F.lead("month_end").over(by_user) == following, F.lead("plan").over(by_user)),
        "next_end": following,
    })
    one, none = F.lit(1), F.lit(0)

    def flow(df: DataFrame, month_end: str, **counts) -> DataFrame:
        names = ("subscribers", "joined", "switched_in", "lost", "switched_out")
        return df.select(F.col(month_end).alias("month_end"), "plan", *[counts.get(n, none).alias(n) for n in names],
                         counts.get("revenue", none).cast("decimal(17,2)").alias("revenue"))

    there = flow(moves, "month_end", subscribers=one, joined=F.col("before").isNull().cast("int"),
                 switched_in=F.coalesce(F.col("before") != F.col("plan"), F.lit(False)).cast("int"))
    gone = flow(moves.where(F.col("next_end") <= as_of), "next_end", lost=F.col("after").isNull().cast("int"),
                switched_out=F.coalesce(F.col("after") != F.col("plan"), F.lit(False)).cast("int"))
    revenue = flow(paid.withColumn("month_end", first).where(F.col("month_end") <= as_of), "month_end", revenue=F.col("amount"))
    counts = there.unionByName(gone).unionByName(revenue).groupBy("month_end", "plan").agg(
        *[F.sum(n).cast("long").alias(n) for n in ("subscribers", "joined", "switched_in", "lost", "switched_out")],
        F.sum("revenue").cast("decimal(17,2)").alias("revenue"),
    )
    return counts.where("subscribers + joined + switched_in + lost + switched_out > 0 OR revenue <> 0")


def subscription_spells(payments: DataFrame, as_of: str | dt.date = "2025-12-31", max_gap: int = 37) -> DataFrame:
    """How many of the customers who started on a plan renew at each payment, and how many are still there after it.

    A spell is a run of a user's payment days, each at most ``max_gap`` days after the
    one before; it belongs to the plan of its first day (the first by name, if there are
    several).  One that may still go on by ``as_of`` says nothing about its next term.
    Columns: plan, term, at_risk, renewed, survival.
    """
    as_of = to_date(as_of)
    # Partitioned by user once, for the payment days and for the windows over them.
    days = (
        payments.where(F.col("paid_on") <= F.lit(as_of)).select("user_id", "paid_on", norm("plan_name").alias("plan"))
        .repartition("user_id").groupBy("user_id", "paid_on").agg(F.min("plan").alias("plan"))
    )
    in_order = Window.partitionBy("user_id").orderBy("paid_on")
    starts = F.coalesce(F.datediff("paid_on", F.lag("paid_on").over(in_order)) > max_gap, F.lit(True))
    spells = (
        days.withColumn("starts", starts.cast("int")).withColumn("spell", F.sum("starts").over(in_order))
        .groupBy("user_id", "spell")
        .agg(F.count("*").alias("n"), F.min_by("plan", "paid_on").alias("plan"), F.max("paid_on").alias("last"))
    )
    is_open = F.col("last") >= F.lit(as_of - dt.timedelta(days=max_gap))
    # Few rows are left: one for each plan and number of payments.
    lengths = spells.groupBy("plan", F.col("n").cast("int").alias("n"), is_open.alias("open")).agg(F.count("*").alias("spells"))
    terms = lengths.withColumn("term", F.explode(F.sequence(F.lit(1), "n")))
    renewed = F.col("n") > F.col("term")
    table = terms.groupBy("plan", "term").agg(
        F.coalesce(F.sum(F.when(renewed | ~F.col("open"), F.col("spells"))), F.lit(0)).alias("at_risk"),
        F.coalesce(F.sum(F.when(renewed, F.col("spells"))), F.lit(0)).alias("renewed"),
    ).where("at_risk > 0")
    up_to_here = Window.partitionBy("plan").orderBy("term").rowsBetween(Window.unboundedPreceding, 0)
    return table.withColumn("survival", F.product(F.col("renewed") / F.col("at_risk")).over(up_to_here))
