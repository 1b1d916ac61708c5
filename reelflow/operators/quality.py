"""Data-quality checks: date rules, value rules, key repeats and orphan references.

Each check reads a table once and evaluates all of its rules in one
aggregation; the per-rule counts are then unpivoted into rows, so the
report always has one row per rule, also when nothing fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PLAN_PRICES, norm, to_date
from ..sources.schemas import PRIMARY_KEYS
from ..sources.tables import Tables
from .facts import distinct_rows

# Longest title and description the catalog accepts, in characters.
TITLE_MAX = 50
DESCRIPTION_MAX = 3000


def failed(rule: Column) -> Column:
    """1 when the rule is false; a null rule passes."""
    return F.when(~F.coalesce(rule, F.lit(True)), F.lit(1)).otherwise(F.lit(0))


def _rule_counts(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    agg = df.agg(*[F.sum(failed(r)).cast("long").alias(name) for name, r in rules.items()])
    rows = [F.struct(F.lit(name).alias("rule"), F.coalesce(F.col(f"`{name}`"), F.lit(0)).alias("violations"))
            for name in rules]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(table).alias("table"), "r.rule", F.col("r.violations").cast("long").alias("violations")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_dates(films: DataFrame, payments: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Rows breaking the date rules; ``as_of`` stands for today.  Columns: table, rule, violations."""
    as_of = to_date(as_of)
    late_awards = F.size(F.filter(F.coalesce("awards", F.array()), lambda a: a["won_on"] > F.lit(as_of)))
    film_part = films.agg(
        F.sum(failed(F.col("release_year") <= F.lit(as_of.year))).cast("long").alias("release_year"),
        F.sum(late_awards).cast("long").alias("award_date"),
    )
    film_rows = film_part.select(
        F.explode(
            F.array(
                F.struct(F.lit("release_year").alias("rule"), F.coalesce("release_year", F.lit(0)).alias("v")),
                F.struct(F.lit("award_date").alias("rule"), F.coalesce("award_date", F.lit(0)).alias("v")),
            )
        ).alias("r")
    ).select(F.lit("films").alias("table"), "r.rule", F.col("r.v").cast("long").alias("violations"))
    pay = _rule_counts(distinct_rows(payments), "payments", {"payment_date": F.col("paid_on") <= F.lit(as_of)})
    return film_rows.unionByName(pay)


def value_rules(t: Tables) -> list[tuple[str, DataFrame, dict[str, Column]]]:
    """(table, distinct rows, rules) of every value rule; a rule column is true when the row passes."""
    lat_ok = F.col("lat").between(-90, 90)
    lon_ok = F.col("lon").between(-180, 180)
    prices = [F.lit(p).cast("decimal(7,2)") for p in PLAN_PRICES]
    cards = F.coalesce("cards", F.array())
    return [
        ("reviews", distinct_rows(t.reviews), {"score_range": F.col("score").between(0, 10)}),
        ("media_files", distinct_rows(t.media_files), {"file_size": F.col("size_mb") > 0}),
        ("countries", distinct_rows(t.countries), {"latitude": lat_ok, "longitude": lon_ok}),
        ("sessions", distinct_rows(t.sessions), {
            "latitude": lat_ok, "longitude": lon_ok, "start_end": F.col("session_start") <= F.col("session_end"),
        }),
        ("playbacks", distinct_rows(t.playbacks), {"start_end": F.col("play_start") <= F.col("play_end")}),
        ("accounts", distinct_rows(t.accounts), {
            "card_year": ~F.exists(cards, lambda c: F.coalesce(c["expiry_year"] < 0, F.lit(False))),
            "card_month": ~F.exists(
                cards, lambda c: F.coalesce(~c["expiry_month"].between(0, 12), F.lit(False))
            ),
        }),
        ("plans", distinct_rows(t.plans), {"plan_price": F.col("price").isin(*prices)}),
        ("films", distinct_rows(t.films), {
            "title_length": F.length("title") <= TITLE_MAX,
            "description_length": F.length("description") <= DESCRIPTION_MAX,
        }),
    ]


def check_values(t: Tables) -> DataFrame:
    """Rows breaking value and length rules, per (table, rule).  Columns: table, rule, violations."""
    return _union([_rule_counts(df, table, rules) for table, df, rules in value_rules(t)])


def key_repeats(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Repeat statistics of one table's key (one output row)."""
    # Partitioned by the key once; both aggregations then run within the partitions.
    per_row = df.repartition(*key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("_keys"),
        F.sum(F.when(F.col("_rows") > 1, 1).otherwise(0)).alias("duplicate_keys"),
        F.sum("_variants").alias("_distinct_rows"),
        F.sum(F.when(F.col("_variants") >= 2, 1).otherwise(0)).alias("conflicting_keys"),
    ).select(
        F.lit(table).alias("table"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("duplicate_keys", F.lit(0)).cast("long").alias("duplicate_keys"),
        (F.coalesce("rows", F.lit(0)) - F.col("_keys")).cast("long").alias("excess_rows"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("_distinct_rows", F.lit(0))).cast("long").alias("exact_repeats"),
        F.coalesce("conflicting_keys", F.lit(0)).cast("long").alias("conflicting_keys"),
    )


def repeated_key_rows(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """All rows, exact repeats included, whose key occurs on several rows."""
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return df.join(repeated, list(key), "left_semi")


def check_primary_keys(t: Tables) -> DataFrame:
    """Per table: rows, duplicate_keys, excess_rows, exact_repeats, conflicting_keys."""
    return _union([key_repeats(getattr(t, name), name, key) for name, key in PRIMARY_KEYS.items()])


def foreign_key_orphans(t: Tables) -> list[tuple[str, DataFrame]]:
    """(reference name, orphan child rows) for every declared reference."""
    films = t.films.select("film_id").distinct()
    accounts = t.accounts.select("user_id").distinct()
    cards = t.accounts.select(F.explode("cards.card_no").alias("card_no")).distinct()
    plans = t.plans.select(norm("plan_name").alias("_plan")).distinct()
    sessions = t.sessions.select("session_start", "device_id").distinct()
    files = t.media_files.select("file_id").distinct()
    servers = t.cdn_servers.select("server_id").distinct()
    countries = t.countries.select("country_code").distinct()

    mf = distinct_rows(t.media_files)
    rv = distinct_rows(t.reviews)
    pay = distinct_rows(t.payments)
    ss = distinct_rows(t.sessions)
    pb = distinct_rows(t.playbacks)
    acc = distinct_rows(t.accounts)
    srv = distinct_rows(t.cdn_servers)
    c = F.col
    return [
        ("file_film", mf.where(c("film_id").isNotNull()).join(films, "film_id", "left_anti")),
        ("review_film", rv.where(c("film_id").isNotNull()).join(films, "film_id", "left_anti")),
        ("review_user", rv.where(c("user_id").isNotNull()).join(accounts, "user_id", "left_anti")),
        ("payment_user", pay.where(c("user_id").isNotNull()).join(accounts, "user_id", "left_anti")),
        ("payment_card", pay.where(c("card_no").isNotNull()).join(cards, "card_no", "left_anti")),
        ("payment_plan", pay.where(c("plan_name").isNotNull())
         .join(plans, norm("plan_name") == c("_plan"), "left_anti")),
        ("session_user", ss.where(c("user_id").isNotNull()).join(accounts, "user_id", "left_anti")),
        ("playback_session", pb.where(c("session_start").isNotNull() & c("device_id").isNotNull())
         .join(sessions, ["session_start", "device_id"], "left_anti")),
        ("playback_file", pb.where(c("file_id").isNotNull()).join(files, "file_id", "left_anti")),
        ("playback_server", pb.where(c("server_id").isNotNull()).join(servers, "server_id", "left_anti")),
        ("default_card", acc.where(c("default_card").isNotNull())
         .join(cards, acc["default_card"] == cards["card_no"], "left_anti")),
        ("server_country", srv.where(c("country_code").isNotNull()).join(countries, "country_code", "left_anti")),
        ("cached_server", mf.select("file_id", F.explode("cached_on").alias("server_id"))
         .where(c("server_id").isNotNull()).join(servers, "server_id", "left_anti")),
    ]


def check_foreign_keys(t: Tables) -> DataFrame:
    """Orphan references per declared reference.  Columns: reference, orphans."""
    parts = [
        rows.agg(F.count(F.lit(1)).cast("long").alias("orphans")).select(F.lit(name).alias("reference"), "orphans")
        for name, rows in foreign_key_orphans(t)
    ]
    return _union(parts)


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """rows, distinct_rows and null_cells (nulls over all top-level columns) of one table."""
    nulls = sum((F.col(f"`{c}`").isNull().cast("long") for c in df.columns), F.lit(0).cast("long"))
    total = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("null_cells"))
    distinct = distinct_rows(df).agg(F.count(F.lit(1)).alias("distinct_rows"))
    # Both sides are one-row global aggregates.
    return total.crossJoin(distinct).select(
        F.lit(table).alias("table"),
        F.col("rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        F.coalesce("null_cells", F.lit(0)).cast("long").alias("null_cells"),
    )
