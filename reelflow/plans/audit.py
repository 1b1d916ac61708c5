"""Entry and validation jobs: typed load, quality audit with quarantine, reports and refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import to_date
from ..operators import quality, viewing
from ..sources.schemas import SCHEMAS
from ..operators.facts import distinct_rows
from ..sources.snapshots import Warehouse, new_run_id
from ..sources.tables import Tables, check_parts, check_schema, read_table, table_path


def load_tables(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Read the twelve raw tables with their declared schemas and publish them as typed tables.

    Every stored schema is checked before anything is written, that of each part
    file included, so a missing column or a wrong type fails the load with
    nothing published.
    Columns: table, rows, distinct_rows, null_cells.
    """
    for name, declared in SCHEMAS.items():
        check_schema(name, spark.read.parquet(table_path(source_dir, name)).schema, declared)
    for name in SCHEMAS:
        check_parts(spark, source_dir, name)
    frames = {name: read_table(spark, source_dir, name, check=False) for name in SCHEMAS}
    written = warehouse.commit(frames)
    parts = [quality.table_profile(written[name], name) for name in SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rows(t: Tables, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Rows breaking a value, date, key or reference rule: (check, table, rule, row as JSON).

    Each table is read once: the rules it breaks are collected into an array
    and exploded, so a row breaking two rules is quarantined under both.
    """
    as_of = to_date(as_of)

    def flagged(check: str, table: str | None, df: DataFrame, rules: dict) -> DataFrame:
        names = F.filter(
            F.array(*[F.when(quality.failed(ok) == 1, F.lit(name)) for name, ok in rules.items()]),
            lambda r: r.isNotNull(),
        )
        return df.select(
            F.lit(check).alias("check"),
            F.lit(table).cast("string").alias("table"),
            F.explode(names).alias("rule"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row"),
        )

    parts = [flagged("check_values", table, df, rules) for table, df, rules in quality.value_rules(t)]
    late_award = F.exists(F.coalesce("awards", F.array()), lambda a: F.coalesce(a["won_on"] > F.lit(as_of), F.lit(False)))
    parts.append(flagged("check_dates", "films", t.films, {
        "release_year": F.col("release_year") <= F.lit(as_of.year), "award_date": ~late_award,
    }))
    parts.append(flagged("check_dates", "payments", distinct_rows(t.payments),
                         {"payment_date": F.col("paid_on") <= F.lit(as_of)}))
    for ref, rows in quality.foreign_key_orphans(t):
        parts.append(rows.select(
            F.lit("check_foreign_keys").alias("check"), F.lit(None).cast("string").alias("table"),
            F.lit(ref).alias("rule"), F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns])).alias("row"),
        ))
    for table, key in quality.PRIMARY_KEYS.items():
        rows = quality.repeated_key_rows(getattr(t, table), key)
        parts.append(rows.select(
            F.lit("check_primary_keys").alias("check"), F.lit(table).alias("table"), F.lit("duplicate_keys").alias("rule"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns])).alias("row"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_audit(t: Tables, warehouse: Warehouse, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Run the four checks, write failing rows to a quarantine table and the counts as a dated audit.

    The quarantine is written first; the value and reference counts are
    counted from it, so those checks read the tables once.  Date counts
    (award entries, not rows) and key statistics are computed directly.
    The input tables are left unchanged.  Columns: check, table, rule, violations.
    """
    run_id = new_run_id()
    quarantine_path = warehouse.stage(run_id, "quarantine", quarantine_rows(t, as_of))
    quarantine = t.spark.read.parquet(quarantine_path)
    rules = [("check_values", table, rule) for table, _, rs in quality.value_rules(t) for rule in rs]
    rules += [("check_foreign_keys", None, ref) for ref, _ in quality.foreign_key_orphans(t)]
    listed = t.spark.createDataFrame(rules, "check string, table string, rule string")
    found = (
        quarantine.where(F.col("check").isin("check_values", "check_foreign_keys"))
        .groupBy("check", "table", "rule")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    same = (listed["check"] == found["check"]) & listed["table"].eqNullSafe(found["table"]) & (
        listed["rule"] == found["rule"])
    counted = listed.join(found, same, "left").select(
        listed["check"], listed["table"], listed["rule"],
        F.coalesce(found["violations"], F.lit(0)).cast("long").alias("violations"),
    )
    dates = quality.check_dates(t.films, t.payments, as_of).select(
        F.lit("check_dates").alias("check"), "table", "rule", "violations"
    )
    keys = quality.check_primary_keys(t).select(
        "table",
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("rule"), F.col(c).alias("violations"))
                for c in ("duplicate_keys", "excess_rows", "exact_repeats", "conflicting_keys")
            ])
        ).alias("r"),
    ).select(F.lit("check_primary_keys").alias("check"), "table", "r.rule", "r.violations")
    counts = dates.unionByName(counted).unionByName(keys).withColumn("audit_date", F.lit(to_date(as_of)))
    audit_path = warehouse.stage(run_id, "quality_audit", counts)
    warehouse.publish(run_id, {"quarantine": quarantine_path, "quality_audit": audit_path})
    return t.spark.read.parquet(audit_path).drop("audit_date")


def viewing_report(t: Tables, warehouse: Warehouse, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Write the quarterly viewing report as a new dated snapshot and return it."""
    report = viewing.viewing_report(t.playbacks, t.media_files, t.films, as_of).withColumn(
        "report_date", F.lit(to_date(as_of))
    )
    return warehouse.commit({"viewing_report": report})["viewing_report"].drop("report_date")


def refresh_table(warehouse: Warehouse, name: str, rows: DataFrame, keys: DataFrame | None = None,
                  key_columns: tuple[str, ...] = ()) -> DataFrame:
    """Replace a stored derived table wholly, or only the rows of the given keys.

    With ``keys`` (a DataFrame of ``key_columns``) the stored rows of those
    keys are replaced by ``rows`` restricted to them; other stored rows stay.
    Returns the new stored table.
    """
    current = warehouse.current(name)
    if keys is None or current is None:
        fresh = rows if keys is None else rows.join(keys.select(*key_columns).distinct(), list(key_columns), "left_semi")
        return warehouse.commit({name: fresh})[name]
    wanted = keys.select(*key_columns).distinct()
    kept = current.join(wanted, list(key_columns), "left_anti")
    fresh = rows.join(wanted, list(key_columns), "left_semi").select(*current.columns)
    return warehouse.commit({name: kept.unionByName(fresh)})[name]
