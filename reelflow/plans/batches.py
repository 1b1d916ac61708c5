"""Request-batch jobs: playback routing, subscription purchases and catalog ingestion.

Each job computes its decisions once, writes every changed table as a new
snapshot and publishes them in one manifest, so a reader never sees the
sessions of a batch without its playbacks, or a payment without its account.
Rejected requests are returned with their status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import billing, catalog, delivery
from ..operators.facts import PLAYBACK_KEY
from ..session import checkpoint_root
from ..sources.schemas import SCHEMAS
from ..sources.snapshots import Warehouse
from ..sources.tables import Tables, table_path


def route_playback_requests(t: Tables, warehouse: Warehouse, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Route a request batch; append its sessions and open playbacks and debit server bandwidth.

    Requests whose playback is already recorded (a re-run on the job's own
    output) add no rows and no debit.  Columns: request_id, status, server_id, file_id.
    """
    args = (t.play_requests, t.sessions, t.media_files, t.countries, t.cdn_servers, t.payments, t.plans, as_of)
    # Four tables derive from the decisions: decide once, in the shared checkpoint folder.
    checkpoint_root(t.spark)
    decisions = delivery.route_table(*args).checkpoint()
    routes = decisions.drop("new_session")
    records = delivery.playback_records(decisions, t.play_requests)
    # Sessions, playbacks and bandwidth all need these: look through the stored playbacks once.
    fresh = records.join(t.playbacks.select(*PLAYBACK_KEY), list(PLAYBACK_KEY), "left_anti").checkpoint()
    new_sessions = (
        fresh.where("new_session")
        .join(t.play_requests.select("request_id", "ip"), "request_id")
        .select(*SCHEMAS["sessions"].fieldNames())
    )
    new_playbacks = fresh.select(
        "play_start", "session_start", "device_id", "play_end", "file_id", "server_id",
        F.col("play_start").cast("timestamp").alias("logged_at"),
    )
    debit = delivery.reserve_bandwidth(fresh, t.media_files, t.cdn_servers)
    servers = t.cdn_servers.drop("free_bandwidth").join(
        debit.select("server_id", F.col("free_bandwidth").cast("int")), "server_id"
    ).select(*SCHEMAS["cdn_servers"].fieldNames())
    run = warehouse.commit(
        {"routing_decisions": routes, "sessions": new_sessions, "playbacks": new_playbacks, "cdn_servers": servers},
        appended=("sessions", "playbacks"),
        bases={name: table_path(t.root, name) for name in ("sessions", "playbacks")},
    )
    return run["routing_decisions"]


def purchase_intake(t: Tables, warehouse: Warehouse, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Screen purchases; upsert accounts and cards, append payments and replace due payments.

    Columns: request_id, user_id, status, plan_name, amount.
    """
    checkpoint_root(t.spark)
    decisions = billing.screen_purchases(t.purchase_requests, t.payments, t.plans, as_of).checkpoint()
    accepted = billing.accepted_requests(t.purchase_requests, decisions)
    upserts = billing.upsert_accounts(accepted, t.accounts, as_of)
    accounts = t.accounts.join(upserts.select("user_id"), "user_id", "left_anti").unionByName(upserts.drop("action"))
    posted = billing.post_payments(accepted, as_of)
    payments = posted.where(F.col("kind") == "payment").select(
        "user_id", F.col("on_date").alias("paid_on"), "amount", "card_no", "plan_name"
    )
    due_rows = posted.where(F.col("kind") == "due").select(
        "user_id", F.col("on_date").alias("due_on"), "amount", "plan_name"
    )
    old_due = warehouse.current("payment_due")
    due = due_rows if old_due is None else old_due.join(due_rows.select("user_id"), "user_id", "left_anti").unionByName(due_rows)
    run = warehouse.commit(
        {"purchase_decisions": decisions, "accounts": accounts, "payments": payments, "payment_due": due},
        appended=("payments",),
        bases={"payments": table_path(t.root, "payments")},
    )
    return run["purchase_decisions"]


def title_ingestion(t: Tables, warehouse: Warehouse, batch_start: str | dt.date = "2025-12-01") -> DataFrame:
    """Ingest a batch of films with their genres, cast, awards and files; rotate previews once.

    Columns: film_id, film_code, status, genres, cast, awards, files.
    """
    statuses = catalog.ingest_titles(t.films, t.media_files, batch_start)
    films, files = catalog.ingested_catalog(t.films, t.media_files, statuses, batch_start)
    run = warehouse.commit({"title_batch": statuses, "films": films, "media_files": files})
    return run["title_batch"]
