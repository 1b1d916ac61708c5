"""Groups of accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def account_keys(accounts: DataFrame, sessions: DataFrame) -> DataFrame:
    """What an account can share with others, each once: user_id, kind ('card', 'email', 'device'), key."""
    kinds = {
        "card": accounts.select("user_id", F.explode("cards.card_no").alias("key")),
        "email": accounts.select("user_id", F.lower(F.trim("email")).alias("key")).where("key <> ''"),
        "device": sessions.select("user_id", F.col("device_id").alias("key")).distinct().join(
            accounts.select("user_id").distinct(), "user_id", "left_semi"
        ),
    }
    parts = [rows.select("user_id", F.lit(kind).alias("kind"), F.col("key").cast("string")) for kind, rows in kinds.items()]
    return parts[0].union(parts[1]).union(parts[2]).where("key IS NOT NULL").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that the links (a, b) connect it with, for every node that has one.

    In every turn a node takes the smallest group among its neighbours', and then the
    group which that one has: so groups spread along chains in steps that double.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group"))
    while True:
        groups = groups.checkpoint()
        near = both.join(groups, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("near"))
        lower = groups.join(near, F.col("node") == F.col("a")).select("node", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        ahead = groups.select(F.col("node").alias("group"), F.col("group").alias("next"))
        turned = lower.join(ahead, "group").select("node", "old", F.least("group", "next").alias("group")).checkpoint()
        groups = turned.select("node", "group")
        if turned.where("old <> group").isEmpty():
            return groups


def linked_accounts(accounts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Accounts that share a card, an email address or a device, directly or through others.

    Only accounts on record link each other; blank addresses and null card numbers link nobody.
    Columns: user_id, group_id (smallest user_id of the group), accounts (its size),
    shares_card, shares_email, shares_device (whether the account itself does).
    """
    checkpoint_root(accounts.sparkSession)
    keys = account_keys(accounts, sessions).checkpoint()
    owners = keys.groupBy("kind", "key").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last")).where("first < last")
    shared = keys.join(owners, ["kind", "key"]).checkpoint()
    # A key links its accounts to the first one, not all to each other.
    groups = connected(shared.where("user_id > first").select(F.col("user_id").alias("a"), F.col("first").alias("b")))
    kinds = shared.groupBy("user_id").agg(*[F.bool_or(F.col("kind") == k).alias(f"shares_{k}") for k in ("card", "email", "device")])
    sizes = groups.groupBy("group").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "group").join(kinds, F.col("node") == F.col("user_id")).select(
        "user_id", F.col("group").alias("group_id"), "accounts", "shares_card", "shares_email", "shares_device"
    )
