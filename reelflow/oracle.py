"""Reference SQL of the queries, for checking the Spark plans against an independent engine.

Each ``<query>.sql`` file beside the code of its query states, in plain and
unoptimised DuckDB SQL over the tables registered as views under their
names, what the query returns with its default parameters.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("reelflow.operators", "reelflow.plans", "reelflow.streaming")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has reference SQL."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
