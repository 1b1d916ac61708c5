"""Versioned table snapshots with an all-or-nothing publish.

Parquet files cannot be updated in place, and overwriting a table that a
job is reading fails.  Each job run therefore writes every table it changes
to a new folder ``<root>/<table>/run=<run_id>`` and then publishes one
manifest, ``<root>/_manifests/run=<run_id>``, that names the new folders.
The manifest is an ordinary Spark write, so it becomes visible only when its
job commits: readers see either all tables of a run or none of them, and the
previous snapshots stay readable until then.  Nothing is ever deleted.

A snapshot either replaces a table or appends rows to it; the current
content of a table is its latest replacing snapshot plus every appended one
published after it, so an append never rewrites the rows already stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def new_run_id() -> str:
    """Sortable, unique id of a job run."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Snapshots of named tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifests(self) -> str:
        return f"{self.root}/_manifests"

    def stage(self, run_id: str, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new, not yet published snapshot of table ``name``."""
        path = f"{self.root}/{name}/run={run_id}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return path

    def publish(self, run_id: str, staged: dict[str, str], appended: tuple[str, ...] = (),
                bases: dict[str, str] | None = None) -> None:
        """Make the staged snapshots current, all together; tables in ``appended`` add rows.

        ``bases`` names the folder or file that holds the earlier rows of an
        appended table that was never published here; it is not copied.
        """
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(name, path, "replace", now) for name, path in (bases or {}).items() if not self.current_paths(name)]
        rows += [(name, path, "append" if name in appended else "replace", now) for name, path in sorted(staged.items())]
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
        manifest.write.mode("errorifexists").parquet(f"{self._manifests()}/run={run_id}")

    def commit(self, tables: dict[str, DataFrame], appended: tuple[str, ...] = (),
               run_id: str | None = None, bases: dict[str, str] | None = None) -> dict[str, DataFrame]:
        """Stage every table, publish them in one manifest, and return the written snapshots."""
        run_id = run_id or new_run_id()
        staged = {name: self.stage(run_id, name, df) for name, df in tables.items()}
        self.publish(run_id, staged, appended, bases)
        return {name: self.spark.read.parquet(path) for name, path in staged.items()}

    def current_paths(self, name: str) -> list[str]:
        """Folders making up the current content of ``name`` (empty when never published)."""
        try:
            manifests = self.spark.read.schema(
                T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("run", T.StringType())])
            ).parquet(self._manifests())
        except AnalysisException:
            return []
        # The manifest of a table holds one small row per published run.
        rows = manifests.where(F.col("table_name") == name).select("run", "path", "mode").collect()
        # Within a run the base of a table comes before what is appended to it.
        rows.sort(key=lambda r: (r["run"], r["mode"] != "replace"))
        paths: list[str] = []
        for r in rows:
            paths = [r["path"]] if r["mode"] == "replace" else paths + [r["path"]]
        return paths

    def current(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The current content of ``name``, or None when it was never published."""
        paths = self.current_paths(name)
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)
