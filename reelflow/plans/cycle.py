"""The whole workload in a row: purchases, playback requests, daily refresh and weekly delivery.

The jobs share one warehouse.  The raw tables are stored there first; from then on
each job reads every table as the jobs before it left it, and publishes its changes
before the next one starts.  A job that fails leaves the tables of the last one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ..session import brief_shuffles
from ..sources.schemas import SCHEMAS
from ..sources.snapshots import Warehouse
from ..sources.tables import Tables
from . import batches, daily, weekly


def stored_tables(t: Tables, warehouse: Warehouse) -> Tables:
    """The service tables with their current content in the warehouse; those never stored there stay as they are."""
    current = {name: warehouse.current(name, SCHEMAS[name]) for name in SCHEMAS}
    return t.replace(**{name: frame for name, frame in current.items() if frame is not None})


def operations_cycle(t: Tables, warehouse: Warehouse, as_of: str | dt.date = "2025-12-31", week: int = 1,
                     pick: str = "least") -> DataFrame:
    """Run every job once on what the jobs before it stored, and return the rows of the delivery plan.

    So routing sees the payments of the purchases just taken, recommendations cover
    the new accounts and count the films of routed requests as seen, and delivery is
    planned with these recommendations.  Rejected requests stay in
    ``purchase_decisions`` and ``routing_decisions`` with their status.
    Columns: kind, source_server, file_id, dest_server.
    """
    with brief_shuffles(t.spark):
        warehouse.commit({name: getattr(t, name) for name in SCHEMAS})
        batches.purchase_intake(stored_tables(t, warehouse), warehouse, as_of)
        batches.route_playback_requests(stored_tables(t, warehouse), warehouse, as_of)
        recommendations = daily.daily_refresh(stored_tables(t, warehouse), warehouse)
        return weekly.weekly_delivery(stored_tables(t, warehouse), warehouse, week, as_of, pick, recommendations)
