"""Incremental load of site traffic.

Every file with events produces rows in the traffic table, so no separate cursor table is needed. Each run
appends all its files atomically: after an interruption, either all of them are committed or none are.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from tillhouse.functions.times import format_compact_date
from tillhouse.ingest.event_intake import read_events_with_quarantine
from tillhouse.models.events import site_traffic
from tillhouse.sources.events import EventSource, file_dates_after, require_files
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAFFIC = "raw.ga4_site_traffic"
REJECTS = "audit.rejected_traffic_lines"


@dataclass(frozen=True)
class TrafficRun:
    """Metrics for one run: file dates loaded, table totals after the run and lines quarantined in `REJECTS`."""

    days: int
    rows: int
    sessions: int
    cart_sessions: int
    purchasing_sessions: int
    rejected_lines: int = 0


def load_site_traffic(
    warehouse: Warehouse,
    source: EventSource,
    max_days: int | None = None,
    full_reload: bool = False,
) -> TrafficRun | None:
    """Aggregate and append the files dated after the cursor; return None if there are no new files.

    `max_days` limits a run to that many of the oldest new file dates; `full_reload` restarts from the
    first file.
    """
    require_files(source)
    cursor = None if full_reload else read_cursor(warehouse)
    return _load(
        warehouse,
        source,
        file_dates_after(source, cursor, max_days),
        start_over=full_reload,
    )


def extend_site_traffic(warehouse: Warehouse, source: EventSource) -> TrafficRun | None:
    """Aggregate and append the files dated after the table's maximum `event_date`, compared as strings.

    Use this to resume from a table populated by another process. Files up to the cursor are skipped
    even if they contain no events for their own date, so reruns are idempotent.
    """
    last_event_date = _column_max(warehouse.table(TRAFFIC), "event_date") or ""
    pending_days = file_dates_after(source, read_cursor(warehouse))
    days = [day for day in pending_days if format_compact_date(day) > last_event_date]
    return _load(warehouse, source, days, start_over=False)


def read_cursor(warehouse: Warehouse) -> date | None:
    """Return the date of the last file loaded into the traffic table."""
    table = warehouse.table(TRAFFIC)
    return _last_loaded_date(table) or _column_max(table, "file_date")


def _last_loaded_date(table: Table) -> date | None:
    """Return the last loaded file date from the table state, since a file without events produces no rows."""
    last_file_date = table.state.get("last_file_date")
    return date.fromisoformat(last_file_date) if last_file_date else None


def _column_max(table: Table, column: str):
    return (
        table.read().selectExpr(f"max({column})").first()[0] if table.exists() else None
    )


def _load(
    warehouse: Warehouse, source: EventSource, days: Sequence[date], start_over: bool
) -> TrafficRun | None:
    if not days:
        log.info("site traffic is up to date")
        return None
    table = warehouse.table(TRAFFIC)
    events, rejected_count = read_events_with_quarantine(
        source, days, warehouse.table(REJECTS)
    )
    write = table.replace if start_over else table.append
    version = write(site_traffic(events), {"last_file_date": str(days[-1])})
    sum_exprs = [
        f"coalesce(sum({name}), 0)"
        for name in ("sessions", "cart_sessions", "purchasing_sessions")
    ]
    run = TrafficRun(
        len(days),
        *table.read(version).selectExpr("count(*)", *sum_exprs).first(),
        rejected_count,
    )
    log.info("loaded site traffic: %s", run)
    return run
