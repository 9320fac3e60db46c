"""Incremental load of known customers' events and the aggregate tables derived from them.

Reading the export is the expensive part, so each file is scanned once and only the events of devices that
are known at that time are kept. Progress is tracked in a separate cursor table, because a file may contain
no matching events. Customers imported later need a full reload to backfill their earlier events.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tillhouse.functions.times import utc_date
from tillhouse.ingest.event_intake import read_events_with_quarantine
from tillhouse.models import events
from tillhouse.operators.rows import create_literal_df
from tillhouse.session import run_concurrently
from tillhouse.sources.events import EventSource, file_dates_after, require_files
from tillhouse.storage.table import TableVersion
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

EVENTS_TABLE = "raw.customer_events"
CURSOR = "raw.customer_events_cursor"
BEHAVIOR = "raw.ga4_customer_behavior"
ENGAGEMENT = "raw.ga4_promotion_engagement"
REJECTS = "audit.rejected_customer_event_lines"


@dataclass(frozen=True)
class ScanRun:
    """Metrics for one scan run, including the table totals after it."""

    first_file_date: date
    cursor_date: date
    days: int
    matched_events: int
    stored_events: int
    stored_customers: int
    engagement_rows: int
    rejected_lines: int


def scan_customer_events(
    warehouse: Warehouse,
    source: EventSource,
    max_days: int | None = None,
    full_reload: bool = False,
) -> ScanRun | None:
    """Scan the files after the cursor, then rebuild the behaviour and engagement tables from `EVENTS_TABLE`.

    `max_days` limits a run to that many of the oldest new file dates; `full_reload` restarts from the first
    file. Returns None without writing if there are no new files. Unreadable lines are quarantined in `REJECTS`.

    The cursor is advanced last, so an interrupted run is retried in full. Retries are idempotent because
    writing a file date overwrites its existing rows.
    """
    require_files(source)
    cursor = None if full_reload else read_cursor(warehouse)
    days = file_dates_after(source, cursor, max_days)
    if not days:
        log.info("customer events are up to date through %s", cursor)
        return None
    if full_reload and read_cursor(warehouse):
        advance_cursor(warehouse, None)

    table = warehouse.table(EVENTS_TABLE)
    version, rejected_count = write_events(
        warehouse, source, days, start_over=cursor is None
    )
    counts = rebuild_aggregates(warehouse)
    advance_cursor(warehouse, days[-1])
    matched = table.count(version.last_write)
    total = table.count(version)
    log.info(
        "scanned %d days through %s and kept %d events", len(days), days[-1], matched
    )
    log.info(
        "%d stored events give %d customers and %d engagement rows",
        total,
        counts[BEHAVIOR],
        counts[ENGAGEMENT],
    )
    return ScanRun(
        days[0],
        days[-1],
        len(days),
        matched,
        total,
        counts[BEHAVIOR],
        counts[ENGAGEMENT],
        rejected_count,
    )


def catch_up(
    warehouse: Warehouse, source: EventSource, days_per_run: int
) -> Iterator[ScanRun]:
    """Scan in batches of at most `days_per_run` file dates until no new files remain."""
    while source.file_dates and (
        run := scan_customer_events(warehouse, source, days_per_run)
    ):
        yield run


def write_events(
    warehouse: Warehouse,
    source: EventSource,
    days: Sequence[date],
    start_over: bool = False,
) -> tuple[TableVersion, int]:
    """Write known customers' events for consecutive file dates, overwriting earlier loads of those dates.

    Returns the new table version and the number of quarantined lines.
    """
    events_df, rejected_count = read_events_with_quarantine(
        source, days, warehouse.table(REJECTS)
    )
    matched_df = events.customer_events(events_df, warehouse.read("raw.raw_profiles"))
    table = warehouse.table(EVENTS_TABLE)
    return (
        table.replace(matched_df)
        if start_over
        else table.replace_days(matched_df, days)
    ), rejected_count


def write_new_events(warehouse: Warehouse, source: EventSource) -> None:
    """Load the files after the cursor and advance it, for a warehouse without behaviour or engagement tables."""
    days = file_dates_after(source, read_cursor(warehouse))
    if days or not warehouse.table(EVENTS_TABLE).exists():
        write_events(warehouse, source, days)
        advance_cursor(warehouse, max(days, default=None))


def rebuild_aggregates(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild the behaviour and engagement tables from all stored events and return their row counts."""
    events_df = warehouse.read(EVENTS_TABLE)
    aggregates = {
        BEHAVIOR: events.customer_behavior,
        ENGAGEMENT: events.promotion_engagement,
    }

    def rebuild_table(name: str) -> int:
        table = warehouse.table(name)
        return table.count(table.replace(aggregates[name](events_df)))

    return run_concurrently(
        warehouse.spark, {name: partial(rebuild_table, name) for name in aggregates}
    )


def read_cursor(warehouse: Warehouse) -> date | None:
    """Return the last scanned file date, as recorded by the latest cursor row."""
    last_scanned = warehouse.table(CURSOR).state.get("last_scanned_date")
    return date.fromisoformat(last_scanned) if last_scanned else None


def advance_cursor(warehouse: Warehouse, day: date | None) -> None:
    """Append a cursor row and also save it as table state, so reading the cursor needs no Spark job."""
    cursor_table = warehouse.table(CURSOR)
    row = {
        "run_no": cursor_table.current().number + 1,
        "last_scanned_date": day and day.isoformat(),
    }
    cursor_table.append(
        create_literal_df(warehouse.spark, [row], "run_no int, last_scanned_date date"),
        state=row,
    )


def count_recovered_events(
    reloaded_df: DataFrame, raw_profiles: DataFrame
) -> DataFrame:
    """Count, per device, the events in `reloaded_df` that daily scans missed due to a late-arriving profile."""
    # Pre-aggregate to one row per device and day, so high-volume devices do not skew the join.
    daily_counts = reloaded_df.groupBy("user_pseudo_id", "file_date").agg(
        count("*").alias("events")
    )
    known_devices = events.get_known_devices(raw_profiles).withColumn(
        "known_since", utc_date("first_loaded_at")
    )
    return (
        daily_counts.join(known_devices, "user_pseudo_id")
        .withColumn("missed", expr("file_date < known_since"))
        .groupBy("user_pseudo_id", "known_since")
        .agg(
            expr("sum(if(missed, 0, events)) AS daily_events"),
            expr("sum(events) AS reloaded_events"),
            expr("sum(if(missed, events, 0)) AS recovered_events"),
            expr("min(file_date) FILTER (WHERE missed) AS first_recovered_date"),
        )
    )
