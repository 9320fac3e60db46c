"""Run the customer event and site traffic loads on a folder that may contain incomplete or unrelated files."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.ingest import customer_scan, traffic_scan
from tillhouse.ingest.customer_scan import ScanRun
from tillhouse.ingest.traffic_scan import TrafficRun
from tillhouse.operators.rows import create_literal_df
from tillhouse.session import run_concurrently
from tillhouse.sources.events import FILE_PATTERN, EventFiles, EventSource, file_date
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Report metric -> (source table, join key to the file list, expression to sum).
_FILE_METRICS = {
    "rejected_lines": (customer_scan.REJECTS, "file_name", "1"),
    "known_events": (customer_scan.EVENTS_TABLE, "file_date", "1"),
    "traffic_rows": (traffic_scan.TRAFFIC, "file_date", "1"),
    "sessions": (traffic_scan.TRAFFIC, "file_date", "sessions"),
}


def load_events(
    warehouse: Warehouse, source: EventSource
) -> tuple[ScanRun | None, TrafficRun | None]:
    """Run both event loads concurrently, since they share no tables, and return their run metrics."""
    loads = {
        "customers": partial(customer_scan.scan_customer_events, warehouse, source),
        "traffic": partial(traffic_scan.load_site_traffic, warehouse, source),
    }
    runs = run_concurrently(warehouse.spark, loads)
    return runs["customers"], runs["traffic"]


def read_common_cursor(warehouse: Warehouse) -> date | None:
    """Return the latest file date that both loads have processed."""
    cursors = (
        customer_scan.read_cursor(warehouse),
        traffic_scan.read_cursor(warehouse),
    )
    return None if None in cursors else min(cursors)


def load_folder(
    warehouse: Warehouse, folder: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Load the new export files in `folder` and return every file's status and metrics for this run.

    Files whose names match `pattern` are 'undated', 'already_scanned' or 'loaded'; the rest are 'ignored'.
    Loaded rows carry only a file date, so when files share a date their rows are attributed to the first one.
    """
    source = EventFiles(warehouse.spark, folder, pattern)
    cursor = read_common_cursor(warehouse)
    versions_before = {
        name: warehouse.table(name).current().number
        for name, _, _ in _FILE_METRICS.values()
    }
    if source.file_dates:
        load_events(warehouse, source)

    first_file_by_day = {file_date(name): name for name in reversed(source.names)}
    files = [{"file_name": name, "status": "ignored"} for name in source.ignored]
    for name in source.names:
        day = file_date(name)
        status = (
            "undated"
            if not day
            else "already_scanned" if cursor and day <= cursor else "loaded"
        )
        files.append(
            {
                "file_name": name,
                "status": status,
                "file_date": day if first_file_by_day[day] == name else None,
            }
        )
    if skipped := [
        file["file_name"] for file in files if file["status"] in ("ignored", "undated")
    ]:
        log.warning(
            "%s holds %d files that are no dated export, such as %s",
            folder,
            len(skipped),
            skipped[0],
        )

    report = create_literal_df(
        warehouse.spark, files, "file_name string, status string, file_date date"
    )
    for metric, (name, join_key, value_expr) in _FILE_METRICS.items():
        if warehouse.table(name).exists():
            new_rows = warehouse.table(name).written_after(versions_before[name])
            report = report.join(
                new_rows.groupBy(join_key).agg(expr(f"sum({value_expr}) AS {metric}")),
                join_key,
                "left",
            )
        else:
            report = report.withColumn(metric, expr("0L"))
    return report.select("file_name", "status", *_FILE_METRICS).fillna(0)
