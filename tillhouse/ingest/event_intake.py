"""Parse new event files line by line and quarantine the rejected lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from tillhouse.functions.times import parse_compact_date
from tillhouse.models.events import get_known_devices
from tillhouse.periods import Period, filter_by_period
from tillhouse.sources.events import (
    ACCEPTED,
    BLANK,
    UNREADABLE,
    EventArchive,
    EventFiles,
    EventLines,
    EventSource,
    select_valid_events,
    parse_lines,
    session_id,
)
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_LINES = "audit.rejected_event_lines"

_IS_REJECTED = f"file_date IS NULL OR outcome = '{UNREADABLE}'"


def parse_and_materialize(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized `parse_lines` output and the reject count; only rejected lines keep their raw text."""
    parsed_df = parse_lines(lines).withColumn(
        "line", expr(f"if({_IS_REJECTED}, line, NULL)")
    )
    materialized_df, metrics = materialize_with_metrics(
        parsed_df, rejected=count("line")
    )
    return materialized_df, metrics["rejected"]


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse `lines` once and return the valid events, quarantining rejected lines in `REJECTED_LINES`."""
    parsed_df, rejected_count = parse_and_materialize(lines)
    if rejected_count or not warehouse.table(REJECTED_LINES).exists():
        _quarantine_rejects(warehouse.table(REJECTED_LINES), parsed_df, days=[])
    return select_valid_events(parsed_df)


def read_events_with_quarantine(
    source: EventSource, days: Sequence[date], rejects_table: Table
) -> tuple[DataFrame, int]:
    """Return the events for consecutive file dates and the number of unreadable lines.

    Unreadable lines overwrite the rows for these dates in `rejects_table`, so reruns create no duplicates.
    """
    period = Period(days[0], days[-1]) if days else None
    parsed_dfs: list[DataFrame] = []

    def parse(lines: DataFrame) -> DataFrame:
        parsed_dfs.append(
            filter_by_period(parse_and_materialize(lines)[0], "file_date", period)
        )
        return parsed_dfs[-1]

    events = source.read(period, parse)
    return events, (
        _quarantine_rejects(
            rejects_table, reduce(DataFrame.unionByName, parsed_dfs), days
        )
        if parsed_dfs
        else 0
    )


def _quarantine_rejects(
    rejects_table: Table, parsed_df: DataFrame, days: Sequence[date]
) -> int:
    rejected_count = rejects_table.count(
        rejects_table.replace_days(rejected_lines(parsed_df), days).last_write
    )
    if rejected_count:
        log.warning(
            "set aside %d event lines in %s", rejected_count, rejects_table.path
        )
    return rejected_count


def materialize_source_after(
    warehouse: Warehouse, source: EventSource, cursor: date | None
) -> EventSource:
    """Return a version of `source` whose files after `cursor` can be read repeatedly without reparsing."""
    if isinstance(source, EventFiles | EventLines):
        return EventArchive(
            ingest_lines(warehouse, source.lines(after=cursor)), source.file_dates
        )
    return source


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return unreadable lines and all lines from undated files, with their raw text."""
    problem_expr = "if(file_date IS NULL, 'undated_file', 'unreadable_line') AS problem"
    return parsed_df.filter(_IS_REJECTED).selectExpr(
        "file_name", "file_date", problem_expr, "line"
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten events into typed columns, preserving nulls and microsecond timestamp precision."""
    return events.withColumn("session_id", session_id()).selectExpr(
        "file_date",
        "event_date",
        "timestamp_micros(event_timestamp) AS event_time",
        "event_name",
        "user_pseudo_id",
        "platform",
        "geo.country AS geo_country",
        "geo.region AS geo_region",
        "geo.city AS geo_city",
        "device.category AS device_category",
        "traffic_source.name AS source_name",
        "traffic_source.medium AS medium",
        "session_id",
        "coalesce(array_size(items), 0) AS item_count",
    )


def audit_files(
    lines: DataFrame, raw_profiles: DataFrame, scanned_through: date | None
) -> DataFrame:
    """Return one row per file with line counts by outcome, known-customer and late event counts, and scan status."""
    outcomes = {"blank_lines": BLANK, "events": ACCEPTED, "rejected_lines": UNREADABLE}
    # Pre-aggregate to one row per device and file, so high-volume devices do not skew the join.
    device_counts = (
        parse_lines(lines)
        .groupBy("file_name", "file_date", "event.user_pseudo_id")
        .agg(
            count("*").alias("lines"),
            *[
                expr(f"count_if(outcome = '{outcome}') AS {name}")
                for name, outcome in outcomes.items()
            ],
            count_if(parse_compact_date("event.event_date") < col("file_date")).alias(
                "late_events"
            ),
        )
    )
    known_devices = get_known_devices(raw_profiles).selectExpr(
        "user_pseudo_id", "true AS is_known"
    )
    status = (
        when(isnull("file_date"), "undated")
        .when(col("file_date") <= lit(scanned_through), "already_scanned")
        .otherwise("pending")
    )
    return (
        device_counts.join(known_devices, "user_pseudo_id", "left")
        .groupBy("file_name", "file_date")
        .agg(
            *[F.sum(name).alias(name) for name in ("lines", *outcomes)],
            expr("sum(if(is_known, events, 0)) AS known_events"),
            count("is_known").alias("known_customers"),
            F.sum("late_events").alias("late_events"),
        )
        .withColumn("status", status)
    )
