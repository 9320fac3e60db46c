"""End-to-end refresh from API pages and event files to validated marts, and reset of the API tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.ingest import api_loads, event_intake
from tillhouse.ingest.event_folder import load_events, read_common_cursor
from tillhouse.models.lineage import EVENT_TABLES, MODELS, RAW, table_name
from tillhouse.operators.rows import create_literal_df
from tillhouse.periods import DEFAULT_AS_OF
from tillhouse.plans.build import build
from tillhouse.plans.views import drop_staging_views
from tillhouse.quality.checks import CheckReport
from tillhouse.quality.suites import run_suite
from tillhouse.session import run_concurrently
from tillhouse.sources import api
from tillhouse.sources.events import ChainedEventSource, EventSource
from tillhouse.storage.table import TableVersion
from tillhouse.storage.warehouse import Warehouse

API_TABLES = [stream.table for stream in api.STREAMS.values()]


@dataclass(frozen=True)
class RefreshResult:
    """Per-table row counts and check results from a refresh."""

    tables: DataFrame
    checks: CheckReport


def refresh(warehouse: Warehouse, as_of: date = DEFAULT_AS_OF) -> RefreshResult:
    """Load the new API pages and event files, then rebuild and check every model.

    Profiles are loaded first because they are used to filter events. A failed load raises before anything is
    built. Every step is idempotent, so an interrupted refresh can be rerun without losing or duplicating rows.
    """
    spark = warehouse.spark
    ingest_jobs = {
        "pages": partial(api_loads.load_streams, warehouse, new_pages_only=True),
        "events": partial(_prepare_pending_events, warehouse),
    }
    load_events(warehouse, run_concurrently(spark, ingest_jobs)["events"])

    run = build(warehouse, as_of=as_of)
    results = run_concurrently(
        spark,
        {
            "checks": partial(run_suite, warehouse, "all", run.models),
            "rows": run.row_counts,
        },
    )
    row_counts = {
        name: warehouse.table(table_name(name)).count()
        for name in API_TABLES + EVENT_TABLES
    }
    rows = [
        {
            "layer": MODELS[name].layer if name in MODELS else RAW,
            "table_name": name,
            "row_count": row_count,
            "failed_checks": results["checks"].failed_checks(name),
        }
        for name, row_count in (row_counts | results["rows"]).items()
    ]
    schema = "layer string, table_name string, row_count bigint, failed_checks int"
    return RefreshResult(create_literal_df(spark, rows, schema), results["checks"])


def _prepare_pending_events(warehouse: Warehouse) -> EventSource:
    """Return a source over the export and newly arrived files, parsing pending data once for both event loads."""
    cursor = read_common_cursor(warehouse)
    history = event_intake.materialize_source_after(
        warehouse, warehouse.landing.event_history(), cursor
    )
    if not warehouse.landing.has("event_lines"):
        return history
    high_watermark = max(filter(None, [cursor, *history.file_dates]), default=None)
    return ChainedEventSource(
        history,
        event_intake.materialize_source_after(
            warehouse, warehouse.landing.event_arrivals(), high_watermark
        ),
    )


def reset_and_reload(warehouse: Warehouse, *, confirmed: bool = False) -> DataFrame:
    """Drop the six API tables and the staging views, then reload the tables from the API pages only.

    Event tables and their cursors are preserved because rescanning the export is expensive. Only this
    warehouse is modified, never the landing directory. Returns each raw table's row counts before and after
    the reset, and the number of keys lost.
    """
    if not confirmed:
        raise PermissionError(
            "a reset drops the API-loaded tables and has to be confirmed"
        )
    tables = {
        name: warehouse.table(table_name(name)) for name in API_TABLES + EVENT_TABLES
    }
    prev_versions = {name: table.current() for name, table in tables.items()}
    drop_staging_views(warehouse.spark)
    for name in API_TABLES:
        tables[name].drop()
    api_loads.load_streams(warehouse)

    summaries = run_concurrently(
        warehouse.spark,
        {
            name: partial(_summarize_reset, warehouse, name, prev_versions[name])
            for name in tables
        },
    )
    schema = "table_name string, action string, rows_before bigint, rows_after bigint, keys_lost bigint"
    return create_literal_df(warehouse.spark, summaries.values(), schema)


def _summarize_reset(warehouse: Warehouse, name: str, before: TableVersion) -> dict:
    table = warehouse.table(table_name(name))
    key_col = {
        stream.table: stream.key or "identity_cdpid" for stream in api.STREAMS.values()
    }.get(name)
    keys_lost = 0
    if key_col and before.schema:
        old_keys_df, new_keys_df = (
            df.select(key_col).dropna().distinct()
            for df in (table.read(before), table.read())
        )
        keys_lost = old_keys_df.join(new_keys_df, key_col, "left_anti").count()
    return {
        "table_name": name,
        "action": "reloaded" if key_col else "kept",
        "rows_before": table.count(before),
        "rows_after": table.count(),
        "keys_lost": keys_lost,
    }
