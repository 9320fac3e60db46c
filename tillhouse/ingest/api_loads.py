"""Load API pages into the raw tables.

The API cannot filter by date, so every extract includes previously loaded records. Keyed streams are therefore
upserted, while profiles, which have no key, are appended once per page. In both cases a load commits its
rows and state atomically: an interrupted run leaves the table unchanged and is safe to retry.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, unix_seconds, when

from tillhouse.functions.times import parse_time
from tillhouse.operators.merging import latest_per_key, upsert_rows
from tillhouse.operators.ordering import running_totals
from tillhouse.operators.rows import create_literal_df
from tillhouse.session import run_concurrently
from tillhouse.sources import api
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.table import Table, TableVersion
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "stream string, pages bigint, rejected_pages bigint, records bigint, rejected_records bigint, "
    "rows_before bigint, rows_after bigint, bookmark timestamp"
)


@dataclass(frozen=True)
class ParsedBatch:
    """Materialized parsed pages and metrics for one stream. `bookmark` is in epoch seconds."""

    parsed: DataFrame
    pages: int
    rejected_pages: int
    records: int
    rejected_records: int
    last_page_id: int | None
    bookmark: int | None

    @property
    def has_rejects(self) -> bool:
        return bool(self.rejected_pages or self.rejected_records)


@dataclass(frozen=True)
class StreamLoadResult:
    """The batch read by a load, and the target table's versions before and after it."""

    stream: api.Stream
    delivery: ParsedBatch
    table: Table
    before: TableVersion
    after: TableVersion

    def summary(self) -> dict:
        batch = self.delivery
        return {
            "stream": self.stream.name,
            "pages": batch.pages,
            "rejected_pages": batch.rejected_pages,
            "records": batch.records,
            "rejected_records": batch.rejected_records,
            "rows_before": self.table.count(self.before),
            "rows_after": self.table.count(self.after),
            "bookmark": (
                None
                if batch.bookmark is None
                else datetime.fromtimestamp(batch.bookmark, UTC)
            ),
        }

    def rows_with_change(self) -> DataFrame:
        """Return a keyed table's rows after the load, with `change` set to 'inserted', 'replaced' or 'kept'."""
        key = self.stream.key
        existing = read_raw_table(self.table, self.stream, self.before)
        written = self.table.written_after(self.before.number, self.after)
        updates = written.join(
            existing.selectExpr(key, "'replaced' AS change"), key, "left"
        )
        return upsert_rows(
            existing.withColumn("change", lit("kept")),
            updates.fillna("inserted", "change"),
            key,
        )


def read_delivery(pages: DataFrame, stream: api.Stream) -> ParsedBatch:
    """Parse the stream's pages and materialize the result, since parsing is the expensive part of a load."""
    bookmark = (
        parse_time(stream.bookmark) if stream.bookmark else expr("timestamp(NULL)")
    )
    parsed, metrics = materialize_with_metrics(
        api.parse_pages(pages, stream),
        pages=expr("count_if(coalesce(position, 0) = 0)"),
        rejected_pages=expr(f"count_if(problem = '{api.UNREADABLE_PAGE}')"),
        records=count_if("is_record"),
        rejected_records=expr(f"count_if(problem = '{api.MISSING_KEY}')"),
        last_page_id=F.max("page_id"),
        bookmark=F.max(when(isnull("problem"), unix_seconds(bookmark))),
    )
    batch = ParsedBatch(parsed, **metrics)
    if batch.has_rejects:
        log.warning(
            "%s: rejected %d pages and %d records",
            stream.name,
            batch.rejected_pages,
            batch.rejected_records,
        )
    return batch


def load_stream(
    warehouse: Warehouse,
    stream: api.Stream,
    after_page: int | None = None,
    rewrite: bool = False,
) -> StreamLoadResult:
    """Load one stream's pages from the landing zone, optionally only those with an ID above `after_page`.

    An upsert writes only the incoming rows. With `rewrite` it rewrites the whole table, which is worthwhile
    before repeated reads. The table state tracks the last page ID and the stream's bookmark, which is never
    used for filtering. Rejected pages and records are written to `audit.rejected_<stream>`.
    """
    table = warehouse.table(f"raw.{stream.table}")
    previous_version = table.current()
    pages = warehouse.landing.pages()
    if after_page is not None:
        pages = pages.filter(col("page_id") > after_page)
    batch = read_delivery(pages, stream)

    # Write rejects first, because the next run may skip pages that the table state marks as loaded.
    rejects_table = warehouse.table(f"audit.rejected_{stream.name}")
    if batch.has_rejects or (after_page is None and rejects_table.exists()):
        write_rejects(
            rejects_table, api.select_rejected_records(batch.parsed), after_page
        )
    return StreamLoadResult(
        stream,
        batch,
        table,
        previous_version,
        _write_batch(table, stream, batch, rewrite),
    )


def write_rejects(table: Table, rejected: DataFrame, after_page: int | None) -> None:
    """Overwrite the rejects for page IDs above `after_page` (all pages if None), so that reruns are idempotent."""
    if after_page is not None and table.exists():
        rejected = rejected.union(table.read().filter(col("page_id") <= after_page))
    table.replace(rejected)


def load_streams(
    warehouse: Warehouse,
    names: Iterable[str] = api.STREAMS,
    new_pages_only: bool = False,
    rewrite: bool = False,
) -> DataFrame:
    """Load the named streams (all by default) concurrently and return one summary row per stream.

    If a stream fails, the others still finish and the exception is raised afterwards.
    """

    def load(name: str) -> dict:
        stream = api.STREAMS[name]
        last_page_id = warehouse.table(f"raw.{stream.table}").state.get("last_page_id")
        return load_stream(
            warehouse, stream, last_page_id if new_pages_only else None, rewrite
        ).summary()

    summaries = run_concurrently(
        warehouse.spark, {name: partial(load, name) for name in names}
    )
    return create_literal_df(warehouse.spark, summaries.values(), _SUMMARY_SCHEMA)


def read_raw_table(
    table: Table, stream: api.Stream, version: TableVersion | None = None
) -> DataFrame:
    """Read a stream's raw table, returning an empty DataFrame before its first load."""
    version = version or table.current()
    return (
        table.read(version)
        if version.schema
        else create_literal_df(table.spark, [], stream.table_schema)
    )


def _write_batch(
    table: Table, stream: api.Stream, batch: ParsedBatch, rewrite: bool
) -> TableVersion:
    state = dict(table.state)
    for name, batch_max in (
        ("last_page_id", batch.last_page_id),
        ("bookmark", batch.bookmark),
    ):
        if batch_max is not None:
            state[name] = max(batch_max, state.get(name, batch_max))
    if batch.records == batch.rejected_records and table.exists():
        return table.current() if state == table.state else table.save_state(state)
    if stream.key:
        return table.upsert(_get_latest_records(batch, stream), state, rewrite)
    return table.append(
        _get_new_records(batch, stream, read_raw_table(table, stream)), state
    )


def _get_latest_records(batch: ParsedBatch, stream: api.Stream) -> DataFrame:
    records = api.select_valid_records(batch.parsed)
    return latest_per_key(records, stream.key, ["page_id", "position"]).select(
        *stream.columns
    )


def _get_new_records(
    batch: ParsedBatch, stream: api.Stream, existing: DataFrame
) -> DataFrame:
    """Return records from pages not yet loaded, continuing `load_seq` from the existing maximum in arrival order."""
    records = api.select_valid_records(batch.parsed).withColumnRenamed(
        "page_id", "source_page_id"
    )
    if "source_page_id" in existing.columns:
        records = records.join(
            existing.select("source_page_id").distinct(), "source_page_id", "left_anti"
        )
    max_load_seq = existing.selectExpr("coalesce(max(load_seq), 0)").scalar()
    numbered = running_totals(
        records.withColumn("load", lit(0)),
        "load",
        ["source_page_id", "position"],
        lit(1),
    )
    return numbered.select(
        (max_load_seq + 1 + col("preceding")).alias("load_seq"),
        col("fetched_at").alias("loaded_at"),
        *stream.columns,
        "source_page_id",
    )
