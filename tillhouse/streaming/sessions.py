"""Streaming sessionization: a visitor starts a new session after more than 30 minutes of inactivity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_if, expr, lit, try_add, unix_micros

from tillhouse.functions.times import MICROS_PER_SECOND
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.micro_batches import MicroBatch, partition_day, expand_days

TABLE = "live.sessions"
GAP_SECONDS = 30 * 60


def apply_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Merge a batch of `timed_events` into the affected sessions. A late event may merge two existing sessions.

    A visitor's events in the same 30-minute tumbling window always share a session. Pre-aggregating them into
    one fragment leaves at most 48 rows per visitor and day to sort. Sessions are stored by their end date.
    """
    sessions = warehouse.table(TABLE)
    if not batch.is_new_to(sessions):
        return
    event_fragments = batch.rows.selectExpr(
        "user_pseudo_id",
        f"floor(unix_seconds(at) / {GAP_SECONDS}) AS session",
        "at AS started_at",
        "at AS ended_at",
        "1L AS events",
        "event_name <=> 'add_to_cart' AS has_cart",
        "event_name <=> 'purchase' AS has_purchase",
    )
    fragments = _aggregate_fragments(event_fragments)
    days = set()
    if sessions.exists():
        fragments, metrics = materialize_with_metrics(
            fragments, days=collect_set(expr("string(day)"))
        )
        days = _find_affected_days(
            sessions, {date.fromisoformat(day) for day in metrics["days"]}
        )
        fragments = fragments.unionByName(sessions.read(days=days))
    sessions.replace_days(_merge_session_fragments(fragments), days, batch.progress)


def _find_affected_days(sessions: Table, event_days: set[date]) -> set[date]:
    """Return the end dates of stored sessions that events on `event_days` could fall within or extend."""
    search_days = expand_days(event_days, before=1, after=1)
    earliest = min(search_days, default=date.max)
    candidates = sessions.read(
        days=[day for day in sessions.current().days if day >= earliest]
    )
    spans = (
        candidates.groupBy("day")
        .agg(F.min("started_at").alias("start"))
        .select(partition_day("start"), "day")
    )
    return {
        end
        for start, end in spans.collect()
        if any(start <= day <= end for day in search_days)
    }


def _merge_session_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each visitor's fragments that overlap or are at most `GAP_SECONDS` apart."""
    window = Window.partitionBy("user_pseudo_id").orderBy("started_at")
    max_prior_end = F.max(unix_micros("ended_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = unix_micros("started_at") > try_add(
        max_prior_end, lit(GAP_SECONDS * MICROS_PER_SECOND)
    )
    flagged = fragments.withColumn("after_gap", exceeds_gap)
    return _aggregate_fragments(
        flagged.withColumn("session", count_if("after_gap").over(window))
    )


def _aggregate_fragments(fragments: DataFrame) -> DataFrame:
    """Aggregate fragments into one row per visitor and `session`."""
    return (
        fragments.groupBy("user_pseudo_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.max("has_cart").alias("has_cart"),
            F.max("has_purchase").alias("has_purchase"),
        )
        .drop("session")
        .withColumn("day", partition_day("ended_at"))
    )
