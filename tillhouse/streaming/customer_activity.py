"""Streaming activity counters for known customers, with re-exported events deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from tillhouse.functions.times import utc_date
from tillhouse.models.events import filter_to_known_devices
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.micro_batches import MicroBatch

TABLE = "live.customer_activity"
_SEEN_EVENTS_TABLE = "live.customer_activity_events"

_COUNTED_EVENTS = {
    "item_views": "view_item",
    "cart_adds": "add_to_cart",
    "purchases": "purchase",
}


def apply_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Deduplicate a batch of `timed_events` against earlier batches and increment each customer's counters."""
    seen_events = warehouse.table(_SEEN_EVENTS_TABLE)
    activity = warehouse.table(TABLE)
    batch_events = filter_to_known_devices(
        batch.rows, warehouse.read("raw.raw_profiles")
    ).distinct()
    days = batch.append_once(
        seen_events, batch_events.withColumn("batch", lit(batch.number).cast("bigint"))
    )
    if batch.is_new_to(activity):
        increments = _compute_daily_increments(
            seen_events.read(days=days), batch.number
        )
        activity.upsert(activity.layout.combine(increments), batch.progress)


def _compute_daily_increments(seen_events: DataFrame, batch_id: int) -> DataFrame:
    """Compute increments per customer and day. A day adds to `active_days` only if all its events are new."""
    return (
        seen_events.groupBy("user_pseudo_id", "at", "event_name")
        .agg((F.min("batch") == batch_id).alias("is_new"))
        .groupBy("user_pseudo_id", utc_date("at").alias("day"))
        .agg(
            count_if("is_new").alias("events"),
            *[
                expr(f"count_if(is_new AND event_name = '{event_name}') AS {counter}")
                for counter, event_name in _COUNTED_EVENTS.items()
            ],
            expr("bigint(every(is_new)) AS active_days"),
            F.min("at").alias("first_seen_at"),
            F.max("at").alias("last_seen_at"),
        )
        .filter("events > 0")
        .drop("day")
    )
