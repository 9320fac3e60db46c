"""Streaming funnel counts that attribute late events to their event date without double-counting sessions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.functions.times import parse_compact_date
from tillhouse.models.events import TRAFFIC_GROUP_COLUMNS, count_traffic
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.micro_batches import MicroBatch

TABLE = "live.site_traffic"
_VISITS_TABLE = "live.site_traffic_visits"


def apply_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Store a batch of `visits`, then recompute traffic counts for the affected days.

    Distinct counts are not additive across batches, so session-level rows are retained.
    """
    visits = warehouse.table(_VISITS_TABLE)
    traffic = warehouse.table(TABLE)
    batch_visits = (
        batch.rows.groupBy(*TRAFFIC_GROUP_COLUMNS, "session_id", "user_pseudo_id")
        .agg(F.max("carted").alias("carted"), F.max("purchased").alias("purchased"))
        .withColumn("day", parse_compact_date("event_date"))
    )
    days = batch.append_once(visits, batch_visits)
    if batch.is_new_to(traffic):
        traffic.replace_days(
            count_traffic(visits.read(days=days), ["day", *TRAFFIC_GROUP_COLUMNS]),
            days,
            batch.progress,
        )
