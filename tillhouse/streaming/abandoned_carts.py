"""Streaming detection of add-to-cart events with no purchase by the same visitor within 24 hours."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_add

from tillhouse.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.micro_batches import MicroBatch, expand_days

TABLE = "live.abandoned_carts"
_MARKERS_TABLE = "live.abandoned_carts_marks"


def apply_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Recompute abandoned carts for the days affected by a batch of `timed_events`.

    This covers each event's day, the previous day (where a late purchase may convert an abandoned cart), and
    any days whose 24-hour windows were still open. The current time is the maximum event time seen so far.
    """
    markers = warehouse.table(_MARKERS_TABLE)
    abandoned = warehouse.table(TABLE)
    batch_days = batch.append_once(markers, _extract_markers(batch.rows))
    if not batch.is_new_to(abandoned):
        return

    pending_days = {
        date.fromisoformat(day) for day in abandoned.state.get("newest_day", [])
    }
    days = expand_days(batch_days | pending_days, before=1)
    latest_day = sorted(markers.current().days)[-1:]
    now = markers.read(days=latest_day).select(F.max("last_micros")).scalar()
    state = {**batch.progress, "newest_day": [day.isoformat() for day in latest_day]}
    abandoned.replace_days(
        _find_abandoned_carts(
            markers.read(days=days), markers.read(days=expand_days(days, after=1)), now
        ),
        days,
        state,
    )


def _extract_markers(events: DataFrame) -> DataFrame:
    """Reduce events to the state needed to detect abandoned carts.

    Keep each distinct add-to-cart event, each visitor's first and last purchase time per day, and the
    first and last time of all other events per day.
    """
    kind_expr = "CASE event_name WHEN 'add_to_cart' THEN 'addition' WHEN 'purchase' THEN 'purchase' ELSE 'other' END"
    return (
        events.selectExpr("*", f"{kind_expr} AS kind", "unix_micros(at) AS micros")
        .groupBy(
            "day",
            "kind",
            expr("if(kind = 'other', NULL, user_pseudo_id) AS user_pseudo_id"),
            expr("if(kind = 'addition', at, NULL) AS added_at"),
        )
        .agg(
            F.min("micros").alias("first_micros"), F.max("micros").alias("last_micros")
        )
    )


def _find_abandoned_carts(
    markers: DataFrame, markers_with_lookahead: DataFrame, now: Column
) -> DataFrame:
    """Return the add-to-cart events in `markers` whose 24-hour window closed before `now` without a purchase.

    The window spans the rest of the event's day and the start of the next, so it is enough to check the
    last purchase on the same day and the first purchase on the next day.
    """
    purchases = (
        markers_with_lookahead.filter("kind = 'purchase'")
        .selectExpr(
            "user_pseudo_id",
            "stack(2, day, last_micros, NULL, day - 1, NULL, first_micros) AS (day, same_day, next_day)",
        )
        .groupBy("user_pseudo_id", "day")
        .agg(
            F.max("same_day").alias("last_same_day"),
            F.min("next_day").alias("first_next_day"),
        )
    )
    return (
        lookup_join(
            markers.filter("kind = 'addition'"), purchases, ["user_pseudo_id", "day"]
        )
        .withColumn(
            "deadline",
            try_add("first_micros", lit(SECONDS_PER_DAY * MICROS_PER_SECOND)),
        )
        .filter(col("deadline") < now)
        .filter(
            "(last_same_day >= first_micros OR first_next_day <= deadline) IS NOT TRUE"
        )
        .select("user_pseudo_id", "added_at", "day")
        .distinct()
    )
