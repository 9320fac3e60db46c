"""The live table registry and helpers for starting streaming queries by table name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingest.event_intake import parse_and_materialize, rejected_lines
from tillhouse.models.events import visits
from tillhouse.sources import api
from tillhouse.sources.events import select_valid_events
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.scratch import short_lived_scratch
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import (
    abandoned_carts,
    customer_activity,
    orders,
    sessions,
    site_traffic,
)
from tillhouse.streaming.micro_batches import LiveTable, MicroBatch, timed_events

LIVE_TABLES = {
    live_table.name: live_table
    for live_table in (
        LiveTable(
            abandoned_carts.TABLE,
            LandingZone.event_stream,
            timed_events,
            abandoned_carts.apply_batch,
        ),
        LiveTable(
            customer_activity.TABLE,
            LandingZone.event_stream,
            timed_events,
            customer_activity.apply_batch,
        ),
        LiveTable(
            orders.TABLE,
            LandingZone.page_stream,
            api.ORDERS.own_pages,
            orders.apply_batch,
        ),
        LiveTable(
            sessions.TABLE, LandingZone.event_stream, timed_events, sessions.apply_batch
        ),
        LiveTable(
            site_traffic.TABLE,
            LandingZone.event_stream,
            visits,
            site_traffic.apply_batch,
        ),
    )
}

# Maximum files per micro-batch, which limits the work lost if a query stops while processing a backlog.
FILES_PER_BATCH = 1000


def rejects_table_name(name: str) -> str:
    """Return the name of the audit table that stores rejected event lines for the live table `name`."""
    return f"audit.rejected_{name.replace('.', '_')}_lines"


def start(
    warehouse: Warehouse,
    name: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the streaming query for the live table `name`, resuming from its checkpoint.

    The query triggers every `interval`, such as '5 minutes'. Without one, it processes all available files and stops.
    """
    live_table = LIVE_TABLES[name]
    source = live_table.source(warehouse.landing, files_per_batch)
    is_text_source = "line" in source.columns

    def process_batch(df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(warehouse.spark):
            if is_text_source:
                parsed, rejected = parse_and_materialize(df)
                if rejected:
                    MicroBatch(df, batch_id).append_once(
                        warehouse.table(rejects_table_name(name)),
                        rejected_lines(parsed),
                    )
                df = live_table.narrow(select_valid_events(parsed))
            live_table.apply_batch(warehouse, MicroBatch(df, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    stream_df = source if is_text_source else live_table.narrow(source)
    checkpoint = f"{warehouse.table(name).path}/checkpoint"
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )


def process_available_files(
    warehouse: Warehouse, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Process all files that have arrived since the last run and return the live table's rows."""
    start(warehouse, name, files_per_batch=files_per_batch).awaitTermination()
    return warehouse.read(name).drop("day")
