"""A live orders table, fed by API pages that may be processed in any order."""

from __future__ import annotations

from tillhouse.ingest.api_loads import read_delivery, read_raw_table
from tillhouse.sources import api
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.micro_batches import MicroBatch

TABLE = "live.orders"
REJECTS_TABLE = "audit.rejected_live_orders"


def apply_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Upsert the batch's orders into a table initialized from the raw orders.

    Each row stores its source page and position, which determine the latest record on read or compaction.
    A batch therefore needs no lookup of existing orders, and a late page cannot restore a stale status.
    """
    orders = warehouse.table(TABLE)
    if not batch.is_new_to(orders):
        return
    if not orders.exists():
        metadata_cols = (
            "bigint(NULL) AS source_page_id",
            "int(NULL) AS source_position",
            "0L AS records_seen",
        )
        orders.replace(
            read_raw_table(warehouse.table("raw.raw_orders"), api.ORDERS).selectExpr(
                "*", *metadata_cols
            )
        )

    delivery = read_delivery(batch.rows, api.ORDERS)
    if delivery.has_rejects:
        batch.append_once(
            warehouse.table(REJECTS_TABLE), api.select_rejected_records(delivery.parsed)
        )
    records = api.select_valid_records(delivery.parsed).selectExpr(
        *api.ORDERS.columns,
        "page_id AS source_page_id",
        "position AS source_position",
        "1L AS records_seen",
    )
    orders.upsert(orders.layout.combine(records), batch.progress)
