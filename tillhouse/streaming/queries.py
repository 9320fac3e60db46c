"""Entry points that run a streaming query over all files in `data_dir` and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import (
    abandoned_carts,
    customer_activity,
    orders,
    sessions,
    site_traffic,
)
from tillhouse.streaming.streams import process_available_files


def stream_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact funnel counts per day, platform and medium, counting late events on their event date."""
    return process_available_files(
        Warehouse.scratch(spark, data_dir), site_traffic.TABLE
    )


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of events, views, cart additions, purchases and active days for each known customer."""
    return process_available_files(
        Warehouse.scratch(spark, data_dir), customer_activity.TABLE
    )


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest status and amounts, with their source page."""
    value_cols = (
        "clientid",
        "authorizeddate",
        "statusdescription",
        "totalvalue",
        "refundedat",
        "refundvalue",
    )
    latest_orders = process_available_files(
        Warehouse.scratch(spark, data_dir), orders.TABLE
    )
    return latest_orders.select(
        "orderid", *value_cols, "source_page_id", "records_seen"
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's sessions and the funnel stages they reached, using a 30-minute inactivity gap."""
    return process_available_files(Warehouse.scratch(spark, data_dir), sessions.TABLE)


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add-to-cart events with no purchase by the same visitor in the following 24 hours."""
    return process_available_files(
        Warehouse.scratch(spark, data_dir), abandoned_carts.TABLE
    )
