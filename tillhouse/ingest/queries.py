"""Entry points that run each load on `data_dir` in a scratch warehouse and return its output."""

from __future__ import annotations

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, to_json

from tillhouse.functions.json_text import json_length
from tillhouse.ingest import (
    api_loads,
    customer_scan,
    endpoints,
    event_intake,
    schema_discovery,
    traffic_scan,
)
from tillhouse.models.events import site_traffic
from tillhouse.operators.rows import create_literal_df
from tillhouse.sources import api
from tillhouse.sources.events import parse_lines
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.warehouse import Warehouse


def _upsert(
    spark: SparkSession, data_dir: str, stream: api.Stream, **lengths: str
) -> DataFrame:
    """Load the stream and return its table with the `lengths` of JSON columns and each row's change type."""
    df = api_loads.load_stream(
        Warehouse.scratch(spark, data_dir), stream
    ).rows_with_change()
    length_columns = [
        json_length(column).alias(name) for name, column in lengths.items()
    ]
    return df.select(*stream.columns, *length_columns, "change")


def el_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order pages into the orders table and return every order with its change type."""
    return _upsert(spark, data_dir, api.ORDERS, item_count="items")


def el_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product pages into the catalogue and return every product with its change type."""
    return _upsert(spark, data_dir, api.PRODUCTS, sku_count="items")


def el_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the root categories and return each with its change type."""
    return _upsert(spark, data_dir, api.CATEGORIES, child_count="children")


def el_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the campaigns by name and return each with its change type."""
    return _upsert(spark, data_dir, api.PROMOTIONS, condition_count="conditionsids")


def el_affiliates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the affiliates and return each with its change type."""
    return _upsert(spark, data_dir, api.AFFILIATES)


def el_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the profile pages to the profiles table and return all rows, flagging the new ones."""
    load_result = api_loads.load_stream(
        Warehouse.scratch(spark, data_dir), api.PROFILES
    )
    profiles = load_result.table.read_marking_new(since=load_result.before)
    email_count = json_length("identity_emails").alias("email_count")
    return profiles.select(
        "load_seq", "loaded_at", *api.PROFILES.columns, email_count, "is_new"
    )


def el_all_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six streams and return the read, rejected and stored counts for each."""
    return api_loads.load_streams(Warehouse.scratch(spark, data_dir))


def el_new_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store's six streams using schema inference and return statistics for the inferred columns."""
    return endpoints.load_endpoints(
        Warehouse.scratch(spark, data_dir), endpoints.STORE_ENDPOINTS
    )


def rejected_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate every page and record that a load would reject, without loading anything."""
    pages = LandingZone(spark, data_dir).pages()
    rejected_dfs = [
        api.select_rejected_records(api.parse_pages(pages, stream)).selectExpr(
            f"'{name}' AS stream", "page_id", "position", "problem"
        )
        for name, stream in api.STREAMS.items()
    ]
    return reduce(DataFrame.union, rejected_dfs)


def infer_raw_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stream's flattened columns with their observed JSON types."""
    return schema_discovery.discover_fields(LandingZone(spark, data_dir).pages())


def scan_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse newly arrived event files into flat typed events, quarantining unreadable lines and undated files."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return event_intake.flatten_events(
        event_intake.ingest_lines(warehouse, warehouse.landing.event_arrivals().lines())
    )


def rejected_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines in newly arrived event files that a scan would quarantine, with the rejection reason."""
    return event_intake.rejected_lines(
        parse_lines(LandingZone(spark, data_dir).event_arrivals().lines())
    )


def event_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each newly arrived event file before it is loaded."""
    landing = LandingZone(spark, data_dir)
    scanned_through = max(landing.event_history().file_dates, default=None)
    return event_intake.audit_files(
        landing.event_arrivals().lines(), landing.table("raw_profiles"), scanned_through
    )


def customer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load known customers' events and return them with their items as JSON text."""
    warehouse = Warehouse.scratch(spark, data_dir)
    customer_scan.write_new_events(warehouse, warehouse.landing.event_history())
    item_columns = {
        "items": to_json("items", {"ignoreNullFields": "false"}),
        "item_count": array_size("items"),
    }
    return warehouse.read(customer_scan.EVENTS_TABLE).withColumns(item_columns)


def _build_scanned_warehouse(
    spark: SparkSession, data_dir: str, full_reload: bool = False
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    customer_scan.scan_customer_events(
        warehouse, warehouse.landing.event_history(), full_reload=full_reload
    )
    return warehouse


def load_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the event export and return one behaviour row per customer device."""
    return _build_scanned_warehouse(spark, data_dir).read(customer_scan.BEHAVIOR)


def load_promotion_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the event export and return each customer device's exposure to each campaign."""
    return _build_scanned_warehouse(spark, data_dir).read(customer_scan.ENGAGEMENT)


def reload_customer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full reload and count, per device, the events that daily scans would have missed."""
    warehouse = _build_scanned_warehouse(spark, data_dir, full_reload=True)
    return customer_scan.count_recovered_events(
        warehouse.read(customer_scan.EVENTS_TABLE), warehouse.read("raw.raw_profiles")
    )


def catch_up_customer_events(
    spark: SparkSession, data_dir: str, days_per_run: int = 5
) -> DataFrame:
    """Load the event history, then scan newly arrived files in batches and return each run's metrics."""
    warehouse = Warehouse.scratch(spark, data_dir)
    customer_scan.write_new_events(warehouse, warehouse.landing.event_history())
    runs = customer_scan.catch_up(
        warehouse, warehouse.landing.event_arrivals(), days_per_run
    )
    return create_literal_df(
        spark,
        [{"run_no": run_no, **asdict(run)} for run_no, run in enumerate(runs, start=1)],
        "run_no int, first_file_date date, cursor_date date, days int, "
        "matched_events bigint, stored_events bigint, stored_customers bigint",
    )


def load_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and visitors in each file of the event export."""
    warehouse = Warehouse.scratch(spark, data_dir)
    traffic_scan.load_site_traffic(warehouse, warehouse.landing.event_history())
    return warehouse.read(traffic_scan.TRAFFIC)


def catch_up_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build site traffic from the event history, append newly arrived files and flag the new rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    table = warehouse.table(traffic_scan.TRAFFIC)
    base_version = table.replace(site_traffic(warehouse.landing.event_history().read()))
    traffic_scan.extend_site_traffic(warehouse, warehouse.landing.event_arrivals())
    return table.read_marking_new(since=base_version)
