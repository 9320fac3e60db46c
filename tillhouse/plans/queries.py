"""Entry points that run each pipeline on `data_dir` in a scratch warehouse and return its results."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillhouse.ingest import api_loads, customer_scan
from tillhouse.operators.rows import create_literal_df
from tillhouse.periods import DEFAULT_AS_OF
from tillhouse.plans import build, catalog, gate, merge, refresh
from tillhouse.sources import api
from tillhouse.storage.warehouse import Warehouse


def build_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the ten staging views and thirteen marts, and return their row counts."""
    return build.build(Warehouse.scratch(spark, data_dir), as_of=as_of).summary()


def build_with_test_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run a quality-gated build and report which models passed, failed or were skipped.

    If `strict` is set, raise on check failures after writing the report.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    report = gate.build_gated(warehouse)
    if strict:
        report.raise_for_failures()
    return warehouse.read(gate.BUILD_STATUS_TABLE)


def event_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both event loads on the export and return their metrics as a single row."""
    warehouse = Warehouse.scratch(spark, data_dir)
    scan_stats, traffic_stats = refresh.load_events(
        warehouse, warehouse.landing.event_history()
    )
    return create_literal_df(
        spark,
        [
            {
                **asdict(scan_stats),
                **asdict(traffic_stats),
                "traffic_rows": traffic_stats.rows,
            }
        ],
        "days int, stored_events bigint, stored_customers bigint, engagement_rows bigint, "
        "traffic_rows bigint, sessions bigint, cart_sessions bigint, purchasing_sessions bigint",
    )


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Run all loads, the build and the checks, and return each table's row and failed check counts.

    If `strict` is set, raise on check failures after writing the report.
    """
    result = refresh.refresh(Warehouse.scratch(spark, data_dir), as_of)
    if strict:
        result.checks.raise_for_failures()
    return result.tables


def publish_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and publish before and after the API loads, and summarize each release from a separate session.

    This overwrites the views in `staging` and `marts`, so do not run it against a shared catalog.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    inventory_rows = []
    for release_no in (1, 2):
        if release_no == 2:
            api_loads.load_streams(warehouse, rewrite=True)
        build.build(warehouse, as_of=as_of)
        catalog.publish(warehouse)
        inventory_rows += [
            {"release_no": release_no, **stats}
            for stats in catalog.inventory(spark.newSession())
        ]
    return create_literal_df(
        spark,
        inventory_rows,
        "release_no int, layer string, model string, row_count bigint, amount double",
    )


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a loaded scratch warehouse to preview the data loss that a real reset would cause."""
    warehouse = Warehouse.scratch(spark, data_dir)
    history = warehouse.landing.event_history()
    if history.file_dates:
        refresh.load_events(warehouse, history)
    return refresh.reset_and_reload(warehouse, confirmed=True)


def _flag_touched_rows(
    warehouse: Warehouse, mart: str, affected_keys: dict[str, DataFrame]
) -> DataFrame:
    table = warehouse.table(f"marts.{mart}")
    if mart not in affected_keys:
        return table.read().withColumn("touched", lit(False))
    flags_df = affected_keys[mart].selectExpr(
        f"{table.layout.key} AS redone", "true AS touched"
    )
    flagged_df = table.read().join(
        flags_df, expr(f"{table.layout.key} <=> redone"), "left"
    )
    return flagged_df.drop("redone").fillna(False, "touched")


def _merge_order_fact(spark: SparkSession, data_dir: str, fact: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark, data_dir)
    build.build(warehouse, [fact])
    return _flag_touched_rows(warehouse, fact, merge.merge_orders(warehouse))


def merge_dim_customers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Merge new orders, profiles and event files into the customer dimension, and flag the affected customers."""
    warehouse = Warehouse.scratch(spark, data_dir)
    customer_scan.write_new_events(warehouse, warehouse.landing.event_history())
    build.build(warehouse, ["dim_customers"], as_of)
    api_loads.load_streams(warehouse, [api.ORDERS.name, api.PROFILES.name])
    customer_scan.write_new_events(warehouse, warehouse.landing.event_arrivals())
    return _flag_touched_rows(
        warehouse, "dim_customers", merge.merge_changes(warehouse)
    )


def merge_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order pages into the order fact table, and flag the upserted orders."""
    return _merge_order_fact(spark, data_dir, "fct_customer_orders")


def merge_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order pages into the order line fact table, and flag the lines of the upserted orders."""
    order_cols = ("order_id", "customer_id", "order_date", "order_status_id")
    line_cols = ("sku_id", "product_id", "quantity", "price", "line_amount")
    return _merge_order_fact(spark, data_dir, "fct_order_line").select(
        *order_cols, *line_cols, "touched"
    )
