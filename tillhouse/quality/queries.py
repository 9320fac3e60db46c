"""Entry points for running check suites and diagnostics on the raw tables in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.lineage import Models
from tillhouse.periods import DEFAULT_AS_OF
from tillhouse.quality import diagnostics, freshness, suites
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.warehouse import Warehouse


def _run_suite_report(
    spark: SparkSession, data_dir: str, suite: str, strict: bool
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, data_dir)
    report = suites.run_suite(warehouse, suite)
    if strict:
        report.raise_for_failures()
    return warehouse.read(suites.report_table_name(suite))


def check_staging(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate staging model keys. If `strict`, raise on failure after writing the report."""
    return _run_suite_report(spark, data_dir, "staging", strict)


def check_dimensions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the keys of all ten dimensions. If `strict`, raise on failure after writing the report."""
    return _run_suite_report(spark, data_dir, "dimensions", strict)


def check_facts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Validate fact tables against their dimensions. If `strict`, raise on failure after writing the report."""
    return _run_suite_report(spark, data_dir, "facts", strict)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose total doesn't match the sum of their items, shipping and tax."""
    return diagnostics.unreconciled_orders(
        LandingZone(spark, data_dir).table("raw_orders")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer, coupon, affiliate, SKU and category keys in orders that have no matching dimension row."""
    models = Models.over(spark, data_dir)
    models["dim_customers"] = models["raw_profiles"].selectExpr(
        "identity_cdpid AS customer_id"
    )
    return diagnostics.orphan_keys(models)


def purchase_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match purchase events to orders to find discrepancies between the traffic funnel and sales metrics."""
    models = Models.over(spark, data_dir)
    return diagnostics.reconcile_purchases(
        models["web_events"], models["fct_customer_orders"]
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the timestamp and age in days of each raw source's latest stored record and latest readable input."""
    return freshness.compute_source_freshness(Models.over(spark, data_dir, as_of))


def event_export_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates whose event export file is missing or has an unusually low event count."""
    return diagnostics.export_health(LandingZone(spark, data_dir).all_events().read())
