"""Data quality check suites for staging models, dimensions and fact tables."""

from __future__ import annotations

import logging
from functools import partial

from tillhouse.models.lineage import Models, upstream
from tillhouse.quality.checks import (
    Check,
    CheckReport,
    evaluate,
    key,
    foreign_key,
    not_null,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_CHECKS = [
    *key("stg_affiliates", "affiliate_id"),
    *key("stg_categories", "category_id"),
    *key("stg_cdp_customer_profiles", "customer_id"),
    *not_null("stg_customer_order_items", "order_id"),
    *foreign_key("stg_customer_order_items", "order_id", "stg_customer_orders"),
    *key("stg_customer_orders", "order_id"),
    *not_null("stg_customer_orders", "customer_id"),
    *foreign_key("stg_customer_orders", "customer_id", "stg_cdp_customer_profiles"),
    *foreign_key("stg_customer_orders", "affiliate_id", "stg_affiliates"),
    *not_null("stg_customer_refunds", "order_id"),
    *foreign_key("stg_customer_refunds", "order_id", "stg_customer_orders"),
    *key("stg_ga4_customer_behavior", "user_pseudo_id"),
    *not_null("stg_ga4_site_traffic", "traffic_date", "sessions", "cart_sessions"),
    *key("stg_products", "product_id"),
    *key("stg_promotions", "promotion_name"),
    *key("stg_promotions", "utm_campaign"),
]

DIMENSION_CHECKS = [
    *key("dim_affiliates", "affiliate_id"),
    *not_null("dim_affiliates", "value_accumulated"),
    *key("dim_brands", "brand_id"),
    *key("dim_categories", "category_id"),
    *key("dim_channel", "channel_id"),
    *key("dim_customers", "customer_id"),
    *not_null("dim_customers", "total_revenue"),
    *key("dim_date", "order_date"),
    *key("dim_order_status", "order_status_id"),
    *not_null("dim_order_status", "status_name"),
    *key("dim_payment_methods", "payment_method_id"),
    *not_null("dim_payment_methods", "payment_method_name"),
    *key("dim_products", "sku_id"),
    *not_null("dim_products", "product_id"),
    *key("dim_promotions", "promotion_id"),
]


def _order_foreign_key_checks(fact: str) -> list[Check]:
    """Build the foreign key checks shared by both order facts. Only the promotion and affiliate keys are nullable."""
    return [
        *not_null(
            fact,
            "customer_id",
            "payment_method_id",
            "order_status_id",
            "channel_id",
            "order_date",
        ),
        *foreign_key(fact, "customer_id", "dim_customers"),
        *foreign_key(fact, "payment_method_id", "dim_payment_methods"),
        *foreign_key(fact, "order_status_id", "dim_order_status"),
        *foreign_key(fact, "channel_id", "dim_channel"),
        *foreign_key(fact, "order_date", "dim_date"),
        *foreign_key(fact, "promotion_id", "dim_promotions"),
        *foreign_key(fact, "affiliate_id", "dim_affiliates"),
    ]


FACT_CHECKS = [
    *key("fct_customer_orders", "order_id"),
    *_order_foreign_key_checks("fct_customer_orders"),
    *_order_foreign_key_checks("fct_order_line"),
    *not_null("fct_order_line", "sku_id"),
    *foreign_key("fct_order_line", "sku_id", "dim_products"),
    *foreign_key("fct_order_line", "product_id", "dim_products"),
    *foreign_key("fct_order_line", "category_id", "dim_categories"),
    *foreign_key("fct_order_line", "brand_id", "dim_brands"),
    *not_null(
        "fct_site_traffic",
        "traffic_date",
        "sessions",
        "cart_sessions",
        "purchasing_sessions",
    ),
    *foreign_key("fct_site_traffic", "traffic_date", "dim_date", "order_date"),
    *foreign_key("fct_site_traffic", "channel_id", "dim_channel"),
]

SUITES = {
    "staging": STAGING_CHECKS,
    "dimensions": DIMENSION_CHECKS,
    "facts": FACT_CHECKS,
    "all": STAGING_CHECKS + DIMENSION_CHECKS + FACT_CHECKS,
}


def report_table_name(suite: str) -> str:
    return f"audit.checks_{suite}"


def run_suite(
    warehouse: Warehouse, suite: str = "all", models: Models | None = None
) -> CheckReport:
    """Run all checks in a suite and write the report, even if checks fail.

    Existing marts are checked as stored, and missing ones are computed on the fly. The caller is responsible
    for handling failures, usually with `raise_for_failures`.
    """
    report = evaluate(
        SUITES[suite], models or _materialize_shared_inputs(warehouse, SUITES[suite])
    )
    write_check_report(warehouse, suite, report)
    return report


def _materialize_shared_inputs(warehouse: Warehouse, checks: list[Check]) -> Models:
    """Return models with the staging inputs of unbuilt facts materialized, since their dimensions reuse them."""
    models = Models.of(warehouse)
    facts = {check.model for check in checks if check in FACT_CHECKS}
    unbuilt_facts = [name for name in facts if not models.stored_version(name)]
    shared_inputs = {"stg_customer_orders", "stg_ga4_site_traffic"} & set().union(
        *map(upstream, unbuilt_facts)
    )
    materialized = run_concurrently(
        warehouse.spark,
        {name: partial(materialize, models[name]) for name in shared_inputs},
    )
    for name, df in materialized.items():
        models[name] = df
    return models


def write_check_report(warehouse: Warehouse, suite: str, report: CheckReport) -> None:
    warehouse.table(report_table_name(suite)).replace(
        report.to_frame(warehouse.spark), {"passed": not report.failed}
    )
    if report.failed:
        log.warning(
            "%d of %d checks failed; see %s",
            len(report.failed),
            len(report.failures),
            report_table_name(suite),
        )
