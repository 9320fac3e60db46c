"""Entry points that compute each model from the raw tables in `data_dir` in a single call.

Staging models are published as views. Marts are written to a scratch warehouse and read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.lineage import Models
from tillhouse.periods import DEFAULT_AS_OF
from tillhouse.plans.build import build
from tillhouse.plans.views import publish_view
from tillhouse.storage.warehouse import Warehouse


def _build_mart(
    spark: SparkSession, data_dir: str, name: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    return build(Warehouse.scratch(spark, data_dir), [name], as_of).models[name]


def stg_affiliates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affiliates with business column names."""
    return publish_view(Models.over(spark, data_dir), "stg_affiliates")


def stg_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three levels of the category tree, flattened into rows."""
    return publish_view(Models.over(spark, data_dir), "stg_categories")


def stg_cdp_customer_profiles(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's latest profile, with primary email, verification flags and age."""
    return publish_view(
        Models.over(spark, data_dir, as_of), "stg_cdp_customer_profiles"
    )


def stg_customer_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order item."""
    return publish_view(Models.over(spark, data_dir), "stg_customer_order_items")


def stg_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with business column names and a parsed purchase timestamp."""
    return publish_view(Models.over(spark, data_dir), "stg_customer_orders")


def stg_customer_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund timestamp and amount for each refunded order."""
    return publish_view(Models.over(spark, data_dir), "stg_customer_refunds")


def stg_ga4_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return browsing behaviour per customer device."""
    return publish_view(Models.over(spark, data_dir), "stg_ga4_customer_behavior")


def stg_ga4_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic counts per event file, with date, sales channel and medium."""
    return publish_view(Models.over(spark, data_dir), "stg_ga4_site_traffic")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parent products with business column names and a parsed category ID."""
    return publish_view(Models.over(spark, data_dir), "stg_products")


def stg_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns with business column names and a parsed modification timestamp."""
    return publish_view(Models.over(spark, data_dir), "stg_promotions")


def customer_order_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each buyer's recency, frequency, revenue and refunds."""
    return Models.over(spark, data_dir, as_of)["customer_order_summary"]


def customer_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's favourite category and brand by units purchased."""
    return Models.over(spark, data_dir)["customer_favorites"]


def dim_affiliates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the affiliate dimension with attributed revenue."""
    return _build_mart(spark, data_dir, "dim_affiliates")


def dim_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the brand dimension from the product catalogue."""
    return _build_mart(spark, data_dir, "dim_brands")


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension with each category's parent and level."""
    return _build_mart(spark, data_dir, "dim_categories")


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales channel dimension from orders."""
    return _build_mart(spark, data_dir, "dim_channel")


def dim_customers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the customer dimension with consents, browsing, purchases and favourites, excluding PII."""
    return _build_mart(spark, data_dir, "dim_customers", as_of)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering all order and traffic dates."""
    return _build_mart(spark, data_dir, "dim_date")


def dim_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order status dimension from orders."""
    return _build_mart(spark, data_dir, "dim_order_status")


def dim_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment method dimension from orders."""
    return _build_mart(spark, data_dir, "dim_payment_methods")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension at SKU grain."""
    return _build_mart(spark, data_dir, "dim_products")


def dim_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the promotion dimension keyed by slug, reporting unparseable modification timestamps as errors."""
    return _build_mart(spark, data_dir, "dim_promotions")


def fct_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table with amounts and dimension keys."""
    return _build_mart(spark, data_dir, "fct_customer_orders")


def fct_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table with amounts, product keys and order keys."""
    return _build_mart(spark, data_dir, "fct_order_line")


def fct_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic fact table with the daily session funnel per channel and medium."""
    return _build_mart(spark, data_dir, "fct_site_traffic")
