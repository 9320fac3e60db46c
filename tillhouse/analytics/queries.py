"""Entry points that run each analytics query against the raw tables in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    catalogue,
    customers,
    estimates,
    marketing,
    order_history,
)
from tillhouse.models.lineage import Models
from tillhouse.periods import DEFAULT_AS_OF
from tillhouse.sources.landing import LandingZone


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history, with validity intervals, from its stored row and all API pages."""
    landing = LandingZone(spark, data_dir)
    return order_history.status_history(landing.table("raw_orders"), landing.pages())


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's exposure among known customers and metrics for the orders that used its coupon."""
    models = Models.over(spark, data_dir)
    return marketing.promotion_performance(
        models["dim_promotions"],
        models["ga4_promotion_engagement"],
        models["fct_customer_orders"],
        models["customer_devices"],
    )


def affiliate_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each affiliate's monthly commission."""
    models = Models.over(spark, data_dir)
    return marketing.affiliate_commissions(
        models["stg_affiliates"],
        models["fct_customer_orders"],
        models["stg_customer_refunds"],
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the buyer's last non-direct traffic source in the preceding 30 days."""
    models = Models.over(spark, data_dir)
    return marketing.last_touch_attribution(
        models["fct_customer_orders"], models["customer_devices"], models["web_events"]
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(
        Models.over(spark, data_dir, as_of)["customer_purchases"]
    )


def identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to a person using shared devices, documents and email addresses."""
    return customers.resolve_identities(
        LandingZone(spark, data_dir).table("raw_profiles")
    )


def product_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-purchased products for each product."""
    return catalogue.similar_products(Models.over(spark, data_dir)["fct_order_line"])


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category, both excluding and including its descendants."""
    models = Models.over(spark, data_dir)
    return catalogue.category_revenue_rollup(
        models["raw_categories"], models["fct_order_line"]
    )


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per day and over the trailing 7 and 30 days."""
    return estimates.unique_visitors(Models.over(spark, data_dir)["web_events"])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per month and sales channel."""
    return estimates.order_value_quantiles(
        Models.over(spark, data_dir)["fct_customer_orders"]
    )


def approx_top_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs with at least 0.1% of all item views, along with their estimated view counts."""
    return estimates.most_viewed_items(Models.over(spark, data_dir)["web_events"])
