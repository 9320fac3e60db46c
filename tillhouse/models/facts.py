"""Fact tables of the star schema: orders, order lines and site traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tillhouse.functions.numbers import rounded_rate
from tillhouse.functions.times import utc_date
from tillhouse.operators.joins import lookup_join

_DIMENSION_KEYS = {
    "coupon": "promotion_id",
    "payment_type": "payment_method_id",
    "item_id": "sku_id",
}


def _with_dimension_keys(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(_DIMENSION_KEYS).withColumn(
        "order_date", utc_date("purchased_at")
    )


def fct_customer_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order, with its amounts and dimension keys."""
    return _with_dimension_keys(orders).select(
        "customer_id",
        "order_id",
        "promotion_id",
        "purchased_at",
        "order_date",
        "revenue",
        "shipping_value",
        "tax_value",
        "payment_method_id",
        "order_status_id",
        "channel_id",
        "affiliate_id",
    )


def order_lines(itemized_orders: DataFrame) -> DataFrame:
    """Build the rows of `fct_order_line` without the product catalog join, which most reports do not need."""
    return _with_dimension_keys(itemized_orders).withColumn(
        "line_amount", expr("quantity * price")
    )


def fct_order_line(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order line, with its order and product dimension keys.

    A SKU listed under several products is deduplicated to the smallest product id, so the catalog join never
    duplicates or drops an order line.
    """
    sku_lookup = (
        products.filter("sku_id != ''")
        .groupBy("sku_id")
        .agg(F.min(struct("product_id", "category_id", "brand_id")).alias("listing"))
    )
    return lookup_join(order_lines, sku_lookup, "sku_id").select(
        "customer_id",
        "order_id",
        "listing.*",
        "promotion_id",
        "payment_method_id",
        "order_status_id",
        "channel_id",
        "affiliate_id",
        "purchased_at",
        "order_date",
        "sku_id",
        "item_name",
        "brand",
        "category",
        "variant",
        "quantity",
        "price",
        "line_amount",
    )


def fct_site_traffic(traffic: DataFrame) -> DataFrame:
    """Build the daily session funnel per channel and medium, with per-step and overall conversion rates.

    Counts are summed across files and platforms, so a visitor who appears in two of them is counted twice.
    """
    count_cols = ("sessions", "cart_sessions", "purchasing_sessions", "visitors")
    daily_totals = traffic.groupBy("traffic_date", "channel_id", "medium").agg(
        *[F.sum(c).alias(c) for c in count_cols]
    )
    return daily_totals.withColumns(
        {
            "cart_conversion_rate": rounded_rate("cart_sessions", "sessions"),
            "checkout_conversion_rate": rounded_rate(
                "purchasing_sessions", "cart_sessions"
            ),
            "conversion_rate": rounded_rate("purchasing_sessions", "sessions"),
        }
    )
