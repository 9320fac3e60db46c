"""The customer dimension and the per-customer aggregates used to build it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, date_diff, expr, lit, try_sum

from tillhouse.functions.nulls import or_zero, total
from tillhouse.functions.times import utc_date
from tillhouse.operators.joins import lookup_join

# Profile columns allowed downstream of staging. Excludes PII: names, identity documents, addresses and birth dates.
_SHAREABLE_COLUMNS = (
    "customer_id",
    "user_pseudo_id",
    "gender",
    "age",
    "language_preference",
    "email_opt_in",
    "sms_opt_in",
    "push_opt_in",
    "whatsapp_opt_in",
    "email_verified",
    "has_verified_phone",
)
_ZERO_FILL_COLUMNS = (
    "total_orders",
    "total_revenue",
    "total_refunds",
    "total_refund_value",
    "net_revenue",
)


def customer_order_summary(
    orders: DataFrame, refunds: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate recency, frequency, revenue and refunds per customer over all orders, including cancelled ones."""
    transactions = orders.selectExpr(
        "customer_id", "false AS is_refund", "revenue", "purchased_at"
    ).unionByName(
        refunds.selectExpr("customer_id", "true AS is_refund", "refund_value"),
        allowMissingColumns=True,
    )
    return transactions.groupBy("customer_id").agg(
        expr("count_if(NOT is_refund) AS total_orders"),
        total("revenue").alias("total_revenue"),
        avg("revenue").alias("avg_order_value"),
        F.min("purchased_at").alias("first_purchase_at"),
        F.max("purchased_at").alias("last_purchase_at"),
        date_diff(lit(as_of), utc_date(F.max("purchased_at"))).alias("recency_days"),
        count_if("is_refund").alias("total_refunds"),
        total("refund_value").alias("total_refund_value"),
        (total("revenue") - total("refund_value")).alias("net_revenue"),
    )


def customer_favorites(items: DataFrame) -> DataFrame:
    """Return each customer's top category and brand by units purchased, breaking ties by ascending name."""
    units_by_facet = (
        items.unpivot(
            ["customer_id", "quantity"], ["category", "brand"], "facet", "name"
        )
        .groupBy("customer_id", "facet", "name")
        .agg(try_sum("quantity").alias("units"))
    )
    favorite_exprs = [
        expr(
            f"min(struct(-units, name, units)) FILTER (WHERE facet = '{facet}') AS {facet}"
        )
        for facet in ("category", "brand")
    ]
    return (
        units_by_facet.groupBy("customer_id")
        .agg(*favorite_exprs)
        .selectExpr(
            "customer_id",
            "category.name AS favorite_category",
            "category.units AS category_quantity",
            "brand.name AS favorite_brand",
            "brand.units AS brand_quantity",
        )
    )


def with_order_summary(customers: DataFrame, order_summary: DataFrame) -> DataFrame:
    """Left join the order summary, filling counts and amounts with zero for customers without orders."""
    zero_filled_cols = {name: or_zero(name) for name in _ZERO_FILL_COLUMNS}
    return customers.join(order_summary, "customer_id", "left").withColumns(
        zero_filled_cols
    )


def customer_purchases(raw_profiles: DataFrame, order_summary: DataFrame) -> DataFrame:
    """Build only the purchase columns of `dim_customers`, without reading events or order items."""
    return with_order_summary(
        raw_profiles.selectExpr("identity_cdpid AS customer_id").distinct(),
        order_summary,
    )


def customer_regions(
    customer_devices: DataFrame, device_regions: DataFrame
) -> DataFrame:
    """Build only the `location_region` column of `dim_customers`, for customers who have one."""
    return lookup_join(
        customer_devices, device_regions, "user_pseudo_id", "inner"
    ).drop("user_pseudo_id")


def dim_customers(
    profiles: DataFrame,
    behavior: DataFrame,
    order_summary: DataFrame,
    favorites: DataFrame,
) -> DataFrame:
    """Return one row per profile, excluding PII and enriched with device behavior and purchase metrics."""
    device_behavior = behavior.selectExpr(
        "* EXCEPT (total_events, distinct_days_active, ga4_first_seen_at, ga4_last_seen_at)",
        "total_events AS ga4_total_events",
        "distinct_days_active AS ga4_distinct_days_active",
        "ga4_first_seen_at",
        "ga4_last_seen_at",
    )
    favorites = favorites.select("customer_id", "favorite_category", "favorite_brand")
    # These three inputs were just aggregated by customer, so joining them first avoids an extra shuffle.
    customers = with_order_summary(
        profiles.select(*_SHAREABLE_COLUMNS), order_summary
    ).join(favorites, "customer_id", "left")
    columns = dict.fromkeys(
        [
            *_SHAREABLE_COLUMNS,
            *device_behavior.columns,
            *order_summary.columns,
            *favorites.columns,
        ]
    )
    return lookup_join(customers, device_behavior, "user_pseudo_id").select(*columns)
