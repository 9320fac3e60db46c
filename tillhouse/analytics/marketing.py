"""Marketing analytics: promotion performance, affiliate commissions and last-touch attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tillhouse.functions.nulls import total
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    month_of,
    micros_to_truncated_timestamp,
)
from tillhouse.models.vocabulary import NOT_CANCELLED
from tillhouse.operators.joins import asof_join, lookup_join
from tillhouse.storage.scratch import materialize

# Values of `traffic_source.medium` that indicate direct or unknown traffic.
DIRECT_MEDIA = ("", "(none)", "(not set)")


def promotion_performance(
    promotions: DataFrame,
    engagement: DataFrame,
    orders: DataFrame,
    customer_devices: DataFrame,
) -> DataFrame:
    """Return exposure metrics, coupon order metrics and the post-exposure order count for each campaign."""
    engagement = engagement.withColumnRenamed("promotion_slug", "promotion_id")
    exposure = engagement.groupBy("promotion_id").agg(
        count("*").alias("exposed_devices"),
        F.sum("view_count").alias("views"),
        F.sum("select_count").alias("selects"),
    )
    coupon_orders = lookup_join(
        orders.filter(f"{NOT_CANCELLED} AND promotion_id != ''"),
        customer_devices,
        "customer_id",
    )
    redemptions = (
        lookup_join(coupon_orders, engagement, ["user_pseudo_id", "promotion_id"])
        .groupBy("promotion_id")
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_id").alias("buyers"),
            F.sum("revenue").alias("revenue"),
            expr("count_if(first_seen_at <= purchased_at) AS orders_after_exposure"),
        )
    )
    campaigns = (
        promotions.filter("promotion_id != ''").select("promotion_id").distinct()
    )
    return (
        campaigns.join(exposure, "promotion_id", "left")
        .join(redemptions, "promotion_id", "left")
        .fillna(0)
    )


def affiliate_commissions(
    affiliates: DataFrame, orders: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Calculate each affiliate's monthly commission on non-cancelled orders, net of refunds.

    Undated orders are grouped under a null month. The commission is null if the affiliate or rate is unknown.
    """
    monthly_totals = (
        orders.filter(f"{NOT_CANCELLED} AND affiliate_id IS NOT NULL")
        .join(refunds, "order_id", "left")
        .groupBy(month_of("order_date"), "affiliate_id")
        .agg(
            count("*").alias("orders"),
            (total("revenue") - total("refund_value")).alias("net_revenue"),
        )
    )
    return monthly_totals.join(affiliates, "affiliate_id", "left").selectExpr(
        *monthly_totals.columns,
        "commission_rate",
        "net_revenue * commission_rate AS commission",
    )


def last_touch_attribution(
    orders: DataFrame,
    customer_devices: DataFrame,
    events: DataFrame,
    lookback_days: int = 30,
) -> DataFrame:
    """Attribute each order to the last non-direct traffic source on the buyer's device within the lookback window."""
    valid_events = events.filter("user_pseudo_id != '' AND event_timestamp IS NOT NULL")
    non_direct_events = valid_events.filter(
        ~col("traffic_source.medium").isin(*DIRECT_MEDIA)
    )
    touchpoints = non_direct_events.select(
        col("user_pseudo_id").alias("key"),
        micros_to_truncated_timestamp("event_timestamp").alias("at"),
        expr(
            "struct(traffic_source.medium, coalesce(traffic_source.name, '') AS name) AS value"
        ),
    )
    orders_with_device = lookup_join(orders, customer_devices, "customer_id")
    purchases = materialize(
        orders_with_device.selectExpr(
            "order_id", "revenue", "user_pseudo_id AS key", "purchased_at AS at"
        )
    )
    last_touches = asof_join(purchases, touchpoints, lookback_days * SECONDS_PER_DAY)
    return lookup_join(purchases, last_touches, ["key", "at"]).selectExpr(
        "order_id",
        "at AS purchased_at",
        "revenue",
        "mark.at AS touched_at",
        "mark.value.medium AS medium",
        "mark.value.name AS source_name",
    )
