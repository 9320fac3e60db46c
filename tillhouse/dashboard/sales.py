"""Dashboard cards for revenue and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_format, desc, expr, lit

from tillhouse.functions.nulls import or_zero, total
from tillhouse.functions.times import month_of
from tillhouse.models.vocabulary import (
    CANCELLED,
    INVOICED,
    NOT_CANCELLED,
    STATUSES,
    channel_name,
)
from tillhouse.operators.ordering import top_n_rows
from tillhouse.periods import Period, filter_by_period

# Fallback display labels for channels and affiliates without a name.
UNKNOWN_CHANNEL = "Desconhecido"
UNNAMED_AFFILIATE = "Sem afiliado"

TOP_SELLERS, TOP_AFFILIATES = 10, 5


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Sum line revenue per month over the full history, grouping undated lines under a null month."""
    return (
        lines.groupBy(month_of("order_date"))
        .agg(F.sum("line_amount").alias("revenue"))
        .orderBy("month")
    )


def sales_scorecard(lines: DataFrame, period: Period | None = None) -> DataFrame:
    """Return monthly sales KPIs. All counts are exact and exclude orders without lines."""
    id_columns = ("order_id", "customer_id", "sku_id")
    per_entity = (
        filter_by_period(lines, "order_date", period)
        .withColumn("month", month_of("order_date"))
        .groupingSets(
            [["month", column] for column in id_columns], "month", *id_columns
        )
        .agg(
            F.sum("line_amount").alias("amount"),
            expr(f"any(order_status_id = '{CANCELLED}') AS cancelled"),
        )
    )
    monthly = per_entity.groupBy("month").agg(
        expr("sum(amount) FILTER (WHERE order_id IS NOT NULL) AS gmv"),
        expr("count(order_id) AS orders"),
        expr("try_divide(gmv, orders) AS average_ticket"),
        expr(
            "try_divide(count(order_id) FILTER (WHERE cancelled), orders) AS cancellation_rate"
        ),
        expr("count(customer_id) AS active_customers"),
        expr("count(sku_id) AS skus_sold"),
    )
    return monthly.orderBy("month")


def net_revenue_by_month(
    lines: DataFrame,
    orders: DataFrame,
    refunds: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Return line revenue minus refunds by order month, excluding cancelled orders."""
    monthly_gross = (
        filter_by_period(lines, "order_date", period)
        .groupBy(month_of("order_date"))
        .agg(
            total(expr(f"if({NOT_CANCELLED}, line_amount, NULL)")).alias(
                "gross_revenue"
            )
        )
    )
    monthly_refunds = (
        filter_by_period(orders, "order_date", period)
        .filter(NOT_CANCELLED)
        .join(refunds, "order_id")
        .groupBy(month_of("order_date"))
        .agg(F.sum("refund_value").alias("refunds"))
    )
    return (
        monthly_gross.join(monthly_refunds, "month", "left")
        .withColumn("refunds", or_zero("refunds"))
        .withColumn("net_revenue", expr("gross_revenue - refunds"))
        .orderBy("month")
    )


def orders_by_status(orders: DataFrame, period: Period | None = None) -> DataFrame:
    """Count orders per month for each of the five fulfilment statuses, excluding any other status value."""
    return (
        filter_by_period(orders, "order_date", period)
        .withColumnRenamed("order_status_id", "status")
        .filter(col("status").isin(*STATUSES))
        .groupBy(month_of("order_date"), "status")
        .agg(count("*").alias("orders"))
        .orderBy("month", "status")
    )


def orders_by_weekday_channel(orders: DataFrame, period: Period) -> DataFrame:
    """Count orders in the period by weekday (Monday = 1) and sales channel."""
    return (
        filter_by_period(orders, "order_date", period)
        .groupBy(
            expr("weekday(order_date) + 1 AS day_of_week"),
            date_format("order_date", "EEEE").alias("day_name"),
            coalesce(channel_name(), lit(UNKNOWN_CHANNEL)).alias("channel"),
        )
        .agg(count("*").alias("orders"))
        .orderBy("day_of_week", "channel")
    )


def oldest_open_orders(orders: DataFrame, period: Period, limit: int = 5) -> DataFrame:
    """Return the oldest orders in the period that are neither invoiced nor cancelled."""
    open_orders = (
        filter_by_period(orders, "order_date", period)
        .filter(f"order_status_id NOT IN ('{INVOICED}', '{CANCELLED}')")
        .withColumn("channel", channel_name())
        .withColumnsRenamed(
            {"order_status_id": "status", "payment_method_id": "payment_method"}
        )
        .select(
            "order_id", "order_date", "status", "channel", "payment_method", "revenue"
        )
    )
    return top_n_rows(open_orders, limit, ["order_date", "order_id"])


def top_sellers(
    lines: DataFrame, dimension: str, period: Period, limit: int = TOP_SELLERS
) -> DataFrame:
    """Return the top values of the `dimension` column, such as brand or category, by line revenue."""
    return _top_by_revenue(
        filter_by_period(lines, "order_date", period).filter(f"{dimension} != ''"),
        dimension,
        limit,
    )


def top_affiliates(
    lines: DataFrame, affiliates: DataFrame, period: Period, limit: int = TOP_AFFILIATES
) -> DataFrame:
    """Return the top affiliate names by line revenue, grouping unknown and unnamed affiliates into one row."""
    affiliate_revenue = (
        filter_by_period(lines, "order_date", period)
        .filter("affiliate_id != ''")
        .groupBy("affiliate_id")
        .agg(F.sum("line_amount").alias("line_amount"))
        .join(affiliates, "affiliate_id", "left")
        .withColumn("affiliate", coalesce("affiliate_name", lit(UNNAMED_AFFILIATE)))
    )
    return _top_by_revenue(affiliate_revenue, "affiliate", limit)


def _top_by_revenue(lines: DataFrame, dimension: str, limit: int) -> DataFrame:
    """Rank by revenue rounded to cents, so that floating-point summation order cannot affect ties."""
    revenue = lines.groupBy(dimension).agg(F.sum("line_amount").alias("revenue"))
    return top_n_rows(revenue, limit, [expr("-round(revenue, 2)"), dimension])


def affiliate_detail(
    affiliates: DataFrame, orders: DataFrame, period: Period
) -> DataFrame:
    """Return each affiliate's commission rate, lifetime revenue and order count in the period."""
    counts = (
        filter_by_period(orders, "order_date", period)
        .groupBy("affiliate_id")
        .agg(count("*").alias("orders"))
    )
    detail = affiliates.join(counts, "affiliate_id", "left").selectExpr(
        "affiliate_id",
        "affiliate_name",
        "commission_rate",
        "value_accumulated",
        "coalesce(orders, 0) AS orders_in_period",
    )
    return detail.orderBy(desc("value_accumulated"), "affiliate_id")
