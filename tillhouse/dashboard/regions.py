"""Sales by customer region, and the KPI cube used by the dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.functions.times import month_of
from tillhouse.models.vocabulary import CANCELLED
from tillhouse.operators.joins import lookup_join
from tillhouse.periods import Period, filter_by_period


def with_region(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a `region` column with the customer's most frequent browsing region, or null if unknown."""
    regions = customers.filter("location_region != ''").selectExpr(
        "customer_id", "location_region AS region"
    )
    return lookup_join(df, regions, "customer_id")


def revenue_by_region(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum line revenue by the customer's most frequent browsing region, grouping unknown regions under null."""
    per_customer = lines.groupBy("customer_id").agg(
        F.sum("line_amount").alias("revenue")
    )
    return (
        with_region(per_customer, customers)
        .groupBy("region")
        .agg(F.sum("revenue").alias("revenue"))
    )


def kpi_cube(
    lines: DataFrame, customers: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return monthly KPIs for every combination of the category, region and channel filters.

    A rolled-up dimension has a null value and a true `all_` flag. A plain cube with distinct counts would
    expand each line 32 times. Since an order has one channel and a customer has one region, each dimension
    is instead rolled up at the grain where distinct counts become additive, on fewer rows at each step.
    """
    category_keys = ["month", "all_categories", "category"]
    channel_keys = ["all_channels", "channel_id"]
    period_lines = filter_by_period(lines, "order_date", period).withColumn(
        "month", month_of("order_date")
    )
    per_order = (
        add_rollup_rows(period_lines, "category", "all_categories")
        .groupBy(
            *category_keys, "channel_id", "customer_id", "order_id", "order_status_id"
        )
        .agg(F.sum("line_amount").alias("amount"))
    )
    per_customer = (
        add_rollup_rows(per_order, "channel_id", "all_channels")
        .groupBy(*category_keys, *channel_keys, "customer_id")
        .agg(
            F.sum("amount").alias("amount"),
            count("order_id").alias("placed"),
            expr(f"count_if(order_status_id = '{CANCELLED}') AS cancelled"),
        )
    )
    return (
        add_rollup_rows(with_region(per_customer, customers), "region", "all_regions")
        .groupBy(*category_keys, "all_regions", "region", *channel_keys)
        .agg(
            expr("sum(amount) AS gmv"),
            expr("sum(placed) AS orders"),
            expr("count(customer_id) AS active_customers"),
            expr("try_divide(gmv, orders) AS average_ticket"),
            expr("try_divide(sum(cancelled), orders) AS cancellation_rate"),
        )
    )


def add_rollup_rows(df: DataFrame, column: str, flag_column: str) -> DataFrame:
    """Emit each row twice: once with its own `column` value, and once with null and `flag_column` set to true."""
    exploded = df.withColumn(flag_column, expr("explode(array(false, true))"))
    return exploded.withColumn(column, expr(f"if({flag_column}, NULL, {column})"))
