"""Dimension tables of the star schema, except the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from tillhouse.functions.json_text import json_elements
from tillhouse.functions.nulls import or_zero
from tillhouse.functions.times import date_sequence, utc_date
from tillhouse.models.vocabulary import channel_name

_SKU_SCHEMA = (
    "struct<itemId:string,nameComplete:string,images:array<struct<imageUrl:string>>>"
)


def dim_categories(categories: DataFrame) -> DataFrame:
    """Return the staged category hierarchy unchanged."""
    return categories


def dim_promotions(promotions: DataFrame) -> DataFrame:
    """Return campaigns keyed by the slug that order coupons reference."""
    return promotions.withColumnRenamed("utm_campaign", "promotion_id")


def dim_affiliates(affiliates: DataFrame, orders: DataFrame) -> DataFrame:
    """Return affiliates with their total attributed revenue, regardless of order status."""
    affiliate_revenue = orders.groupBy("affiliate_id").agg(
        F.sum("revenue").alias("value_accumulated")
    )
    return affiliates.join(affiliate_revenue, "affiliate_id", "left").withColumn(
        "value_accumulated", or_zero("value_accumulated")
    )


def dim_brands(products: DataFrame) -> DataFrame:
    """Return distinct catalog brands. An id with two spellings keeps both rows so data quality checks can flag it."""
    return products.selectExpr("brand_id", "brand AS brand_name").distinct()


def dim_channel(orders: DataFrame) -> DataFrame:
    """Return the distinct sales channels found in orders."""
    return (
        orders.select("channel_id")
        .distinct()
        .withColumn("channel_name", channel_name())
    )


def dim_order_status(orders: DataFrame) -> DataFrame:
    """Return the distinct pairs of status label and status code found in orders."""
    statuses = orders.select("order_status_id", "order_status_code").distinct()
    return statuses.selectExpr("*", "order_status_id AS status_name")


def dim_payment_methods(orders: DataFrame) -> DataFrame:
    """Return the distinct payment methods found in orders, treating each combination as a separate method."""
    methods = orders.select("payment_type").distinct()
    return methods.selectExpr(
        "payment_type AS payment_method_id", "payment_type AS payment_method_name"
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Return one row per listed SKU, with its first image and its parent product's keys and lowest selling price."""
    return products.withColumn(
        "sku", explode(json_elements("bundle_items_json", _SKU_SCHEMA))
    ).selectExpr(
        "coalesce(sku.itemId, '') AS sku_id",
        "coalesce(sku.nameComplete, '') AS sku_name",
        "nullif(get(sku.images, 0).imageUrl, '') AS image_url",
        "product_id",
        "brand_id",
        "category_id",
        "selling_price_low AS selling_price",
    )


def dim_date(orders: DataFrame, traffic: DataFrame) -> DataFrame:
    """Build a continuous date spine from the earliest to the latest order or traffic date."""
    activity_dates = orders.select(utc_date("purchased_at").alias("day")).union(
        traffic.select("traffic_date")
    )
    date_spine = activity_dates.select(
        date_sequence(F.min("day"), F.max("day")).alias("days")
    )
    return date_spine.selectExpr("explode(days) AS order_date").selectExpr(
        "order_date",
        "year(order_date) AS year",
        "quarter(order_date) AS quarter",
        "month(order_date) AS month",
        "date_format(order_date, 'MMMM') AS month_name",
        "day(order_date) AS day_of_month",
        "weekday(order_date) + 1 AS day_of_week",
        "date_format(order_date, 'EEEE') AS day_name",
        "weekofyear(order_date) AS week_of_year",
        "weekday(order_date) >= 5 AS is_weekend",
    )
