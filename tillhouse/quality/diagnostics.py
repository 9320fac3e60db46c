"""Diagnostic reports that identify the rows causing data quality issues."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    get,
    lit,
    median,
    nullif,
)

from tillhouse.functions.json_text import json_elements
from tillhouse.functions.times import date_sequence, micros_to_truncated_timestamp
from tillhouse.models.staging import item_price, item_quantity
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import repartition_if_small, with_column_no_pushdown
from tillhouse.quality.checks import FrameProvider
from tillhouse.storage.scratch import materialize

# The smallest difference that cannot be caused by rounding order components to cents.
MISMATCH_TOLERANCE = 0.02

# Foreign keys that are sourced independently of their dimension and can therefore be orphaned.
_DIMENSION_BY_KEY = {
    "customer_id": "dim_customers",
    "promotion_id": "dim_promotions",
    "affiliate_id": "dim_affiliates",
    "sku_id": "dim_products",
    "category_id": "dim_categories",
}
_FACT_KEYS = {
    "fct_customer_orders": ("customer_id", "promotion_id", "affiliate_id"),
    "fct_order_line": tuple(_DIMENSION_BY_KEY),
}


def unreconciled_orders(raw_orders: DataFrame) -> DataFrame:
    """Return orders with no total, no line items, or a total that differs from items plus shipping plus tax.

    Line items are summed within each order row, which avoids a groupBy or join.
    """
    items = json_elements("items", "struct<quantity:string,price:string>")
    parsed_df = with_column_no_pushdown(
        repartition_if_small(raw_orders), "lines", items
    )
    items_value = aggregate(
        "lines",
        lit(0.0),
        lambda acc, item: acc + item_quantity(item) * item_price(item),
    )
    return (
        with_column_no_pushdown(parsed_df, "items_value", items_value)
        .withColumn(
            "expected_total",
            expr("items_value + nvl(shippingvalue, 0) + nvl(taxvalue, 0)"),
        )
        .withColumn("difference", expr("round(totalvalue - expected_total, 2)"))
        .selectExpr(
            "orderid AS order_id",
            f"""CASE WHEN totalvalue IS NULL THEN 'no_total'
                     WHEN size(lines) = 0 THEN 'no_lines'
                     WHEN abs(difference) >= {MISMATCH_TOLERANCE}D THEN 'mismatch' END AS problem""",
            "bigint(size(lines)) AS line_count",
            "items_value",
            "expected_total",
            "totalvalue AS revenue",
            "difference",
        )
        .filter("problem IS NOT NULL")
    )


def orphan_keys(marts: FrameProvider) -> DataFrame:
    """Return each foreign key value missing from its dimension, with counts of affected rows and orders.

    The fact key columns are materialized once, and their distinct values are anti-joined to the dimensions.
    There are usually few missing keys, so the affected rows can be selected without shuffling the fact tables.
    """
    dimension_key_dfs = [
        marts[dimension].selectExpr(
            f"'{column}' AS column_name", f"string({column}) AS value"
        )
        for column, dimension in _DIMENSION_BY_KEY.items()
    ]
    fact_key_dfs = [
        materialize(marts[fact].select("order_id", *columns))
        .selectExpr(
            f"'{fact}' AS model",
            "order_id",
            *[f"string({column}) AS {column}" for column in columns],
        )
        .unpivot(["model", "order_id"], None, "column_name", "value")
        for fact, columns in _FACT_KEYS.items()
    ]
    fact_keys_df = reduce(DataFrame.union, fact_key_dfs).filter("value IS NOT NULL")
    join_keys = ["column_name", "value"]
    missing_keys_df = materialize(
        fact_keys_df.select(join_keys)
        .distinct()
        .join(reduce(DataFrame.union, dimension_key_dfs), join_keys, "left_anti")
    )
    orphans_df = lookup_join(fact_keys_df, missing_keys_df, join_keys, "left_semi")
    return orphans_df.groupBy(
        "model", "column_name", col("value").alias("missing_value")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        F.min("order_id").alias("first_order_id"),
    )


def reconcile_purchases(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Match orders to purchase events by transaction ID and return the `outcome` for each ID.

    Orders with zero, one or multiple events are 'untracked', 'matched' or 'repeated'. An ID without an order is
    'no_order', and events without an ID are grouped into one 'no_id' row. Events are aggregated before the join.
    """
    param_position = array_position("event_params.key", "transaction_id").cast("int")
    transaction_id = nullif(
        get("event_params.value.string_value", param_position - 1), lit("")
    )
    purchase_counts_df = (
        events.filter("event_name = 'purchase'")
        .select(transaction_id.alias("order_id"), "event_timestamp")
        .groupBy("order_id")
        .agg(
            count("*").alias("events"),
            micros_to_truncated_timestamp(F.min("event_timestamp")).alias(
                "first_event_at"
            ),
        )
    )
    return (
        orders.withColumn("is_order", lit(True))
        .join(purchase_counts_df, "order_id", "full")
        .selectExpr(
            "order_id",
            """CASE WHEN order_id IS NULL THEN 'no_id'
                    WHEN is_order IS NULL THEN 'no_order'
                    WHEN events IS NULL THEN 'untracked'
                    WHEN events = 1 THEN 'matched' ELSE 'repeated' END AS outcome""",
            "order_date",
            "channel_id",
            "revenue",
            "coalesce(events, 0) AS purchase_events",
            "first_event_at",
        )
    )


def export_health(events: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Return the event count, baseline count and status ('missing', 'thin' or 'ok') for each export date.

    Cursors advance past missing or truncated files and never revisit them, so these dates need an explicit check.
    The baseline is the median count of the files in the preceding `lookback_days`; below half of it is 'thin'.
    """
    daily_counts_df = materialize(
        events.groupBy("file_date").agg(count("*").alias("events"))
    )
    baseline_df = (
        daily_counts_df.withColumn(
            "ahead", expr(f"explode(sequence(1, {lookback_days}))")
        )
        .groupBy(date_add("file_date", "ahead").alias("file_date"))
        .agg(median("events").alias("usual_events"))
    )
    calendar_df = daily_counts_df.select(
        date_sequence(F.min("file_date"), F.max("file_date")).alias("days")
    )
    return (
        calendar_df.select(explode("days").alias("file_date"))
        .join(daily_counts_df, "file_date", "left")
        .join(baseline_df, "file_date", "left")
        .selectExpr(
            "file_date",
            "coalesce(events, 0) AS events",
            "usual_events",
            "if(events IS NULL, 'missing', if(2 * events < usual_events, 'thin', 'ok')) AS status",
        )
    )
