"""Dashboard cards for customer value, retention and consent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    sort_array,
)

from tillhouse.models.vocabulary import NOT_CANCELLED
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import value_ranks

REPURCHASE_WINDOWS = (30, 60, 90)
COHORT_MONTHS = 10
NON_BUYER_SEGMENT = "no_purchase"
# Standard segments in ascending order of value. The retention matrix sorts them descending, with unlisted ones last.
SEGMENTS = ["Lost", "Hibernating", "At Risk", "Promising", "Loyal", "Champions"]

# Display labels for the recency bands (keyed by inclusive upper bound), the open-ended band and the consent flags.
RECENCY_BANDS = {30: "0-30 dias", 60: "31-60 dias", 90: "61-90 dias"}
LAST_RECENCY_BAND = "90+ dias"
FLAG_LABELS = {
    "email_opt_in": "Email opt-in",
    "sms_opt_in": "SMS opt-in",
    "push_opt_in": "Push opt-in",
    "whatsapp_opt_in": "WhatsApp opt-in",
    "email_verified": "Email verificado",
    "has_verified_phone": "Telefone verificado",
}


def customer_value_summary(customers: DataFrame) -> DataFrame:
    """Return buyer and non-buyer counts, along with the buyers' mean net revenue and recency."""
    return customers.selectExpr(
        "count_if(total_orders > 0) AS buyers",
        "count_if(total_orders = 0) AS never_purchased",
        "avg(net_revenue) FILTER (WHERE total_orders > 0) AS mean_lifetime_value",
        "avg(recency_days) AS mean_recency_days",
    )


def repurchase_rate(orders: DataFrame) -> DataFrame:
    """Return the share of all buyers who placed a second order within each window after their first.

    Orders are pre-aggregated by buyer and day, so each buyer's sorted array has at most one element per day.
    """
    order_days = expr(
        "collect_list(struct(order_date, orders)) FILTER (WHERE order_date IS NOT NULL)"
    )
    repurchase_gaps = (
        orders.filter(NOT_CANCELLED)
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders"))
        .groupBy("customer_id")
        .agg(sort_array(order_days).alias("days"))
        .selectExpr("get(days, 0) AS first", "get(days, 1) AS second")
        .selectExpr(
            "if(first.orders > 1, 0, datediff(second.order_date, first.order_date)) AS gap"
        )
    )
    window_counts_sql = ", ".join(
        f"'{days} dias', count_if(gap <= {days})" for days in REPURCHASE_WINDOWS
    )
    return (
        repurchase_gaps.selectExpr(
            "count(*) AS buyers", f"map({window_counts_sql}) AS windows"
        )
        .selectExpr("explode(windows) AS (window_label, repurchasers)", "buyers")
        .selectExpr(
            "window_label",
            "buyers",
            "repurchasers",
            "try_divide(repurchasers, buyers) AS rate",
        )
    )


def cohort_retention(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Return buyer retention rates per segment, by months since the first order.

    Buyers are excluded from the denominator for months beyond the end of the data. Collecting each buyer's
    active months into a set replaces twenty distinct counts with regular counts.
    """
    sales = orders.filter(NOT_CANCELLED).withColumn(
        "month", expr("year(order_date) * 12 + month(order_date)")
    )
    buyers = sales.groupBy("customer_id").agg(
        F.min("month").alias("cohort"), collect_set("month").alias("active")
    )
    segment_members = (
        segments.filter(col("segment_label") != NON_BUYER_SEGMENT)
        .selectExpr("customer_id", "segment_label AS segment")
        .distinct()
    )
    retention_template = "try_divide(count_if(array_contains(active, cohort + {k})), count_if(cohort + {k} <= last_month))"
    return (
        lookup_join(segment_members, buyers, "customer_id", "inner")
        .withColumn("last_month", sales.select(F.max("month")).scalar())
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            *[
                expr(retention_template.format(k=offset)).alias(f"m{offset}")
                for offset in range(COHORT_MONTHS)
            ],
        )
        .orderBy(array_position(lit(SEGMENTS), col("segment")).desc(), "segment")
    )


def revenue_boxplot_by_recency(customers: DataFrame) -> DataFrame:
    """Compute box plot statistics for buyers' net revenue per recency band.

    Quartiles are exact: the sorted values at index floor(p * n). Each whisker extends to the most extreme
    value within 1.5 times the interquartile range (IQR) of the box.
    """
    when_clauses = " ".join(
        f"WHEN recency_days <= {days} THEN '{label}'"
        for days, label in RECENCY_BANDS.items()
    )
    buyers = customers.filter("total_orders > 0").selectExpr(
        f"CASE {when_clauses} ELSE '{LAST_RECENCY_BAND}' END AS band", "net_revenue"
    )
    ranked_values = value_ranks(buyers, "band", "net_revenue")
    quartile_aggs = [
        expr(
            f"max(net_revenue) FILTER (WHERE preceding <= group_total * {quartile} div 4) AS {name}"
        )
        for quartile, name in enumerate(("q1", "median", "q3"), start=1)
    ]
    # Safe to broadcast: there is one row per band, so at most four rows.
    band_quartiles = broadcast(ranked_values.groupBy("band").agg(*quartile_aggs))
    return (
        ranked_values.join(band_quartiles, "band")
        .groupBy("band", "q1", "median", "q3")
        .agg(
            expr("sum(copies) AS customers"),
            expr("sum(net_revenue * copies) / sum(copies) AS mean"),
            expr(
                "min(net_revenue) FILTER (WHERE net_revenue >= q1 - 1.5 * (q3 - q1)) AS lower_whisker"
            ),
            expr(
                "max(net_revenue) FILTER (WHERE net_revenue <= q3 + 1.5 * (q3 - q1)) AS upper_whisker"
            ),
        )
        .select(
            "band",
            "customers",
            "lower_whisker",
            "q1",
            "median",
            "mean",
            "q3",
            "upper_whisker",
        )
        .orderBy("band")
    )


def opt_in_shares(customers: DataFrame) -> DataFrame:
    """Return the customer count per opt-in or verification flag, and its share of customers with a non-null ID."""
    count_exprs = [
        f"count_if({column}) AS `{label}`" for column, label in FLAG_LABELS.items()
    ]
    return (
        customers.selectExpr("count(customer_id) AS identified", *count_exprs)
        .unpivot("identified", None, "flag", "customers")
        .selectExpr("flag", "customers", "try_divide(customers, identified) AS share")
        .orderBy(desc("customers"), "flag")
    )
