"""Approximate metrics that use fixed-size sketches to avoid shuffling or sorting every value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    percentile_approx,
)

from tillhouse.functions.times import month_of, parse_compact_date

# 2^14 HyperLogLog registers give a standard error of 0.8% and use 8 kB per day.
_REGISTER_BITS = 14
VISITOR_WINDOWS = (1, 7, 30)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
PERCENTILES = (25, 50, 75, 95, 99)

# Frequent-items sketches are sharded by item ID so that no single task has to merge them all.
_ITEM_SHARDS = 16


def unique_visitors(events: DataFrame) -> DataFrame:
    """Return exact daily event counts and approximate distinct visitors over the trailing 1, 7 and 30 days.

    One HyperLogLog sketch is built per day; longer windows union the daily sketches.
    """
    daily_sketches = (
        events.filter("user_pseudo_id != ''")
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("user_pseudo_id", _REGISTER_BITS).alias("sketch"),
        )
        .withColumn("age", expr(f"explode(sequence(0, {max(VISITOR_WINDOWS) - 1}))"))
    )
    visitor_aggs = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(sketch, true) FILTER (WHERE age < {days})) AS visitors_{days}d"
        )
        for days in VISITOR_WINDOWS
    ]
    return (
        daily_sketches.groupBy(
            date_add(parse_compact_date("event_date"), "age").alias("traffic_date")
        )
        .agg(expr("sum(events) FILTER (WHERE age = 0) AS events"), *visitor_aggs)
        .dropna(subset=["traffic_date", "events"])
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Return the exact order count and approximate order value percentiles per month and channel."""
    quantiles = percentile_approx(
        "revenue", [percentile / 100 for percentile in PERCENTILES], _QUANTILE_ACCURACY
    )
    percentile_exprs = [
        f"quantiles[{index}] AS p{percentile}"
        for index, percentile in enumerate(PERCENTILES)
    ]
    return (
        orders.filter("order_date IS NOT NULL AND revenue IS NOT NULL")
        .groupBy(month_of("order_date"), "channel_id")
        .agg(count("*").alias("orders"), quantiles.alias("quantiles"))
        .selectExpr("month", "channel_id", "orders", *percentile_exprs)
    )


def most_viewed_items(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every SKU with at least `min_share` of all item views, and none below 85% of that threshold.

    A frequent-items sketch with c counters has a maximum error of 3.5 / c of its input count. The sketch
    is sized to keep that error below 5% of `min_share`, even if all views fall in a single shard.
    """
    max_items_tracked = round(3.5 * 20 / min_share)
    top_k = round(2 / min_share)
    top_items_by_shard = (
        events.filter("event_name IN ('view_item', 'select_item')")
        .selectExpr("explode(items.item_id) AS item_id")
        .filter("item_id != ''")
        .groupBy(expr(f"pmod(xxhash64(item_id), {_ITEM_SHARDS})"))
        .agg(
            count("*").alias("views"),
            expr(f"approx_top_k(item_id, {top_k}, {max_items_tracked}) AS leaders"),
        )
    )
    return (
        top_items_by_shard.selectExpr(
            "sum(views) AS total_views", "flatten(collect_list(leaders)) AS leaders"
        )
        .selectExpr("inline(leaders) AS (item_id, estimated_views)", "total_views")
        .filter(col("estimated_views") >= col("total_views") * (0.9 * min_share))
    )
