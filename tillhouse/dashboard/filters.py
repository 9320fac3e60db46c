"""Dashboard filters for category, region and channel, applied to one selection or all combinations at once.

Order lines must match every selected filter. Orders must match the region and channel and, if a category is
selected, have at least one matching line. An order takes its customer's region, and refunds are not prorated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Enum
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number

from tillhouse.dashboard.regions import add_rollup_rows, with_region
from tillhouse.dashboard.sales import TOP_AFFILIATES, TOP_SELLERS, UNNAMED_AFFILIATE
from tillhouse.functions.nulls import total
from tillhouse.functions.times import month_of
from tillhouse.models.vocabulary import NOT_CANCELLED, STATUSES
from tillhouse.operators.joins import lookup_join
from tillhouse.periods import Period, filter_by_period
from tillhouse.storage.scratch import materialize

All = Enum("All", "ALL")
ALL = All.ALL

_ALL_FLAG_COLUMNS = {
    "category": "all_categories",
    "region": "all_regions",
    "channel_id": "all_channels",
}
_FILTER_COLUMNS = [
    name for column, flag in _ALL_FLAG_COLUMNS.items() for name in (flag, column)
]


@dataclass(frozen=True)
class FilterSelection:
    """A combination of filter values. None selects sales whose region or channel is unknown."""

    category: str | All = ALL
    region: str | None | All = ALL
    channel_id: int | None | All = ALL

    @property
    def chosen(self) -> dict[str, str | int | None]:
        return {
            column: value for column, value in vars(self).items() if value is not ALL
        }

    def lines(
        self, lines: DataFrame, get_customers: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the matching order lines. `get_customers` is only called when filtering by region."""
        filtered_lines = (
            lines if self.region is ALL else with_region(lines, get_customers())
        )
        for column, value in self.chosen.items():
            filtered_lines = filtered_lines.filter(col(column).eqNullSafe(value))
        return filtered_lines.drop("region")

    def orders(
        self,
        orders: DataFrame,
        lines: DataFrame,
        get_customers: Callable[[], DataFrame],
    ) -> DataFrame:
        """Return the orders that match this selection."""
        if self.category is not ALL:
            category_lines = lines.filter(col("category") == self.category)
            orders = lookup_join(
                orders, category_lines.select("order_id").distinct(), "order_id", "semi"
            )
        return replace(self, category=ALL).lines(orders, get_customers)

    def cards(self, all_cards: DataFrame) -> DataFrame:
        """Filter the output of `build_filtered_cards` to the rows for this selection."""
        for column, flag in _ALL_FLAG_COLUMNS.items():
            matches_value = col(column).eqNullSafe(self.chosen.get(column))
            all_cards = all_cards.filter(
                matches_value & (col(flag) != (column in self.chosen))
            )
        return all_cards


UNFILTERED = FilterSelection()


def build_filtered_cards(
    lines: DataFrame,
    orders: DataFrame,
    refunds: DataFrame,
    affiliates: DataFrame,
    customers: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute net revenue, status counts and three top-N lists for every filter combination with orders in the period.

    A filter set to `ALL` has a null value and a true `all_` flag. Lines and orders are pre-aggregated at the
    finest grain, so only the aggregates are replicated across the filter combinations that include them.
    """
    lines, orders = (
        with_region(filter_by_period(fact, "order_date", period), customers).withColumn(
            "month", month_of("order_date")
        )
        for fact in (lines, orders)
    )
    grain = ["month", *_ALL_FLAG_COLUMNS]
    line_totals = (
        lines.groupBy(*grain, "brand", "affiliate_id")
        .agg(
            expr("sum(line_amount) AS revenue"),
            expr(f"sum(line_amount) FILTER (WHERE {NOT_CANCELLED}) AS gross"),
        )
        .join(
            affiliates.select("affiliate_id", "affiliate_name"), "affiliate_id", "left"
        )
        .withColumn("own_category", col("category"))
    )
    order_categories = lines.selectExpr(
        "order_id", "category", "false AS all_categories"
    ).distinct()
    orders_with_refunds = orders.join(
        refunds.select("order_id", "refund_value"), "order_id", "left"
    )
    order_totals = (
        orders_with_refunds.join(order_categories, "order_id")
        .unionByName(
            orders_with_refunds.withColumn("all_categories", lit(True)),
            allowMissingColumns=True,
        )
        .groupBy(*grain, "all_categories", "order_status_id")
        .agg(
            count("*").alias("orders"),
            expr(f"sum(refund_value) FILTER (WHERE {NOT_CANCELLED}) AS refunds"),
        )
    )
    line_rollups = _add_rollups(materialize(line_totals), *_ALL_FLAG_COLUMNS)
    order_rollups = _add_rollups(materialize(order_totals), "region", "channel_id")

    net_revenue = (
        line_rollups.unionByName(order_rollups, allowMissingColumns=True)
        .groupBy(lit("net_revenue_by_month").alias("card"), *_FILTER_COLUMNS, "month")
        .agg(
            (total("gross") - total("refunds")).alias("value"),
            count("revenue").alias("line_groups"),
        )
        .filter("line_groups > 0")
    )
    status_counts = (
        order_rollups.filter(col("order_status_id").isin(*STATUSES))
        .groupBy(
            lit("orders_by_status").alias("card"),
            *_FILTER_COLUMNS,
            "month",
            col("order_status_id").alias("label"),
        )
        .agg(F.sum("orders").cast("double").alias("value"))
    )
    cards = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [net_revenue, status_counts, _rank_top_sellers(line_rollups)],
    )
    return cards.select("card", *_FILTER_COLUMNS, "month", "label", "position", "value")


def _add_rollups(totals: DataFrame, *columns: str) -> DataFrame:
    return reduce(
        lambda df, column: add_rollup_rows(df, column, _ALL_FLAG_COLUMNS[column]),
        columns,
        totals,
    )


def _rank_top_sellers(line_rollups: DataFrame) -> DataFrame:
    stack_args = (
        "'top_brands', nullif(brand, ''), 'top_categories', nullif(own_category, ''), "
        f"'top_affiliates', if(affiliate_id != '', coalesce(affiliate_name, '{UNNAMED_AFFILIATE}'), NULL)"
    )
    rank_window = Window.partitionBy("card", *_FILTER_COLUMNS).orderBy(
        F.round("value", 2).desc(), "label"
    )
    return (
        line_rollups.selectExpr(
            *_FILTER_COLUMNS, "revenue", f"stack(3, {stack_args}) AS (card, label)"
        )
        .filter("label IS NOT NULL")
        .groupBy("card", *_FILTER_COLUMNS, "label")
        .agg(F.sum("revenue").alias("value"))
        .withColumn("position", row_number().over(rank_window))
        .filter(
            f"position <= {TOP_SELLERS} AND (card != 'top_affiliates' OR position <= {TOP_AFFILIATES})"
        )
    )
