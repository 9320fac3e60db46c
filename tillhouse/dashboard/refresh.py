"""Materialize each card as a table, so that loading the dashboard does not scan fact tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame

from tillhouse.dashboard import customers, regions, sales, traffic, trends
from tillhouse.dashboard.filters import (
    UNFILTERED,
    FilterSelection,
    build_filtered_cards,
)
from tillhouse.models.staging import stg_customer_refunds
from tillhouse.operators.rows import create_literal_df
from tillhouse.periods import DEFAULT_PERIOD, Period
from tillhouse.plans.release import ReleasedMarts
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.warehouse import Warehouse

SALES_MARTS = (
    "dim_affiliates",
    "dim_customers",
    "fct_customer_orders",
    "fct_order_line",
)
REQUIRED_MARTS = (*SALES_MARTS, "fct_site_traffic")
FILTERED_CARDS = "cards.filtered_sales"


def cards(
    marts: ReleasedMarts, landing: LandingZone, period: Period, filters: FilterSelection
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each card. Period sales cards apply the filters and scan only the period's months."""
    read = cache(marts.read)
    read_customers = partial(read, "dim_customers")

    def read_lines() -> DataFrame:
        return filters.lines(read("fct_order_line", period), read_customers)

    def read_orders() -> DataFrame:
        return filters.orders(
            read("fct_customer_orders", period),
            read("fct_order_line", period),
            read_customers,
        )

    return {
        "revenue_boxplot_by_recency": lambda: customers.revenue_boxplot_by_recency(
            read("dim_customers")
        ),
        "cohort_retention": lambda: customers.cohort_retention(
            read("fct_customer_orders"), landing.table("customer_segments")
        ),
        "repurchase_rate": lambda: customers.repurchase_rate(
            read("fct_customer_orders")
        ),
        "customer_value_summary": lambda: customers.customer_value_summary(
            read("dim_customers")
        ),
        "opt_in_shares": lambda: customers.opt_in_shares(read("dim_customers")),
        "revenue_by_region": lambda: regions.revenue_by_region(
            read("fct_order_line"), read("dim_customers")
        ),
        "monthly_revenue": lambda: sales.monthly_revenue(
            filters.lines(read("fct_order_line"), read_customers)
        ),
        "sales_scorecard": lambda: sales.sales_scorecard(read_lines(), period),
        "net_revenue_by_month": lambda: sales.net_revenue_by_month(
            read_lines(),
            read_orders(),
            stg_customer_refunds(read("raw_orders")),
            period,
        ),
        "orders_by_status": lambda: sales.orders_by_status(read_orders(), period),
        "orders_by_weekday_channel": lambda: sales.orders_by_weekday_channel(
            read_orders(), period
        ),
        "oldest_open_orders": lambda: sales.oldest_open_orders(read_orders(), period),
        "top_brands": lambda: sales.top_sellers(read_lines(), "brand", period),
        "top_categories": lambda: sales.top_sellers(read_lines(), "category", period),
        "top_affiliates": lambda: sales.top_affiliates(
            read_lines(), read("dim_affiliates"), period
        ),
        "affiliate_detail": lambda: sales.affiliate_detail(
            read("dim_affiliates"), read_orders(), period
        ),
        "conversion_by_month": lambda: traffic.conversion_by_month(
            read("fct_site_traffic"), period
        ),
        "sales_funnel": lambda: traffic.sales_funnel(read("fct_site_traffic"), period),
        "session_flow_by_medium": lambda: traffic.session_flow_by_medium(
            read("fct_site_traffic"), period
        ),
        "revenue_trend_window": lambda: trends.trend_window(
            landing.table("revenue_trend")
        ),
        "order_volume_trend_window": lambda: trends.trend_window(
            landing.table("order_volume_trend")
        ),
    }


def refresh_cards(
    warehouse: Warehouse,
    period: Period = DEFAULT_PERIOD,
    filters: FilterSelection = UNFILTERED,
) -> DataFrame:
    """Overwrite each `cards.<name>` table from the latest released marts and return the row counts.

    The release is pinned at the start, so a concurrent build does not affect any card.
    """
    card_builders = cards(ReleasedMarts(warehouse), warehouse.landing, period, filters)

    def write_card(name: str) -> dict:
        table = warehouse.table(f"cards.{name}")
        version = table.replace(
            card_builders[name](), {"period": [str(period.start), str(period.end)]}
        )
        return {"card": name, "row_count": table.count(version)}

    summaries = run_concurrently(
        warehouse.spark, {name: partial(write_card, name) for name in card_builders}
    )
    return create_literal_df(
        warehouse.spark, summaries.values(), "card string, row_count bigint"
    )


def refresh_filtered_cards(
    warehouse: Warehouse, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write five sales cards for every filter combination to `FILTERED_CARDS`, using a single release."""
    marts = ReleasedMarts(warehouse)
    facts = (
        marts.read(fact, period) for fact in ("fct_order_line", "fct_customer_orders")
    )
    refunds = stg_customer_refunds(marts.read("raw_orders"))
    cards_df = build_filtered_cards(
        *facts,
        refunds,
        marts.read("dim_affiliates"),
        marts.read("dim_customers"),
        period,
    )
    return warehouse.store(FILTERED_CARDS, cards_df)
