"""Entry points that compute each dashboard card directly from the raw tables in `data_dir`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboard import customers, refresh, regions, sales, traffic, trends
from tillhouse.dashboard.filters import UNFILTERED, FilterSelection
from tillhouse.models.events import filter_events_by_period
from tillhouse.models.lineage import Models
from tillhouse.periods import DEFAULT_PERIOD, Period
from tillhouse.plans.build import build
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.warehouse import Warehouse


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    setting: FilterSelection = UNFILTERED,
) -> DataFrame:
    """Build the marts in a scratch warehouse, materialize all cards and return their row counts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    build(warehouse, refresh.REQUIRED_MARTS)
    return refresh.refresh_cards(warehouse, period, setting)


def filtered_sales_cards(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    setting: FilterSelection | None = None,
) -> DataFrame:
    """Return net revenue, status counts and top-N lists for all filter combinations, or only `setting` if given."""
    warehouse = Warehouse.scratch(spark, data_dir)
    build(warehouse, refresh.SALES_MARTS)
    cards = refresh.refresh_filtered_cards(warehouse, period)
    return setting.cards(cards) if setting else cards


def _filtered_sales_models(
    spark: SparkSession, data_dir: str, setting: FilterSelection
) -> Models:
    """Return models with the dashboard filters applied to orders and order lines."""
    models = Models.over(spark, data_dir)
    if setting.chosen:
        get_customer_regions = partial(models.derive, "customer_regions")
        orders = models["fct_customer_orders"]
        lines = models["order_lines"]
        models["fct_customer_orders"] = setting.orders(
            orders, lines, get_customer_regions
        )
        models["order_lines"] = setting.lines(lines, get_customer_regions)
    return models


def monthly_revenue(
    spark: SparkSession, data_dir: str, setting: FilterSelection = UNFILTERED
) -> DataFrame:
    """Return revenue per month over the full history."""
    return sales.monthly_revenue(
        _filtered_sales_models(spark, data_dir, setting)["order_lines"]
    )


def sales_scorecard(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    setting: FilterSelection = UNFILTERED,
) -> DataFrame:
    """Return GMV, orders, average ticket, cancellation rate, active customers and SKUs sold per month."""
    return sales.sales_scorecard(
        _filtered_sales_models(spark, data_dir, setting)["order_lines"], period
    )


def net_revenue_by_month(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    setting: FilterSelection = UNFILTERED,
) -> DataFrame:
    """Return monthly revenue net of refunds, excluding cancelled orders."""
    models = _filtered_sales_models(spark, data_dir, setting)
    return sales.net_revenue_by_month(
        models["order_lines"],
        models["fct_customer_orders"],
        models["stg_customer_refunds"],
        period,
    )


def orders_by_status(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    setting: FilterSelection = UNFILTERED,
) -> DataFrame:
    """Count orders by month and fulfilment status."""
    return sales.orders_by_status(
        _filtered_sales_models(spark, data_dir, setting)["fct_customer_orders"], period
    )


def orders_by_weekday_channel(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    setting: FilterSelection = UNFILTERED,
) -> DataFrame:
    """Count orders in the period by weekday and sales channel."""
    return sales.orders_by_weekday_channel(
        _filtered_sales_models(spark, data_dir, setting)["fct_customer_orders"], period
    )


def oldest_open_orders(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    setting: FilterSelection = UNFILTERED,
) -> DataFrame:
    """Return the five oldest orders in the period that are still awaiting an invoice."""
    return sales.oldest_open_orders(
        _filtered_sales_models(spark, data_dir, setting)["fct_customer_orders"], period
    )


def top_brands(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    setting: FilterSelection = UNFILTERED,
) -> DataFrame:
    """Return the top ten brands by revenue in the period."""
    return sales.top_sellers(
        _filtered_sales_models(spark, data_dir, setting)["order_lines"], "brand", period
    )


def top_categories(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    setting: FilterSelection = UNFILTERED,
) -> DataFrame:
    """Return the top ten categories by revenue in the period."""
    return sales.top_sellers(
        _filtered_sales_models(spark, data_dir, setting)["order_lines"],
        "category",
        period,
    )


def top_affiliates(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    setting: FilterSelection = UNFILTERED,
) -> DataFrame:
    """Return the top five affiliates by revenue in the period."""
    models = _filtered_sales_models(spark, data_dir, setting)
    return sales.top_affiliates(models["order_lines"], models["stg_affiliates"], period)


def affiliate_detail(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each affiliate's commission rate, lifetime revenue and order count in the period."""
    models = Models.over(spark, data_dir)
    return sales.affiliate_detail(
        models["dim_affiliates"], models["fct_customer_orders"], period
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue by the customer's most frequent browsing region."""
    models = Models.over(spark, data_dir)
    return regions.revenue_by_region(models["order_lines"], models["customer_regions"])


def kpi_cube(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return monthly sales KPIs for every combination of the category, region and channel filters."""
    models = Models.over(spark, data_dir)
    return regions.kpi_cube(models["order_lines"], models["customer_regions"], period)


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer and non-buyer counts, mean lifetime value and mean recency."""
    return customers.customer_value_summary(
        Models.over(spark, data_dir)["customer_purchases"]
    )


def repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of buyers who order again within 30, 60 and 90 days."""
    return customers.repurchase_rate(
        Models.over(spark, data_dir)["fct_customer_orders"]
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of buyers in each segment who order 0 to 9 months after their first order."""
    models = Models.over(spark, data_dir)
    return customers.cohort_retention(
        models["fct_customer_orders"], models.landing.table("customer_segments")
    )


def revenue_boxplot_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact box plot statistics of net revenue per buyer, grouped by purchase recency."""
    return customers.revenue_boxplot_by_recency(
        Models.over(spark, data_dir)["customer_purchases"]
    )


def opt_in_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers opted in to each contact channel."""
    return customers.opt_in_shares(
        Models.over(spark, data_dir)["stg_cdp_customer_profiles"]
    )


def _site_traffic(
    spark: SparkSession, data_dir: str, period: Period | None
) -> DataFrame:
    models = Models.over(spark, data_dir)
    if period:
        models["web_events"] = filter_events_by_period(models["web_events"], period)
    return models["fct_site_traffic"]


def conversion_by_month(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the monthly session-to-purchase conversion rate."""
    return traffic.conversion_by_month(_site_traffic(spark, data_dir, period), period)


def sales_funnel(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the session, cart and purchase funnel for the period."""
    return traffic.sales_funnel(_site_traffic(spark, data_dir, period), period)


def session_flow_by_medium(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the period's session flow through each medium to cart and purchase."""
    return traffic.session_flow_by_medium(
        _site_traffic(spark, data_dir, period), period
    )


def revenue_trend_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 30 days of actual revenue and its forecast from the landing zone."""
    return trends.trend_window(LandingZone(spark, data_dir).table("revenue_trend"))


def order_volume_trend_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 30 days of actual order volume and its forecast from the landing zone."""
    return trends.trend_window(LandingZone(spark, data_dir).table("order_volume_trend"))
