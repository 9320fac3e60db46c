"""Entry points that each train a model on `data_dir`, write its output to a scratch warehouse and return it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import clusters, forecast, propensity, showcase
from tillhouse.models.lineage import Models
from tillhouse.periods import DEFAULT_AS_OF, DEFAULT_PERIOD, Period
from tillhouse.storage.warehouse import Warehouse


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Assign each buyer to one of six clusters by recency, frequency and monetary value (RFM)."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return clusters.train_clusters(
        warehouse, Models.of(warehouse, as_of)["customer_purchases"]
    )


def campaign_propensity(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the coupon redemption probability and actual outcome in `period` per customer and active campaign."""
    return propensity.train_propensity(Warehouse.scratch(spark, data_dir), period)


def personalized_showcase(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_PERIOD.start
) -> DataFrame:
    """Recommend ten products to each buyer, excluding those they purchased before `cut_off`."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return showcase.train_showcase(
        warehouse, Models.of(warehouse)["fct_order_line"], cut_off
    )


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical daily revenue and order counts, a backtest of the last 28 days and a 90-day forecast."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return forecast.train_forecast(
        warehouse, Models.of(warehouse)["fct_customer_orders"]
    )
