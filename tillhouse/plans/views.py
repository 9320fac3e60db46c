"""Expose the warehouse to Spark SQL through temporary views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.lineage import STAGING_MODELS, Models
from tillhouse.periods import DEFAULT_AS_OF
from tillhouse.storage.warehouse import Warehouse


def publish_view(models: Models, name: str) -> DataFrame:
    """Publish a staging model as the view `name`, and as `global_temp.name` for the other sessions."""
    df = models[name]
    df.createOrReplaceTempView(name)
    df.createOrReplaceGlobalTempView(name)
    return df


def drop_staging_views(spark: SparkSession) -> None:
    for name in STAGING_MODELS:
        spark.catalog.dropTempView(name)
        spark.catalog.dropGlobalTempView(name)


def register_views(warehouse: Warehouse, as_of: date = DEFAULT_AS_OF) -> list[str]:
    """Register a temporary view for each staging model and stored table, and return the view names.

    Raw tables and marts use their unqualified names; other tables are prefixed, e.g. `cards_top_brands`.
    """
    models = Models.of(warehouse, as_of)
    view_names = list(STAGING_MODELS)
    for name in STAGING_MODELS:
        publish_view(models, name)
    for table_name in warehouse.table_names():
        view_names.append(
            table_name.removeprefix("raw.").removeprefix("marts.").replace(".", "_")
        )
        warehouse.read(table_name).createOrReplaceTempView(view_names[-1])
    return view_names
