"""Publish the released models to the Spark catalog as `staging.<model>` and `marts.<model>`.

Each is a persistent view over exactly the Parquet directories of the released version. Replacing a view is
atomic, so readers never see a mix of a model's old and new rows. Querying the views does not require this library.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from tillhouse.models.lineage import (
    MARTS,
    MODELS,
    PUBLISHED_MODELS,
    STAGING,
    Models,
    table_name,
    with_ancestors,
)
from tillhouse.plans.release import released_as_of, released_versions
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Warehouse

# The column to sum when reconciling each model against its source.
CONTROL_TOTALS = {
    "dim_affiliates": "value_accumulated",
    "dim_customers": "total_revenue",
    "fct_customer_orders": "revenue",
    "fct_order_line": "line_amount",
}


def publish(warehouse: Warehouse) -> list[str]:
    """Register the released marts and their upstream staging models, and return the view names.

    A persistent view can only hold SQL text, so staging models are materialized from the release's raw tables.
    The write is skipped if those tables are unchanged. All data is written before any view is replaced.
    """
    spark = warehouse.spark
    released = released_versions(warehouse)
    as_of = released_as_of(warehouse)
    models = Models.of(warehouse, as_of, released)

    def prepare_view_query(name: str) -> str:
        table = warehouse.table(table_name(name))
        if name in released:
            return table.select_statement(table.version(released[name]))
        state = {
            "as_of": str(as_of) if MODELS[name].dated else None,
            "sources": models.raw_versions(name),
        }
        return table.select_statement(
            table.current()
            if table.state == state
            else table.replace(models[name], state)
        )

    names = with_ancestors(name for name in PUBLISHED_MODELS if name in released)
    view_queries = run_concurrently(
        spark, {table_name(name): partial(prepare_view_query, name) for name in names}
    )
    for layer in (STAGING, MARTS):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{warehouse.root}/catalog/{layer}'"
        )
    for name, query in view_queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return list(view_queries)


def inventory(spark: SparkSession) -> list[dict]:
    """Return each model's row count and control total, queried only through the catalog."""

    def get_model_stats(name: str) -> dict:
        amount_expr = (
            f"coalesce(sum({CONTROL_TOTALS[name]}), 0)"
            if name in CONTROL_TOTALS
            else "NULL"
        )
        stats = spark.sql(
            f"SELECT count(*) AS row_count, {amount_expr} AS amount FROM {table_name(name)}"
        ).first()
        return {"layer": MODELS[name].layer, "model": name, **stats.asDict()}

    return list(
        run_concurrently(
            spark, {name: partial(get_model_stats, name) for name in PUBLISHED_MODELS}
        ).values()
    )
