"""Order status history (SCD Type 2), which the upserted orders table does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.operators.ordering import SLICE_COLUMN, assign_range_slices, number_runs
from tillhouse.sources import api
from tillhouse.storage.scratch import materialize

_ARRIVAL_ORDER = ("page_id", "position")


def status_history(raw_orders: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per order and run of consecutive identical statuses, with its validity interval.

    The stored row counts as an order's first observation and has no timestamp. Orders absent from the API
    pages have only that observation and bypass sorting.
    """
    status_exprs = ("orderid AS order_id", "statusdescription AS status")
    records = api.select_valid_records(api.parse_pages(pages, api.ORDERS)).selectExpr(
        *status_exprs, "fetched_at", *_ARRIVAL_ORDER
    )
    records = assign_range_slices(materialize(records), ["order_id", *_ARRIVAL_ORDER])
    api_order_ids = records.select("order_id").distinct()
    stored_orders = raw_orders.selectExpr(*status_exprs)

    initial_observations = stored_orders.join(
        api_order_ids, "order_id", "left_semi"
    ).withColumn(SLICE_COLUMN, lit(-1))
    observations = records.unionByName(initial_observations, allowMissingColumns=True)
    unmatched_orders = stored_orders.join(
        api_order_ids, "order_id", "left_anti"
    ).selectExpr("*", "1 AS version_no", "true AS is_current", "1L AS observations")
    versions = _versions(
        number_runs(observations, "order_id", _ARRIVAL_ORDER, "status")
    )
    return versions.unionByName(unmatched_orders, allowMissingColumns=True)


def _versions(observations: DataFrame) -> DataFrame:
    """Aggregate each run into one version. Observations are also copied to the previous run to set its `valid_to`."""
    first_seen_expr = f"min_by(fetched_at, struct({', '.join(_ARRIVAL_ORDER)}))"
    return (
        observations.selectExpr(
            "*", "stack(2, int(run), true, int(run - 1), false) AS (version_no, own)"
        )
        .filter("version_no > 0")
        .groupBy("order_id", "version_no")
        .agg(
            expr("any_value(status) FILTER (WHERE own) AS status"),
            expr(f"{first_seen_expr} FILTER (WHERE own) AS valid_from"),
            expr(f"{first_seen_expr} FILTER (WHERE NOT own) AS valid_to"),
            expr("every(own) AS is_current"),
            expr("count_if(own) AS observations"),
        )
    )
