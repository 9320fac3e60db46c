"""Shared training utilities: deterministic partitioning and metric reporting."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillhouse.operators.rows import create_literal_df
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_EXAMPLES_PER_TASK = 200_000


def repartition_deterministically(df: DataFrame, approx_row_count: int) -> DataFrame:
    """Hash-partition and sort by all columns, deriving the number of partitions from `approx_row_count`.

    Solvers sample and aggregate per partition, so their results would otherwise depend on the
    input partitioning.
    """
    num_partitions = approx_row_count // _EXAMPLES_PER_TASK + 1
    return df.repartition(num_partitions, xxhash64(*df.columns)).sortWithinPartitions(
        *df.columns
    )


def report_scores(
    warehouse: Warehouse, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics of a training run and write them to `audit.<model_name>_scores`."""
    log.info("%s: %s", model_name, dict(metrics))
    rows = [{"measure": name, "value": value} for name, value in metrics.items()]
    warehouse.table(f"audit.{model_name}_scores").replace(
        create_literal_df(warehouse.spark, rows, "measure string, value double")
    )
