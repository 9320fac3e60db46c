"""Utilities for creating and reshaping DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    least,
    lit,
    sequence,
)

_COPIES_PER_BLOCK = 4096

# 1 MB of compressed JSON justifies its own task, but Spark's minimum scan split size is 4 MB.
_MEGABYTE = 1024 * 1024
_MIN_SCAN_MEGABYTES = 4


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Unlike `createDataFrame`, this starts no Python worker."""
    rows_json = json.dumps(list(rows), default=lambda value: value.isoformat())
    records = from_json(
        lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0 if rows_json == "[]" else 1, numPartitions=1).select(
        inline(records)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before an expensive transformation.

    Spark sizes scan tasks by bytes on disk, and JSON compresses so well that a single task can spend many
    seconds parsing a few megabytes. Large inputs and inputs with many files are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_mb = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        // _MEGABYTE
    )
    num_partitions = min(size_mb, num_cores)
    is_small = 1 < size_mb < _MIN_SCAN_MEGABYTES * num_cores
    return (
        df.repartition(num_partitions)
        if is_small and len(df.inputFiles()) < num_partitions
        else df
    )


def with_column_no_pushdown(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how often it is referenced downstream.

    Predicate pushdown inlines projected expressions into the filter, which would parse a JSON document once
    per reference. The optimizer does not inline the output of a generator.
    """
    return df.withColumn(col_name, explode(array(expr)))


def repeat_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row `num_copies` times with a zero-based `index_col`, in blocks to avoid one large array."""
    blocks_df = df.filter(num_copies > 0).withColumn(
        index_col,
        explode(
            sequence(lit(0).cast("bigint"), num_copies - 1, lit(_COPIES_PER_BLOCK))
        ),
    )
    start = col(index_col)
    return blocks_df.withColumn(
        index_col,
        explode(sequence(start, least(start + _COPIES_PER_BLOCK, num_copies) - 1)),
    )
