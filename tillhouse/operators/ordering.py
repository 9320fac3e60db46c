"""Ranking, running totals and run numbering (gaps and islands) for groups of any size.

A window over a whole group sorts it in a single task. These operators range-partition the rows into evenly
sized slices, compute within each slice, and then derive group-wide offsets from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    max_by,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from tillhouse.storage.scratch import materialize

SLICE_COLUMN = "_slice"


def top_n_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the first `n` rows sorted by `order`, with a 1-based `position` column."""
    keyed = df.select(struct(*order).alias("sort_key"), struct("*").alias("row"))
    collected = (
        keyed.orderBy("sort_key")
        .limit(n)
        .agg(collect_list(struct("*")).alias("leaders"))
    )
    ranked = collected.select(posexplode(sort_array("leaders")))
    return ranked.selectExpr("pos + 1 AS position", "col.row.*")


def assign_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `SLICE_COLUMN`, a range partition ID that is non-decreasing along `order`.

    Range boundaries are sampled, so the result is materialized to give every consumer the same slices.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def running_totals(
    df: DataFrame, group_column: str, order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add the sum of `weight` over the group's earlier rows (`preceding`) and over all its rows (`group_total`).

    `group_column` must not contain nulls, and `order` must be unique within a group.
    """
    sliced = assign_range_slices(df, [group_column, *order])
    group_window = Window.partitionBy(group_column)
    offsets = (
        sliced.groupBy(group_column, SLICE_COLUMN)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            group_column,
            SLICE_COLUMN,
            (
                F.sum("_weight").over(group_window.orderBy(SLICE_COLUMN))
                - col("_weight")
            ).alias("preceding"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    preceding_in_slice = (
        F.sum(weight).over(
            Window.partitionBy(group_column, SLICE_COLUMN).orderBy(*order)
        )
        - weight
    )
    return (
        sliced.join(offsets, [group_column, SLICE_COLUMN])
        .withColumn("preceding", col("preceding") + preceding_in_slice)
        .drop(SLICE_COLUMN)
    )


def value_ranks(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    """For each distinct value in a group, count equal (`copies`), smaller (`preceding`) and all (`group_total`) rows."""
    value_counts = df.groupBy(group_column, value_column).agg(
        count("*").alias("copies")
    )
    return running_totals(value_counts, group_column, [value_column], col("copies"))


def number_runs(
    sliced: DataFrame, group_column: str, order: Sequence[str], value_column: str
) -> DataFrame:
    """Add a `run` number that starts at 1 in each group and increments whenever `value_column` changes.

    `sliced` must come from `assign_range_slices`. Comparison is null-safe, and a run may span multiple slices.
    """
    slice_window = Window.partitionBy(group_column, SLICE_COLUMN).orderBy(*order)
    value_struct = struct(value_column)
    is_run_start = ~lag(value_struct).over(slice_window).eqNullSafe(value_struct)
    local_runs = sliced.withColumn("run", is_run_start).withColumn(
        "run", count_if("run").over(slice_window)
    )

    group_window = Window.partitionBy(group_column).orderBy(SLICE_COLUMN)
    offsets = (
        local_runs.groupBy(group_column, SLICE_COLUMN)
        .agg(
            F.max("run").alias("runs"),
            min_by(value_struct, "run").alias("opening"),
            max_by(value_struct, "run").alias("closing"),
        )
        .withColumn(
            "continued",
            lag("closing").over(group_window).eqNullSafe(col("opening")).cast("int"),
        )
        .select(
            group_column,
            SLICE_COLUMN,
            (F.sum(expr("runs - continued")).over(group_window) - col("runs")).alias(
                "_offset"
            ),
        )
    )
    return (
        local_runs.join(offsets, [group_column, SLICE_COLUMN])
        .withColumn("run", expr("run + _offset"))
        .drop(SLICE_COLUMN, "_offset")
    )
