"""Keeping one current row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct


def latest_per_key(
    rows: DataFrame, key: str, order: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """The whole row that sorts last by `order` for each `key`; null is a key like any other.

    `order` must be unique within a key. The `summed` columns are instead added up over all rows of the key.
    Each task reduces its own rows before the shuffle, so a key that repeats a lot sends one row per task.
    Columns are picked one by one, so that those which nobody asks for are not even read.
    """
    recency = struct(*order) if len(order) > 1 else col(order[0])
    values = [name for name in rows.columns if name != key]
    return rows.groupBy(key).agg(
        *[
            (F.sum(name) if name in summed else max_by(name, recency)).alias(name)
            for name in values
        ]
    )


def reduced_per_key(rows: DataFrame, key: str, how: Mapping[str, str]) -> DataFrame:
    """One row per `key`. Each column is added up, unless `how` names another aggregate function for it."""
    values = [name for name in rows.columns if name != key]
    return rows.groupBy(key).agg(
        *[expr(f"{how.get(name, 'sum')}({name}) AS {name}") for name in values]
    )


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """The `rows` whose `key` is in the one-column `keys`, or with 'left_anti' the others; null equals null."""
    return rows.join(keys.toDF("_listed"), col(key).eqNullSafe(col("_listed")), how)


def upsert_rows(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """`stored` with `changes` in place of the rows that have the same key."""
    return filter_by_keys(stored, changes.select(key), key, "left_anti").unionByName(
        changes
    )
