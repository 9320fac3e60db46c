"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.rows import create_literal_df

# Temporary column names used internally by the operators.
TEMP_COLUMN_NAMES = (
    "action",
    "candidates",
    "col",
    "count",
    "key",
    "leaf",
    "node",
    "plan",
    "pos",
    "size",
    "term",
    "url_hash",
)


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        word_id.translate(str.maketrans("0123456789", "abcdefghij"))
        for word_id in word_ids
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_literal_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a column for each name in `TEMP_COLUMN_NAMES` and `extra_columns`, with the name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*TEMP_COLUMN_NAMES, *extra_columns))
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert set(df.select(*TEMP_COLUMN_NAMES).collect()) == {TEMP_COLUMN_NAMES}


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(str(data_dir / f"{table_name}.parquet")).create_view(
            table_name
        )
    return connection
