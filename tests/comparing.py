"""Helpers for comparing Spark results with expected rows and reference SQL queries."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse import plain_sql
from tillhouse.sources.landing import SCHEMAS

# Columns written as JSON strings. Serialization varies by engine, so they are normalized before comparison.
_JSON_COLUMNS = {
    "el_orders": {"items"},
    "el_products": {
        "categories",
        "categoriesids",
        "productclusters",
        "properties",
        "items",
    },
    "el_profiles": {"identity_emails", "identity_phones"},
    "el_categories": {"children"},
    "el_promotions": {"conditionsids"},
    "customer_events": {"items"},
}


def parametrize_datasets(*datasets: str):
    """Parametrize a test's `data` fixture with the given dataset names."""
    return pytest.mark.parametrize("data", datasets, indirect=True)


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, converting timestamps to naive UTC datetimes."""
    return _to_records(df.toArrow())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    collected = records(df.select(*columns) if columns else df)
    return sorted((tuple(record.values()) for record in collected), key=_sort_key)


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each landing table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = data_dir / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def run_reference_sql(
    connection: duckdb.DuckDBPyConnection, query_name: str
) -> list[dict]:
    """Run the named reference SQL query and return its rows as dictionaries."""
    return _to_records(connection.sql(plain_sql.statement(query_name)).to_arrow_table())


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query_name: str
) -> None:
    """Assert that `df` has the same columns, types and rows as the named reference SQL query."""
    actual = df.toArrow()
    expected = connection.sql(plain_sql.statement(query_name)).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(
        *(
            _normalize_json_columns(
                _to_records(table), _JSON_COLUMNS.get(query_name, set())
            )
            for table in (actual, expected)
        )
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    assert len(actual) == len(expected)
    sorted_results = [
        sorted(result, key=lambda record: _sort_key(record.values()))
        for result in (actual, expected)
    ]
    for left, right in zip(*sorted_results, strict=True):
        assert all(
            _values_match(left[column], right[column]) for column in right
        ), f"{left} != {right}"


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def simulate_large_data(spark: SparkSession):
    """Simulate large inputs: disable automatic broadcasts and partition coalescing, and split skewed partitions."""
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        },
    )


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return df._jdf.queryExecution().executedPlan().toString()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _to_records(table: pa.Table) -> list[dict]:
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return [
        {name: to_naive_utc(value) for name, value in record.items()}
        for record in table.to_pylist()
    ]


def _normalize_json_columns(input_records: list[dict], columns: set[str]) -> list[dict]:
    def normalize_json(text: str | None) -> str | None:
        try:
            parsed = json.loads(text, parse_int=float)
        except (TypeError, ValueError):
            return text
        return json.dumps(parsed, sort_keys=True)

    return [
        {**record, **{name: normalize_json(record[name]) for name in columns}}
        for record in input_records
    ]


def _sort_key(values) -> tuple:
    return tuple(
        (value is not None, round(value, 5) if isinstance(value, float) else value)
        for value in values
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
