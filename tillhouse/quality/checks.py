"""Not-null, unique and relationship checks, all evaluated in one Spark query."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tillhouse.operators.rows import create_literal_df

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"


class FrameProvider(Protocol):
    """A lookup from model name to DataFrame, such as a dict or `Models`."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class ChecksFailedError(RuntimeError):
    """Raised when one or more data quality checks fail."""


@dataclass(frozen=True)
class Check:
    """A check on a single column. For relationship checks, `parent` is the referenced model and column."""

    model: str
    column: str
    kind: str
    parent: tuple[str, str] | None = None


@dataclass(frozen=True)
class CheckReport:
    """Failure counts per check: null rows, duplicated values or orphaned rows."""

    failures: dict[Check, int]

    @property
    def failed(self) -> list[Check]:
        return [check for check, failures in self.failures.items() if failures]

    def failed_checks(self, model: str) -> int:
        return sum(check.model == model for check in self.failed)

    def raise_for_failures(self) -> None:
        if self.failed:
            names = ", ".join(
                f"{check.model}.{check.column} {check.kind}" for check in self.failed
            )
            raise ChecksFailedError(
                f"{len(self.failed)} of {len(self.failures)} checks failed: {names}"
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            {
                "model": check.model,
                "column_name": check.column,
                "check_name": check.kind,
                "failures": failures,
            }
            for check, failures in self.failures.items()
        ]
        schema = "model string, column_name string, check_name string, failures bigint"
        return create_literal_df(spark, rows, schema).selectExpr(
            "*", "failures = 0 AS passed"
        )


def not_null(model: str, *columns: str) -> list[Check]:
    """Create a not-null check for each column."""
    return [Check(model, column, NOT_NULL) for column in columns]


def key(model: str, column: str) -> list[Check]:
    """Create not-null and uniqueness checks for a key column."""
    return [Check(model, column, NOT_NULL), Check(model, column, UNIQUE)]


def foreign_key(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> list[Check]:
    """Create a check that every non-null value exists in `parent_column`, which defaults to the same name."""
    return [Check(model, column, RELATIONSHIPS, (parent, parent_column or column))]


def evaluate(checks: Sequence[Check], frames: FrameProvider) -> CheckReport:
    """Run all `checks` in a single query without joins, and return one result per check.

    Uniqueness and relationship checks require value counts, which also provide those columns' null counts.
    Nulls in the remaining columns are counted with one global aggregation per model.
    """
    value_checks = [check for check in checks if check.kind != NOT_NULL]
    counted_cols = {(check.model, check.column) for check in value_checks}
    null_checks = [
        check for check in checks if (check.model, check.column) not in counted_cols
    ]
    check_ids = {check: check_id for check_id, check in enumerate(checks)}
    result_dfs = [
        *_count_values(value_checks, check_ids, frames),
        *_count_nulls(null_checks, check_ids, frames),
    ]
    failures = {}
    for check_id, null_count, violation_count in (
        reduce(DataFrame.union, result_dfs).collect() if result_dfs else []
    ):
        check = checks[check_id]
        failures[check] = violation_count
        failures[Check(check.model, check.column, NOT_NULL)] = null_count
    return CheckReport({check: failures.get(check, 0) for check in checks})


def _count_values(
    checks: Sequence[Check], check_ids: Mapping[Check, int], frames: FrameProvider
) -> Iterator[DataFrame]:
    """Unpivot the checked columns and referenced parent keys, then count nulls and violations per check.

    Values are partially aggregated before the shuffle, so a skewed key shuffles only one row per task.
    """
    stack_exprs: dict[str, list[str]] = defaultdict(list)
    for check in checks:
        stack_exprs[check.model].append(
            f"{check_ids[check]}, string({check.column}), false"
        )
        if check.parent:
            parent, column = check.parent
            stack_exprs[parent].append(f"{check_ids[check]}, string({column}), true")
    unpivoted_dfs = [
        frames[model].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (number, value, of_parent)"
        )
        for model, exprs in stack_exprs.items()
    ]
    is_unique_check = col("number").isin(
        [check_ids[check] for check in checks if check.kind == UNIQUE]
    )
    violations = when(expr("value IS NULL OR in_parent"), 0).when(
        is_unique_check, expr("int(rows > 1)")
    )
    if unpivoted_dfs:
        yield (
            reduce(DataFrame.union, unpivoted_dfs)
            .groupBy("number", "value")
            .agg(
                expr("count_if(NOT of_parent) AS rows"),
                F.max("of_parent").alias("in_parent"),
            )
            .groupBy("number")
            .agg(
                expr("sum(if(value IS NULL, rows, 0))"),
                F.sum(violations.otherwise(col("rows"))),
            )
        )


def _count_nulls(
    checks: Sequence[Check], check_ids: Mapping[Check, int], frames: FrameProvider
) -> Iterator[DataFrame]:
    for model in dict.fromkeys(check.model for check in checks):
        exprs = [
            f"{check_ids[check]}, count_if({check.column} IS NULL), 0L"
            for check in checks
            if check.model == model
        ]
        yield frames[model].selectExpr(f"stack({len(exprs)}, {', '.join(exprs)})")
