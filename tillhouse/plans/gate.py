"""A quality-gated build that validates each model before building its downstream models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from tillhouse.models.lineage import PUBLISHED_MODELS, parents
from tillhouse.operators.rows import create_literal_df
from tillhouse.periods import DEFAULT_AS_OF
from tillhouse.plans.build import Build
from tillhouse.plans.release import release
from tillhouse.quality.checks import Check, CheckReport, evaluate
from tillhouse.quality.suites import SUITES, write_check_report
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Warehouse

BUILD_STATUS_TABLE = "audit.build_status"
PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class ModelResult:
    """The build result of one model. Skipped models have no row count or check report."""

    status: str
    row_count: int | None = None
    checks: CheckReport | None = None


def build_gated(warehouse: Warehouse, as_of: date = DEFAULT_AS_OF) -> CheckReport:
    """Build and check all models, skipping those downstream of a failed or skipped model.

    Skipped marts keep their previous version, and raw tables are retained for debugging. New marts are released
    to the dashboard only if all checks pass. Each model's result is written to `BUILD_STATUS_TABLE`; the
    returned report indicates whether any check failed.
    """
    run = Build(warehouse, PUBLISHED_MODELS, as_of)
    results: dict[str, ModelResult] = {}

    def run_model(name: str) -> None:
        results[name] = _build_and_check(run, name, results)

    run_concurrently(
        warehouse.spark,
        {name: partial(run_model, name) for name in run.names},
        after={
            name: parents(name) | _get_referenced_models(name) for name in run.names
        },
    )
    reports = [results[name].checks for name in run.names if results[name].checks]
    combined_report = CheckReport(
        {check: count for report in reports for check, count in report.failures.items()}
    )
    _write_build_status(warehouse, results)
    write_check_report(warehouse, "gate", combined_report)
    if not combined_report.failed:
        release(warehouse, run.names, run.models)
    return combined_report


def _get_model_checks(name: str) -> list[Check]:
    return [check for check in SUITES["all"] if check.model == name]


def _get_referenced_models(name: str) -> set[str]:
    """Return the models that must be built before the relationship checks of `name` can run."""
    return {check.parent[0] for check in _get_model_checks(name) if check.parent}


def _build_and_check(
    run: Build, name: str, results: dict[str, ModelResult]
) -> ModelResult:
    if any(results[parent].status != PASSED for parent in parents(name)):
        return ModelResult(SKIPPED)
    run.make(name)
    skipped = {
        target
        for target in _get_referenced_models(name)
        if results[target].status == SKIPPED
    }
    runnable_checks = [
        check
        for check in _get_model_checks(name)
        if not check.parent or check.parent[0] not in skipped
    ]
    report = evaluate(runnable_checks, run.models)
    return ModelResult(FAILED if report.failed else PASSED, run.row_count(name), report)


def _write_build_status(warehouse: Warehouse, results: dict[str, ModelResult]) -> None:
    rows = [
        {
            "model": name,
            "status": result.status,
            "row_count": result.row_count,
            "failed_checks": len(result.checks.failed) if result.checks else None,
        }
        for name, result in sorted(results.items())
    ]
    schema = "model string, status string, row_count bigint, failed_checks int"
    warehouse.table(BUILD_STATUS_TABLE).replace(
        create_literal_df(warehouse.spark, rows, schema)
    )
