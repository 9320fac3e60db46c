"""Build the staging views and marts from the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.models import lineage
from tillhouse.models.customers import customer_favorites
from tillhouse.models.lineage import MART_MODELS, MODELS, PUBLISHED_MODELS, Models
from tillhouse.models.staging import find_unparseable_promotion_times
from tillhouse.operators.rows import create_literal_df
from tillhouse.periods import DEFAULT_AS_OF
from tillhouse.plans.release import release, released_versions
from tillhouse.plans.views import publish_view
from tillhouse.session import run_concurrently
from tillhouse.storage.table import State
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

PROMOTION_ERRORS_TABLE = "audit.unreadable_promotion_times"


class Build:
    """A single build of the models in `names` from a consistent snapshot of the raw layer."""

    def __init__(self, warehouse: Warehouse, names: list[str], as_of: date) -> None:
        self.warehouse = warehouse
        self.names = names
        self.models = Models.of(warehouse, as_of)

    def origin(self, name: str) -> State:
        """Return a mart's lineage metadata (as-of date and source versions), used for change detection."""
        return {
            "as_of": str(self.models.as_of),
            "sources": self.models.raw_versions(name),
        }

    def make(self, name: str) -> None:
        """Publish a staging model as a view, or create or replace a mart's table."""
        if name in MART_MODELS:
            table = self.warehouse.table(lineage.table_name(name))
            self.models[name] = table.read(
                table.replace(self.models.derive(name), self.origin(name))
            )
            return
        if self.names == PUBLISHED_MODELS:
            self._store_missing_event_tables(name)
        if name == "stg_promotions":
            self._report_promotion_times()
        publish_view(self.models, name)

    def row_count(self, name: str) -> int:
        """Return a model's row count. Marts use the count recorded at write time; views must be executed."""
        if name in MART_MODELS:
            return self.warehouse.table(lineage.table_name(name)).count()
        return self.models[name].count()

    def row_counts(self) -> dict[str, int]:
        count_jobs = {name: partial(self.row_count, name) for name in self.names}
        return run_concurrently(self.warehouse.spark, count_jobs)

    def summary(self) -> DataFrame:
        """Return the layer and row count of each model."""
        counts = self.row_counts()
        rows = [
            {"layer": MODELS[name].layer, "model": name, "row_count": counts[name]}
            for name in counts
        ]
        return create_literal_df(
            self.warehouse.spark, rows, "layer string, model string, row_count bigint"
        )

    def _store_missing_event_tables(self, view_name: str) -> None:
        """Materialize the view's missing event tables so that queries on it do not rescan the export."""
        for source in set(MODELS[view_name].inputs).intersection(lineage.EVENT_TABLES):
            table = self.warehouse.table(lineage.table_name(source))
            if not table.exists():
                table.replace(self.models.derive(source))

    def _report_promotion_times(self) -> None:
        error_table = self.warehouse.table(PROMOTION_ERRORS_TABLE)
        if count := error_table.count(
            error_table.replace(
                find_unparseable_promotion_times(self.models["raw_promotions"])
            )
        ):
            log.error(
                "%d promotions have an unreadable modification time; see %s",
                count,
                PROMOTION_ERRORS_TABLE,
            )


def build(
    warehouse: Warehouse,
    names: Iterable[str] = PUBLISHED_MODELS,
    as_of: date = DEFAULT_AS_OF,
) -> Build:
    """Build the named models (all by default) and their upstream models in dependency order.

    Data quality checks do not gate the build, and independent models run concurrently. Each mart is replaced
    atomically, so an interrupted build is safe to rerun. Stale released marts are also rebuilt, so that a
    release never mixes two snapshots of the raw layer.
    """
    run = Build(
        warehouse,
        lineage.with_ancestors([*names, *_find_stale_marts(warehouse)]),
        as_of,
    )
    jobs = {name: partial(run.make, name) for name in run.names}
    dependencies = {name: lineage.parents(name) for name in run.names}
    if {"fct_order_line", "dim_customers"}.issubset(run.names):
        jobs["favorites"] = partial(_derive_favorites_from_line_fact, run.models)
        dependencies["favorites"] = {"fct_order_line"}
        dependencies["dim_customers"].add("favorites")
    run_concurrently(warehouse.spark, jobs, dependencies)
    release(warehouse, run.names, run.models)
    return run


def _find_stale_marts(warehouse: Warehouse) -> list[str]:
    models = Models.of(warehouse)
    released = released_versions(warehouse)

    def get_source_versions(name: str) -> dict[str, int] | None:
        return (
            warehouse.table(lineage.table_name(name))
            .version(released[name])
            .state.get("sources")
        )

    return [
        name
        for name in MART_MODELS
        if name in released and get_source_versions(name) != models.raw_versions(name)
    ]


def _derive_favorites_from_line_fact(models: Models) -> None:
    """Derive favorites from the line fact, which has the same lines as staging, to avoid reparsing every order."""
    models["customer_favorites"] = customer_favorites(models["fct_order_line"])
