"""Consistent snapshots of the marts.

Marts are replaced individually, and a completed build records their versions in a release manifest. Readers
that use the manifest never mix tables from different builds or see the output of an incomplete build.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.models.lineage import MART_MODELS, Models, table_name
from tillhouse.periods import DEFAULT_AS_OF, Period
from tillhouse.storage.table import TableNotFoundError
from tillhouse.storage.warehouse import Warehouse

_RELEASES_TABLE = "audit.releases"


def released_versions(warehouse: Warehouse) -> Mapping[str, int]:
    """Return the versions of the released marts and their raw source tables."""
    return warehouse.table(_RELEASES_TABLE).state


def released_as_of(warehouse: Warehouse) -> date:
    """Return the as-of date used to calculate age and recency in the current release."""
    version_number = released_versions(warehouse).get("dim_customers", 0)
    customers_version = warehouse.table(table_name("dim_customers")).version(
        version_number
    )
    return date.fromisoformat(customers_version.state.get("as_of", str(DEFAULT_AS_OF)))


def release(warehouse: Warehouse, names: Collection[str], models: Models) -> None:
    """Release the current versions of the marts in `names`, leaving other released marts unchanged.

    The raw table versions read by `models` are also recorded, since refunds and staging views are served from them.
    """
    mart_versions = {
        name: warehouse.table(table_name(name)).current().number
        for name in names
        if name in MART_MODELS
    }
    if mart_versions:
        warehouse.table(_RELEASES_TABLE).save_state(
            {
                **released_versions(warehouse),
                **models.raw_versions(*mart_versions),
                **mart_versions,
            }
        )


def superseded_folders(warehouse: Warehouse) -> list[str]:
    """List the data directories not referenced by a current or released version, for retention cleanup."""
    retained_versions = {
        table_name(name): [version]
        for name, version in released_versions(warehouse).items()
    }
    return [
        folder
        for name in warehouse.table_names()
        for folder in warehouse.table(name).superseded_folders(
            *retained_versions.get(name, [])
        )
    ]


class ReleasedMarts:
    """A snapshot of the marts, pinned to the latest release at construction time."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._versions = released_versions(warehouse)

    def read(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a released table. If `period` is given, date-partitioned tables are pruned to that range."""
        if name not in self._versions:
            raise TableNotFoundError(f"{name} has not been built")
        table = self._warehouse.table(table_name(name))
        partition_dates = period.days() if period and table.layout.day_column else None
        return table.read(table.version(self._versions[name]), partition_dates)
