"""Incrementally update the marts after a load, without rebuilding the large ones.

Each mart records the raw table versions it was built from, so changes can be read from those tables' newer
directories alone. A mart's data and source versions are committed atomically. An interrupted merge is
therefore safe to rerun and misses no changes, even if other loads ran in between.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.ingest.api_loads import load_stream
from tillhouse.models import lineage
from tillhouse.models.events import filter_to_known_devices
from tillhouse.models.lineage import MART_MODELS, Models, table_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merging import filter_by_keys
from tillhouse.plans.build import Build
from tillhouse.plans.release import release, released_as_of, released_versions
from tillhouse.session import run_concurrently
from tillhouse.sources import api
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import TableNotFoundError
from tillhouse.storage.warehouse import Warehouse

ORDER_FACTS = ("fct_customer_orders", "fct_order_line")

# Raw tables whose changes can be upserted into each mart by key. Any other change triggers a full rebuild.
_INCREMENTAL_SOURCES = {
    **dict.fromkeys(ORDER_FACTS, frozenset({"raw_orders"})),
    "dim_customers": frozenset(
        {"raw_orders", "raw_profiles", "customer_events", "ga4_customer_behavior"}
    ),
}


def merge_changes(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Update all released marts to match a full build with the same as-of date, and release them together.

    The order facts and customer dimension are upserted for the affected orders and customers only, whose keys
    are returned per mart. Small dimensions are fully rebuilt because values may have been removed.
    """
    names = [name for name in MART_MODELS if name in released_versions(warehouse)]
    if not names:
        raise TableNotFoundError("there is no mart to merge into; build them first")
    run = _Merge(warehouse, names, released_as_of(warehouse))
    affected_keys = run_concurrently(
        warehouse.spark,
        {name: partial(run.update, name) for name in names},
        after={name: lineage.parents(name).intersection(names) for name in names},
    )
    release(warehouse, names, run.models)
    return {
        name: keys_df for name, keys_df in affected_keys.items() if keys_df is not None
    }


def merge_orders(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Load the new order pages, then run `merge_changes`."""
    load_stream(
        warehouse,
        api.ORDERS,
        after_page=warehouse.table("raw.raw_orders").state.get("last_page_id"),
    )
    return merge_changes(warehouse)


class _Merge(Build):
    def update(self, name: str) -> DataFrame | None:
        """Update one mart and return the affected keys, or None if it was fully rebuilt or unchanged."""
        table = self.warehouse.table(table_name(name))
        state = self.origin(name)
        prev_versions = table.state.get("sources", {})
        changed_sources = {
            source
            for source, version in state["sources"].items()
            if prev_versions.get(source) != version
        }
        if not changed_sources:
            return None
        if not all(
            source in _INCREMENTAL_SOURCES.get(name, ())
            and self._only_grew(source, prev_versions)
            for source in changed_sources
        ):
            self.make(name)
            return None
        incremental_models = Models.of(
            self.warehouse, self.models.as_of, state["sources"]
        )
        keys_df = (
            self._narrow_to_orders if name in ORDER_FACTS else self._narrow_to_customers
        )(incremental_models, prev_versions)
        updates_df = materialize(incremental_models.derive(name))
        table.upsert(
            updates_df,
            state,
            emptied=filter_by_keys(
                keys_df, updates_df.select(table.layout.key), table.layout.key, "anti"
            ),
        )
        return keys_df

    def _only_grew(self, source: str, prev_versions: Mapping[str, int]) -> bool:
        return prev_versions.get(source, -1) >= self.models.stored_version(
            source
        ).begun or (
            # Every scan overwrites the behavior table, but its rows only change for devices with new events.
            source == "ga4_customer_behavior"
            and "customer_events" in prev_versions
        )

    def _new_rows(self, source: str, prev_versions: Mapping[str, int]) -> DataFrame:
        return self.warehouse.table(table_name(source)).written_after(
            prev_versions[source], self.models.stored_version(source)
        )

    def _narrow_to_orders(
        self, models: Models, prev_versions: Mapping[str, int]
    ) -> DataFrame:
        """Filter `models` in place to orders loaded after `prev_versions`, and return their IDs."""
        models["raw_orders"] = self._new_rows("raw_orders", prev_versions)
        return models["raw_orders"].selectExpr("orderid AS order_id")

    def _narrow_to_customers(
        self, models: Models, prev_versions: Mapping[str, int]
    ) -> DataFrame:
        """Filter `models` in place to customers with new profile, order or event data, and return their IDs.

        A reloaded order may have been reassigned to another customer, so its previous customer is also affected.
        """
        orders_table = self.warehouse.table("raw.raw_orders")
        new_orders_df = self._new_rows("raw_orders", prev_versions)
        replaced_df = lookup_join(
            orders_table.read(orders_table.version(prev_versions["raw_orders"])),
            new_orders_df.select("orderid"),
            "orderid",
            "semi",
        )
        order_customers_df = (
            new_orders_df.select("clientid")
            .union(replaced_df.select("clientid"))
            .dropna()
        )
        affected_df = order_customers_df.union(
            self._new_rows("raw_profiles", prev_versions).select("identity_cdpid")
        )
        if "customer_events" in prev_versions:
            active_devices_df = (
                self._new_rows("customer_events", prev_versions)
                .select("user_pseudo_id")
                .distinct()
            )
            active_customers_df = lookup_join(
                self.warehouse.read("marts.dim_customers"),
                active_devices_df,
                "user_pseudo_id",
                "semi",
            )
            affected_df = affected_df.union(active_customers_df.select("customer_id"))
        affected_df = materialize(affected_df.toDF("customer_id").distinct())

        models["raw_profiles"] = materialize(
            filter_by_keys(models["raw_profiles"], affected_df, "identity_cdpid")
        )
        models["raw_orders"] = materialize(
            lookup_join(
                models["raw_orders"], affected_df.toDF("clientid"), "clientid", "semi"
            )
        )
        if not models.stored_version("ga4_customer_behavior"):
            models["customer_events"] = filter_to_known_devices(
                models["customer_events"], models["raw_profiles"]
            )
        return affected_df
