"""Model registry and lineage. To add a model, write its transformation function and register it in `MODELS`."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import customers, dimensions, events, facts, staging
from tillhouse.periods import DEFAULT_AS_OF
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.table import TableVersion
from tillhouse.storage.warehouse import Warehouse

RAW, STAGING, MARTS = "raw", "staging", "marts"
# An intermediate model shared by several models or reports. It is neither published nor validated.
STEP = "step"


@dataclass(frozen=True)
class Model:
    """A transformation function and its input DataFrame names. A `dated` model also takes the as-of date."""

    layer: str
    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    dated: bool = False


def _define_model(
    layer: str, derive: Callable[..., DataFrame], *inputs: str, dated: bool = False
) -> Model:
    return Model(layer, derive, inputs, dated)


MODELS = {
    "customer_events": _define_model(
        RAW, events.customer_events, "web_events", "raw_profiles"
    ),
    "ga4_customer_behavior": _define_model(
        RAW, events.customer_behavior, "customer_events"
    ),
    "ga4_promotion_engagement": _define_model(
        RAW, events.promotion_engagement, "customer_events"
    ),
    "ga4_site_traffic": _define_model(RAW, events.site_traffic, "web_events"),
    "itemized_orders": _define_model(STEP, staging.itemized_orders, "raw_orders"),
    "order_lines": _define_model(STEP, facts.order_lines, "itemized_orders"),
    "customer_devices": _define_model(STEP, staging.customer_devices, "raw_profiles"),
    "device_regions": _define_model(STEP, events.device_regions, "customer_events"),
    "customer_regions": _define_model(
        STEP, customers.customer_regions, "customer_devices", "device_regions"
    ),
    "customer_favorites": _define_model(
        STEP, customers.customer_favorites, "stg_customer_order_items"
    ),
    "customer_order_summary": _define_model(
        STEP,
        customers.customer_order_summary,
        "stg_customer_orders",
        "stg_customer_refunds",
        dated=True,
    ),
    "customer_purchases": _define_model(
        STEP, customers.customer_purchases, "raw_profiles", "customer_order_summary"
    ),
    "stg_affiliates": _define_model(STAGING, staging.stg_affiliates, "raw_affiliates"),
    "stg_categories": _define_model(STAGING, staging.stg_categories, "raw_categories"),
    "stg_cdp_customer_profiles": _define_model(
        STAGING, staging.stg_cdp_customer_profiles, "raw_profiles", dated=True
    ),
    "stg_customer_order_items": _define_model(
        STAGING, staging.stg_customer_order_items, "itemized_orders"
    ),
    "stg_customer_orders": _define_model(
        STAGING, staging.stg_customer_orders, "raw_orders"
    ),
    "stg_customer_refunds": _define_model(
        STAGING, staging.stg_customer_refunds, "raw_orders"
    ),
    "stg_ga4_customer_behavior": _define_model(
        STAGING, staging.stg_ga4_customer_behavior, "ga4_customer_behavior"
    ),
    "stg_ga4_site_traffic": _define_model(
        STAGING, staging.stg_ga4_site_traffic, "ga4_site_traffic"
    ),
    "stg_products": _define_model(STAGING, staging.stg_products, "raw_products"),
    "stg_promotions": _define_model(STAGING, staging.stg_promotions, "raw_promotions"),
    "dim_affiliates": _define_model(
        MARTS, dimensions.dim_affiliates, "stg_affiliates", "stg_customer_orders"
    ),
    "dim_brands": _define_model(MARTS, dimensions.dim_brands, "stg_products"),
    "dim_categories": _define_model(MARTS, dimensions.dim_categories, "stg_categories"),
    "dim_channel": _define_model(MARTS, dimensions.dim_channel, "stg_customer_orders"),
    "dim_customers": _define_model(
        MARTS,
        customers.dim_customers,
        "stg_cdp_customer_profiles",
        "stg_ga4_customer_behavior",
        "customer_order_summary",
        "customer_favorites",
    ),
    "dim_date": _define_model(
        MARTS, dimensions.dim_date, "stg_customer_orders", "stg_ga4_site_traffic"
    ),
    "dim_order_status": _define_model(
        MARTS, dimensions.dim_order_status, "stg_customer_orders"
    ),
    "dim_payment_methods": _define_model(
        MARTS, dimensions.dim_payment_methods, "stg_customer_orders"
    ),
    "dim_products": _define_model(MARTS, dimensions.dim_products, "stg_products"),
    "dim_promotions": _define_model(MARTS, dimensions.dim_promotions, "stg_promotions"),
    "fct_customer_orders": _define_model(
        MARTS, facts.fct_customer_orders, "stg_customer_orders"
    ),
    "fct_order_line": _define_model(
        MARTS, facts.fct_order_line, "order_lines", "dim_products"
    ),
    "fct_site_traffic": _define_model(
        MARTS, facts.fct_site_traffic, "stg_ga4_site_traffic"
    ),
}

EVENT_TABLES = ["ga4_customer_behavior", "ga4_promotion_engagement", "ga4_site_traffic"]
STAGING_MODELS = [name for name, model in MODELS.items() if model.layer == STAGING]
MART_MODELS = [name for name, model in MODELS.items() if model.layer == MARTS]
PUBLISHED_MODELS = STAGING_MODELS + MART_MODELS

# An intermediate model that contains the rows of published models relies on their data quality checks.
_CHECKED_VIA = {"itemized_orders": ("stg_customer_orders", "stg_customer_order_items")}


def parents(name: str) -> set[str]:
    """Return the staging models and marts that a mart directly depends on. Staging models have no parents."""
    if MODELS[name].layer == STAGING:
        return set()
    sources = _CHECKED_VIA.get(name, MODELS[name].inputs)
    return set().union(
        *[
            {source} if source in PUBLISHED_MODELS else parents(source)
            for source in sources
        ]
    )


def with_ancestors(names: Iterable[str]) -> list[str]:
    """Return the named staging models and marts along with all their published ancestors."""
    selected = set(names)
    if unknown := selected.difference(PUBLISHED_MODELS):
        raise ValueError(f"there is no model called {', '.join(sorted(unknown))}")
    selected.update(*[with_ancestors(parents(name)) for name in selected])
    return [name for name in PUBLISHED_MODELS if name in selected]


def upstream(name: str) -> set[str]:
    """Return all direct and transitive dependencies of a model."""
    inputs = MODELS[name].inputs if name in MODELS else ()
    return set(inputs).union(*map(upstream, inputs))


def table_name(name: str) -> str:
    """Return the layer-qualified name of a raw table or mart."""
    return f"{MODELS[name].layer if name in MODELS else RAW}.{name}"


class Models:
    """Resolves any raw table or model to a DataFrame by name: `models["fct_order_line"]`.

    Tables stored in the `warehouse` are read from there, and everything else is derived lazily from its
    inputs. Each name is resolved once, so all DataFrames of an instance share a consistent snapshot.
    `versions` holds the pinned version of each stored table.
    """

    def __init__(
        self,
        landing: LandingZone,
        as_of: date = DEFAULT_AS_OF,
        warehouse: Warehouse | None = None,
    ):
        self.landing = landing
        self.as_of = as_of
        self._warehouse = warehouse
        self.versions: dict[str, int] = {}
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
    ) -> Models:
        """Create models that read directly from a landing directory, without a warehouse."""
        return cls(LandingZone(spark, data_dir), as_of)

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        as_of: date = DEFAULT_AS_OF,
        versions: Mapping[str, int] | None = None,
    ) -> Models:
        """Create warehouse-backed models pinned to `versions`. Unlisted tables use their current version."""
        models = cls(warehouse.landing, as_of, warehouse)
        models.versions.update(versions or {})
        return models

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames.setdefault(name, self._resolve(name))
        return self._frames[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        """Override `name` with `rows` for downstream models resolved after this call."""
        self._frames[name] = rows

    def derive(self, name: str) -> DataFrame:
        """Compute the model from its inputs, even if a stored version exists."""
        model = MODELS[name]
        return model.derive(
            *[self[source] for source in model.inputs],
            *([self.as_of] if model.dated else []),
        )

    def raw_versions(self, *names: str) -> dict[str, int]:
        """Return the version of each stored raw table upstream of the named models."""
        sources = {
            source
            for name in names
            for source in upstream(name)
            if table_name(source).startswith(RAW)
        }
        return {
            source: version.number
            for source in sorted(sources)
            if (version := self.stored_version(source))
        }

    def stored_version(self, name: str) -> TableVersion | None:
        """Return the version of a raw table or mart that this instance reads, or None if it is not stored."""
        if not self._warehouse or (
            name in MODELS and MODELS[name].layer not in (RAW, MARTS)
        ):
            return None
        table = self._warehouse.table(table_name(name))
        if name not in self.versions and not table.exists():
            return None
        return table.version(self.versions.setdefault(name, table.current().number))

    def _resolve(self, name: str) -> DataFrame:
        if name == "web_events":
            return self.landing.event_history().read()
        version = self.stored_version(name)
        if name in MODELS and not version:
            return self.derive(name)
        return (
            self._warehouse.table(table_name(name)).read(version)
            if self._warehouse
            else self.landing.table(name)
        )
