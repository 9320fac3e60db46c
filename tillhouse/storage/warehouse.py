"""A warehouse of tables named `layer.table`, stored under one root and loaded from one landing zone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.merging import latest_per_key, reduced_per_key
from tillhouse.sources.api import STREAMS
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.files import HadoopFiles
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.table import TableLayout, Seed, Table

LAYERS = (
    "raw",
    "upserted",
    "appended",
    "staging",
    "marts",
    "cards",
    "activation",
    "live",
    "audit",
)

# Tables in the `upserted` layer have no declared schema. They all store their key as a string in this column.
RECORD_KEY = "_record_key"

# Physical table layouts. Unlisted tables are written without sorting or partitioning.
LAYOUTS = {
    **{
        f"raw.{stream.table}": TableLayout(key=stream.key)
        for stream in STREAMS.values()
    },
    "raw.customer_events": TableLayout(
        day_column="file_date", sort_by=("user_pseudo_id", "event_datetime")
    ),
    "raw.ga4_customer_behavior": TableLayout(sort_by=("user_pseudo_id",)),
    "raw.ga4_promotion_engagement": TableLayout(
        sort_by=("user_pseudo_id", "promotion_slug")
    ),
    "marts.dim_customers": TableLayout(key="customer_id", sort_by=("customer_id",)),
    "marts.dim_products": TableLayout(sort_by=("sku_id",)),
    "marts.fct_customer_orders": TableLayout(
        day_column="order_date", scattered=True, key="order_id", sort_by=("order_id",)
    ),
    "marts.fct_order_line": TableLayout(
        day_column="order_date", scattered=True, key="order_id", sort_by=("order_id",)
    ),
    "audit.rejected_event_lines": TableLayout(day_column="file_date"),
    "audit.rejected_customer_event_lines": TableLayout(day_column="file_date"),
    "audit.rejected_traffic_lines": TableLayout(day_column="file_date"),
    "live.orders": TableLayout(
        key="orderid",
        sort_by=("orderid",),
        combine=partial(
            latest_per_key,
            key="orderid",
            order=["source_page_id", "source_position"],
            summed=["records_seen"],
        ),
    ),
    "live.customer_activity": TableLayout(
        key="user_pseudo_id",
        sort_by=("user_pseudo_id",),
        combine=partial(
            reduced_per_key,
            key="user_pseudo_id",
            how={"first_seen_at": "min", "last_seen_at": "max"},
        ),
    ),
    "live.customer_activity_events": TableLayout(day_column="day"),
    "live.site_traffic": TableLayout(day_column="day"),
    "live.site_traffic_visits": TableLayout(day_column="day"),
    "live.sessions": TableLayout(day_column="day"),
    "live.abandoned_carts": TableLayout(day_column="day"),
    "live.abandoned_carts_marks": TableLayout(day_column="day"),
}


class Warehouse:
    """A catalog of the tables under `root`.

    Raw tables already in the landing zone seed the warehouse. They are read in place until a load
    supersedes them, and the landing zone is never written to.
    """

    def __init__(self, landing: LandingZone, root: str) -> None:
        self.spark = landing.spark
        self.landing = landing
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create a temporary warehouse over `data_dir` that lasts until the Spark application ends."""
        return cls(LandingZone(spark, data_dir), new_scratch_path(spark))

    def table(self, name: str) -> Table:
        """Return a handle to the table named `layer.table`, whether or not it exists yet."""
        if name not in self._tables:
            path = f"{self.root}/{name.replace('.', '/')}"
            layout = LAYOUTS.get(
                name,
                TableLayout(key=RECORD_KEY if name.startswith("upserted.") else None),
            )
            self._tables[name] = Table(self.spark, path, layout, self._seed(name))
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return its stored rows."""
        table = self.table(name)
        return table.read(table.replace(df))

    def table_names(self) -> list[str]:
        """List the names of all readable tables."""
        files = HadoopFiles(self.spark)
        names = {
            f"{layer}.{name}"
            for layer in LAYERS
            for name in files.sizes(f"{self.root}/{layer}")
        }
        names.update(f"raw.{stream.table}" for stream in STREAMS.values())
        return [name for name in sorted(names) if self.table(name).exists()]

    def _seed(self, name: str) -> Seed | None:
        for stream in STREAMS.values():
            if name == f"raw.{stream.table}" and self.landing.has(stream.table):
                return Seed(self.landing.path(stream.table), stream.table_schema)
        return None
