"""Load API endpoints that have no declared schema, inferring columns and types from the records."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    concat,
    expr,
    get,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)

from tillhouse.ingest.api_loads import write_rejects
from tillhouse.ingest.schema_discovery import nested_fields
from tillhouse.operators.merging import latest_per_key
from tillhouse.operators.rows import (
    create_literal_df,
    repartition_if_small,
    with_column_no_pushdown,
)
from tillhouse.session import run_concurrently
from tillhouse.sources import api
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.table import RESERVED_COLUMNS, Table
from tillhouse.storage.warehouse import RECORD_KEY, Warehouse

log = logging.getLogger(__name__)

# Fail the load above this column count, which indicates that the endpoint uses data values as field names.
MAX_COLUMNS = 2000


@dataclass(frozen=True)
class Endpoint:
    """A stream's name, the dotted path to its records (None for a top-level array) and its optional key field."""

    name: str
    envelope: str | None = None
    key: str | None = None

    @property
    def table(self) -> str:
        return f"{'upserted' if self.key else 'appended'}.{self.name}"


STORE_ENDPOINTS = (
    Endpoint("orders", "orders", key="orderId"),
    Endpoint("products", "products", key="productId"),
    Endpoint("cdp_customer_profiles", "profiles"),
    Endpoint("categories", key="id"),
    Endpoint("promotions", key="name"),
    Endpoint("affiliates", key="id"),
)


def load_endpoint(warehouse: Warehouse, endpoint: Endpoint) -> Table:
    """Load new pages incrementally: upsert the latest record per key, or append all records if there is no key.

    Objects are flattened and arrays kept as JSON text. A column is boolean, bigint or double if all its values
    are, and string otherwise. Adding columns needs no rewrite, while widening a type rewrites the table once.
    Unreadable pages and records without a string or numeric key go to `audit.rejected_endpoint_<name>`.
    """
    table = warehouse.table(endpoint.table)
    after_page = table.state.get("last_page_id")
    pages = warehouse.landing.pages().filter(col("stream") == endpoint.name)
    parsed_df, metrics = materialize_with_metrics(
        _parse_pages(
            pages if after_page is None else pages.filter(col("page_id") > after_page),
            endpoint,
        ),
        last_page_id=F.max("page_id"),
        rejected=F.count("problem"),
    )
    if metrics["last_page_id"] is None:
        return table
    if rejected_count := metrics["rejected"]:
        log.warning("%s: rejected %d pages and records", endpoint.name, rejected_count)
        write_rejects(
            warehouse.table(f"audit.rejected_endpoint_{endpoint.name}"),
            api.select_rejected_records(parsed_df),
            after_page,
        )

    records = parsed_df.filter("problem IS NULL AND fields IS NOT NULL")
    existing_types = _column_types(table)
    evolved_types = _evolve_schema(existing_types, records)
    if any(evolved_types[name] != dtype for name, dtype in existing_types.items()):
        cast_columns = [
            _quoted_column(name).cast(evolved_types[name]).alias(name)
            for name in existing_types
        ]
        table.replace(table.read().select(RECORD_KEY, *cast_columns), table.state)
    if endpoint.key:
        records = latest_per_key(records, RECORD_KEY, ["page_id", "position"])
    flattened_df = with_column_no_pushdown(
        records, "row", expr("struct(fields.name AS names, fields.text AS texts)")
    )
    value_columns = [
        get("row.texts", array_position("row.names", name).cast("int") - 1)
        .cast(dtype)
        .alias(name)
        for name, dtype in evolved_types.items()
    ]
    write = table.upsert if endpoint.key else table.append
    write(
        flattened_df.select(RECORD_KEY, *value_columns),
        {"last_page_id": metrics["last_page_id"]},
    )
    return table


def load_endpoints(warehouse: Warehouse, endpoints: Iterable[Endpoint]) -> DataFrame:
    """Load endpoints concurrently and return each stored column's type, row count and non-null count."""

    def load_and_profile(endpoint: Endpoint) -> list[dict]:
        table = load_endpoint(warehouse, endpoint)
        if not (types := _column_types(table)):
            return []
        total, *non_null_counts = (
            table.read()
            .select(F.count("*"), *[F.count(_quoted_column(name)) for name in types])
            .first()
        )
        return [
            {
                "stream": endpoint.name,
                "column_name": name,
                "column_type": dtype,
                "row_count": total,
                "filled_rows": count,
            }
            for (name, dtype), count in zip(types.items(), non_null_counts, strict=True)
        ]

    stats = run_concurrently(
        warehouse.spark,
        {endpoint: partial(load_and_profile, endpoint) for endpoint in endpoints},
    )
    schema = "stream string, column_name string, column_type string, row_count bigint, filled_rows bigint"
    return create_literal_df(
        warehouse.spark,
        [column for columns in stats.values() for column in columns],
        schema,
    )


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


def _column_types(table: Table) -> dict[str, str]:
    return dict(table.read().drop(RECORD_KEY).dtypes) if table.exists() else {}


def _json_type(value: Column) -> Column:
    """Return a variant's JSON type: object, array, void, boolean, string, bigint or double."""
    return regexp_replace(
        lower(regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)),
        "decimal",
        "double",
    )


def _parse_pages(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Explode pages into records with their key, `fields` and any `problem`; a page with no records yields one row."""

    def describe_field(field: Column) -> Column:
        name = lower(field["path"])
        safe_name = when(
            name.isin(RECORD_KEY, *RESERVED_COLUMNS), concat(name, lit("_"))
        ).otherwise(name)
        value = field["value"]
        return struct(
            safe_name.alias("name"),
            _json_type(value).alias("kind"),
            value.try_cast("string").alias("text"),
        )

    record = col("record")
    all_fields = transform(nested_fields("record"), describe_field)
    leaf_fields = F.filter(
        all_fields, lambda field: ~field["kind"].isin("object", "void")
    )
    key = try_variant_get(
        record, f"$.{endpoint.key}" if endpoint.key else "$", "variant"
    )
    exploded_df = (
        with_column_no_pushdown(
            repartition_if_small(pages),
            "records",
            api.extract_page_elements(endpoint.envelope, "variant"),
        )
        .selectExpr(
            "page_id",
            "records IS NULL AS unreadable",
            "if(records IS NULL, body, NULL) AS body",
            "records",
        )
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (position, record)"
        )
        .withColumn(
            RECORD_KEY,
            when(
                _json_type(key).isin("string", "bigint", "double"),
                key.try_cast("string"),
            ),
        )
    )
    is_missing_key = (
        f"fields IS NOT NULL AND {RECORD_KEY} IS NULL" if endpoint.key else "false"
    )
    return with_column_no_pushdown(
        exploded_df, "fields", when(_json_type(record) == "object", leaf_fields)
    ).selectExpr(
        "* EXCEPT (unreadable, body, record)",
        f"CASE WHEN unreadable THEN '{api.UNREADABLE_PAGE}' WHEN {is_missing_key} THEN '{api.MISSING_KEY}' END AS problem",
        f"if({is_missing_key}, to_json(record), body) AS rejected_text",
    )


def _evolve_schema(
    existing_types: dict[str, str], records: DataFrame
) -> dict[str, str]:
    """Return existing columns followed by new ones, each with the narrowest type that fits all its values."""
    field_types_df = (
        records.select(inline("fields")).groupBy("name").agg(collect_set("kind"))
    )
    types = dict(existing_types)
    for name, incoming_types in field_types_df.orderBy("name").take(MAX_COLUMNS + 1):
        observed = {*incoming_types, existing_types.get(name, incoming_types[0])}
        types[name] = (
            "double"
            if observed == {"bigint", "double"}
            else "string" if len(observed) > 1 else observed.pop()
        )
    if len(types) > MAX_COLUMNS:
        raise ValueError(f"the records have more than {MAX_COLUMNS} different fields")
    return {name: dtype.replace("array", "string") for name, dtype in types.items()}
