"""Definitions of the store's six API streams, and parsing of response pages into flat records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.json_text import parse_json, scalar_text
from tillhouse.functions.numbers import to_flag, to_integer, to_number
from tillhouse.operators.rows import repartition_if_small, with_column_no_pushdown

PAGE_SCHEMA = "page_id bigint, stream string, fetched_at timestamp, body string"

UNREADABLE_PAGE = "unreadable_page"
MISSING_KEY = "missing_key"

# Type marker for array fields, which are stored as JSON strings.
JSON = "json"


@dataclass(frozen=True)
class Stream:
    """An API endpoint and its target raw table.

    `fields` maps each dotted field path, as named in the API, to a column type or to `JSON`.
    `envelope` is the path to the record array in the response body, or None for a top-level array. Records are
    upserted by `key`, or appended in arrival order if there is no key. `bookmark` is a time column
    whose maximum value is saved with each load.
    """

    name: str
    table: str
    fields: Mapping[str, str]
    envelope: str | None = None
    key: str | None = None
    bookmark: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column_name(path) for path in self.fields]

    @property
    def table_schema(self) -> str:
        metadata_fields = [] if self.key else ["load_seq bigint", "loaded_at timestamp"]
        column_types = (
            "string" if dtype == JSON else dtype for dtype in self.fields.values()
        )
        return ", ".join(
            metadata_fields
            + [
                f"{name} {dtype}"
                for name, dtype in zip(self.columns, column_types, strict=True)
            ]
        )

    def own_pages(self, pages: DataFrame) -> DataFrame:
        return pages.filter(col("stream") == self.name)


def column_name(path: str) -> str:
    """Convert a dotted field path to its raw table column name."""
    return path.replace(".", "_").lower()


# API endpoints with their field names and types.
ORDERS = Stream(
    "orders",
    "raw_orders",
    {
        "orderId": "string",
        "clientId": "string",
        "creationDate": "string",
        "authorizedDate": "string",
        "totalValue": "double",
        "shippingValue": "double",
        "taxValue": "double",
        "coupon": "string",
        "paymentNames": "string",
        "status": "string",
        "statusDescription": "string",
        "salesChannel": "int",
        "affiliateId": "string",
        "refundedAt": "string",
        "refundValue": "double",
        "items": JSON,
    },
    envelope="orders",
    key="orderid",
    bookmark="creationdate",
)
PRODUCTS = Stream(
    "products",
    "raw_products",
    {
        "productId": "string",
        "productName": "string",
        "productReference": "string",
        "description": "string",
        "brand": "string",
        "brandId": "bigint",
        "link": "string",
        "categoryId": "string",
        "priceRange.listPrice.lowPrice": "double",
        "priceRange.listPrice.highPrice": "double",
        "priceRange.sellingPrice.lowPrice": "double",
        "priceRange.sellingPrice.highPrice": "double",
        "categories": JSON,
        "categoriesIds": JSON,
        "productClusters": JSON,
        "properties": JSON,
        "items": JSON,
    },
    envelope="products",
    key="productid",
)
PROFILES = Stream(
    "cdp_customer_profiles",
    "raw_profiles",
    {
        "identity.cdpId": "string",
        "identity.userPseudoId": "string",
        "identity.documentId": "string",
        "identity.documentType": "string",
        "identity.firstName": "string",
        "identity.lastName": "string",
        "identity.emails": JSON,
        "identity.phones": JSON,
        "descriptive.gender": "string",
        "descriptive.birthDate": "string",
        "descriptive.languagePreference": "string",
        "descriptive.communicationPreferences.emailOptIn": "boolean",
        "descriptive.communicationPreferences.smsOptIn": "boolean",
        "descriptive.communicationPreferences.pushOptIn": "boolean",
        "descriptive.communicationPreferences.whatsappOptIn": "boolean",
    },
    envelope="profiles",
)
CATEGORIES = Stream(
    "categories",
    "raw_categories",
    {"id": "bigint", "name": "string", "children": JSON},
    key="id",
)
PROMOTIONS = Stream(
    "promotions",
    "raw_promotions",
    {
        "name": "string",
        "description": "string",
        "type": "string",
        "isActive": "boolean",
        "isArchived": "boolean",
        "hasMaxPricePerItem": "boolean",
        "maxUsage": "bigint",
        "lastModifiedUtc": "string",
        "utmSource": "string",
        "utmiCampaign": "string",
        "conditionsIds": JSON,
    },
    key="name",
)
AFFILIATES = Stream(
    "affiliates",
    "raw_affiliates",
    {
        "id": "string",
        "name": "string",
        "followUpEmail": "string",
        "storeHandle": "string",
        "comission": "double",
    },
    key="id",
)

STREAMS = {
    stream.name: stream
    for stream in (ORDERS, PRODUCTS, PROFILES, CATEGORIES, PROMOTIONS, AFFILIATES)
}


def read_page_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read `<stream>/<page_id>.json` response files as pages, using the modification time as `fetched_at`."""
    return reader.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    ).selectExpr(
        "bigint(substring_index(_metadata.file_name, '.', 1)) AS page_id",
        "element_at(split(_metadata.file_path, '/'), -2) AS stream",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )


def extract_page_elements(envelope: str | None, element_schema: str) -> Column:
    """Extract the array at dotted path `envelope` from `body`; null if the JSON is invalid or has no such array."""
    path_parts = envelope.split(".") if envelope else []
    schema = (
        "".join(f"struct<`{name}`:" for name in path_parts)
        + f"array<{element_schema}>"
        + ">" * len(path_parts)
    )
    return reduce(getitem, path_parts, parse_json("body", schema))


def parse_pages(pages: DataFrame, stream: Stream) -> DataFrame:
    """Parse the stream's pages in one pass, as input to `select_valid_records` and `select_rejected_records`.

    Return one row per array element, with its `position`, and one row for each page without elements.
    """
    stream_pages_df = repartition_if_small(stream.own_pages(pages))
    parsed_df = with_column_no_pushdown(
        stream_pages_df,
        "records",
        extract_page_elements(stream.envelope, _build_nested_schema(stream.fields)),
    )
    exploded_df = parsed_df.selectExpr(
        "page_id",
        "fetched_at",
        "records IS NULL AS unreadable",
        "if(records IS NULL, body, NULL) AS body",
        "records",
    ).selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (position, record)"
    )
    flattened_df = exploded_df.select(
        "*", *[_extract_field(path, dtype) for path, dtype in stream.fields.items()]
    )
    missing_key_sql = (
        f"record IS NOT NULL AND {stream.key} IS NULL" if stream.key else "false"
    )
    return flattened_df.selectExpr(
        "* EXCEPT (unreadable, body, record)",
        "record IS NOT NULL AS is_record",
        f"CASE WHEN unreadable THEN '{UNREADABLE_PAGE}' WHEN {missing_key_sql} THEN '{MISSING_KEY}' END AS problem",
        f"if({missing_key_sql}, to_json(record), body) AS rejected_text",
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return valid records with `page_id`, `fetched_at`, `position` and the stream's columns."""
    return parsed_df.filter("is_record AND problem IS NULL").drop(
        "is_record", "problem", "rejected_text"
    )


def select_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return unreadable pages and records with a missing key, along with their payloads."""
    return parsed_df.filter("problem IS NOT NULL").select(
        "page_id", "position", "problem", "rejected_text"
    )


def _build_nested_schema(fields: Mapping[str, str]) -> str:
    """Build a nested schema from dotted paths. Strings are parsed as variants to distinguish them from objects."""
    if "" in fields:
        return "variant" if fields[""] == "string" else "string"
    fields_by_parent: dict[str, dict[str, str]] = {}
    for path, dtype in fields.items():
        parent, _, subpath = path.partition(".")
        fields_by_parent.setdefault(parent, {})[subpath] = dtype
    return f"struct<{','.join(f'`{name}`:{_build_nested_schema(subfields)}' for name, subfields in fields_by_parent.items())}>"


def _extract_field(path: str, dtype: str) -> Column:
    value = expr(f"record.{path}")
    if dtype != JSON:
        convert = {"string": scalar_text, "double": to_number, "boolean": to_flag}.get(
            dtype, to_integer
        )
        value = convert(value).try_cast(dtype)
    return value.alias(column_name(path))
