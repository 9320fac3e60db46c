"""Staging models that rename raw columns to business names, parse timestamps and flatten JSON."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, isnotnull, isnull

from tillhouse.functions.json_text import json_elements
from tillhouse.functions.nulls import or_zero
from tillhouse.functions.numbers import (
    to_integer,
    to_number,
    to_plain_int,
    to_whole_number,
)
from tillhouse.functions.times import parse_compact_date, parse_iso_date, parse_time
from tillhouse.models.vocabulary import platform_channel
from tillhouse.operators.merging import latest_per_key
from tillhouse.operators.rows import repartition_if_small

# Element schemas for the raw tables' JSON arrays, limited to the fields that are read.
_ORDER_ITEM_SCHEMA = (
    "struct<itemId:string,itemName:string,brand:string,category:string,variant:string,"
    "quantity:string,price:string>"
)
_EMAIL_SCHEMA = "struct<address:string,isPrimary:string,verified:string>"
_PHONE_SCHEMA = "struct<verified:string>"
_SUBCATEGORY_SCHEMA = (
    "struct<id:string,name:string,children:array<struct<id:string,name:string>>>"
)

# Select expressions that map raw order columns to business names.
_ORDER_COLUMNS = (
    "orderid AS order_id",
    "clientid AS customer_id",
    "purchased_at",
    "totalvalue AS revenue",
    "shippingvalue AS shipping_value",
    "taxvalue AS tax_value",
    "coupon",
    "paymentnames AS payment_type",
    "status AS order_status_code",
    "statusdescription AS order_status_id",
    "saleschannel AS channel_id",
    "nullif(affiliateid, '') AS affiliate_id",
)


def _select_order_columns(raw_orders: DataFrame, *extra_columns: str) -> DataFrame:
    return raw_orders.withColumn(
        "purchased_at", parse_time("authorizeddate")
    ).selectExpr(*_ORDER_COLUMNS, *extra_columns)


def stg_customer_orders(raw_orders: DataFrame) -> DataFrame:
    """Return one row per order. Unparseable purchase timestamps and missing affiliate IDs become null."""
    return _select_order_columns(raw_orders)


def item_quantity(item: Column) -> Column:
    """Return a parsed order item's quantity in whole units, or 0 if missing or unparseable."""
    return or_zero(to_whole_number(item["quantity"]))


def item_price(item: Column) -> Column:
    """Return a parsed order item's unit price, or 0 if missing or unparseable."""
    return or_zero(to_number(item["price"]))


def itemized_orders(raw_orders: DataFrame) -> DataFrame:
    """Explode orders into one row per item, keeping the staged order columns.

    Items are nested in the order row. Keeping the order columns avoids joining the two largest order tables
    in the order line fact, and lets a date filter be pushed down ahead of item parsing.
    """
    item = col("item")
    return (
        _select_order_columns(repartition_if_small(raw_orders), "items")
        .withColumn("item", explode(json_elements("items", _ORDER_ITEM_SCHEMA)))
        .withColumns({"quantity": item_quantity(item), "price": item_price(item)})
        .selectExpr(
            "* EXCEPT (items, item)",
            "coalesce(item.itemId, '') AS item_id",
            "coalesce(item.itemName, '') AS item_name",
            "coalesce(item.brand, '') AS brand",
            "coalesce(item.category, '') AS category",
            "coalesce(item.variant, '') AS variant",
        )
    )


def stg_customer_order_items(itemized_orders: DataFrame) -> DataFrame:
    """Return one row per order line. Missing item strings default to '' and missing numbers to 0."""
    order_columns = ["customer_id", "order_id", "purchased_at"]
    item_columns = [
        "item_id",
        "item_name",
        "brand",
        "category",
        "variant",
        "quantity",
        "price",
    ]
    return itemized_orders.select(*order_columns, *item_columns)


def stg_customer_refunds(raw_orders: DataFrame) -> DataFrame:
    """Return orders with a non-null raw refund timestamp, even if it cannot be parsed."""
    return (
        raw_orders.filter("refundedat IS NOT NULL")
        .withColumn("refunded_at", parse_time("refundedat"))
        .selectExpr(
            "clientid AS customer_id",
            "orderid AS order_id",
            "refunded_at",
            "refundvalue AS refund_value",
        )
    )


def _get_latest_profiles(raw_profiles: DataFrame) -> DataFrame:
    return latest_per_key(raw_profiles, "identity_cdpid", ["load_seq"])


def customer_devices(raw_profiles: DataFrame) -> DataFrame:
    """Return the device ID from each customer's latest profile, excluding customers without one."""
    return (
        _get_latest_profiles(raw_profiles)
        .selectExpr(
            "identity_cdpid AS customer_id", "identity_userpseudoid AS user_pseudo_id"
        )
        .filter("customer_id IS NOT NULL AND user_pseudo_id != ''")
    )


def stg_cdp_customer_profiles(raw_profiles: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's latest profile, with the primary email and the age reached in the `as_of` year."""
    parsed_profiles = _get_latest_profiles(raw_profiles).withColumns(
        {
            "birth_date": parse_iso_date("descriptive_birthdate"),
            "emails": json_elements("identity_emails", _EMAIL_SCHEMA),
            "phones": json_elements("identity_phones", _PHONE_SCHEMA),
        }
    )
    primary_or_first_email = expr(
        "get(emails, int(greatest(array_position(emails.isPrimary, 'true') - 1, 0)))"
    )
    return parsed_profiles.withColumn("email", primary_or_first_email).selectExpr(
        "identity_cdpid AS customer_id",
        "identity_userpseudoid AS user_pseudo_id",
        "identity_firstname AS first_name",
        "identity_lastname AS last_name",
        "concat(identity_firstname, ' ', identity_lastname) AS full_name",
        "identity_documentid AS document_id",
        "identity_documenttype AS document_type",
        "descriptive_gender AS gender",
        "birth_date",
        f"{as_of.year} - year(birth_date) AS age",
        "descriptive_languagepreference AS language_preference",
        *[
            f"descriptive_communicationpreferences_{channel}optin AS {channel}_opt_in"
            for channel in ("email", "sms", "push", "whatsapp")
        ],
        "nullif(email.address, '') AS primary_email",
        "email.verified <=> 'true' AS email_verified",
        "array_position(phones.verified, 'true') > 0 AS has_verified_phone",
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Return one row per parent product. The category ID is null unless it is a plain integer."""
    return raw_products.withColumn(
        "category_id", to_plain_int(col("categoryid"))
    ).selectExpr(
        "productid AS product_id",
        "productname AS product_name",
        "productreference AS product_reference",
        "description",
        "brand",
        "brandid AS brand_id",
        "link",
        "category_id",
        *[
            f"pricerange_{price_type}price_{bound}price AS {price_type}_price_{bound}"
            for price_type in ("list", "selling")
            for bound in ("low", "high")
        ],
        "categories AS category_paths_json",
        "categoriesids AS category_ids_json",
        "productclusters AS product_clusters_json",
        "properties AS properties_json",
        "items AS bundle_items_json",
    )


def stg_categories(raw_categories: DataFrame) -> DataFrame:
    """Flatten the first three levels of the category tree into one row per node occurrence."""
    roots = raw_categories.withColumn(
        "children", json_elements("children", _SUBCATEGORY_SCHEMA)
    ).selectExpr(
        "id AS category_id",
        "name AS category_name",
        "bigint(NULL) AS parent_category_id",
        "1 AS level",
        "children",
    )
    subcategories = _explode_subcategories(roots, "child.children")
    return (
        roots.drop("children")
        .unionByName(subcategories.drop("children"))
        .unionByName(_explode_subcategories(subcategories))
    )


def _explode_subcategories(parents: DataFrame, *extra_columns: str) -> DataFrame:
    exploded = parents.selectExpr(
        "category_id AS parent_category_id",
        "level + 1 AS level",
        "explode(children) AS child",
    )
    return exploded.select(
        or_zero(to_integer(col("child.id"))).alias("category_id"),
        expr("coalesce(child.name, '') AS category_name"),
        "parent_category_id",
        "level",
        *extra_columns,
    )


def stg_promotions(raw_promotions: DataFrame) -> DataFrame:
    """Return one row per campaign. `utm_campaign` is the slug referenced by coupons and events."""
    return raw_promotions.withColumn(
        "last_modified_at", parse_time("lastmodifiedutc")
    ).selectExpr(
        "utmicampaign AS utm_campaign",
        "name AS promotion_name",
        "description",
        "type AS promotion_type",
        "isactive AS is_active",
        "isarchived AS is_archived",
        "hasmaxpriceperitem AS has_max_price_per_item",
        "maxusage AS max_usage",
        "last_modified_at",
        "utmsource AS utm_source",
        "conditionsids AS condition_ids_json",
    )


def find_unparseable_promotion_times(raw_promotions: DataFrame) -> DataFrame:
    """Return campaigns whose modification timestamp is non-null but unparseable, with the raw value."""
    is_unparseable = isnotnull("lastmodifiedutc") & isnull(
        parse_time("lastmodifiedutc")
    )
    return raw_promotions.filter(is_unparseable).selectExpr(
        "name AS promotion_name", "lastmodifiedutc AS time_text"
    )


def stg_affiliates(raw_affiliates: DataFrame) -> DataFrame:
    """Return one row per affiliate."""
    return raw_affiliates.selectExpr(
        "id AS affiliate_id",
        "name AS affiliate_name",
        "followupemail AS follow_up_email",
        "storehandle AS store_handle",
        "comission AS commission_rate",
    )


def stg_ga4_customer_behavior(behavior: DataFrame) -> DataFrame:
    """Return the behaviour table unchanged, since business column names are applied at load time."""
    return behavior


def stg_ga4_site_traffic(traffic: DataFrame) -> DataFrame:
    """Return per-file traffic counts with a parsed date, a sales channel and '(not set)' for a null medium."""
    return traffic.select(
        parse_compact_date("event_date").alias("traffic_date"),
        "platform",
        platform_channel().alias("channel_id"),
        expr("coalesce(medium, '(not set)') AS medium"),
        "sessions",
        "cart_sessions",
        "purchasing_sessions",
        "visitors",
    )
