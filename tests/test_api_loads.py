"""Tests for API page ingestion: upserts, rejected records, idempotency and crash recovery."""

import json
from datetime import UTC, datetime

import pytest

from tests.comparing import records, rows
from tests.store import Stopped, order, page, profile
from tillhouse.ingest.api_loads import load_stream, load_streams
from tillhouse.ingest.endpoints import Endpoint, load_endpoint, load_endpoints
from tillhouse.sources import api
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.warehouse import Warehouse


def orders_page(page_id, *records):
    return page(page_id, "orders", {"orders": records})


def profiles_page(page_id, *customer_ids):
    return page(
        page_id,
        "cdp_customer_profiles",
        {
            "profiles": [
                {"identity": {"cdpId": customer_id}} for customer_id in customer_ids
            ]
        },
    )


def test_upsert_replaces_entire_row_with_latest_record(store):
    store.add(
        "raw_orders", order("kept", coupon="spring"), order("again", coupon="spring")
    )
    store.add(
        "api_pages",
        orders_page(
            9,
            {"orderId": "again", "totalValue": 1},
            {"orderId": "again", "totalValue": "2.50"},
        ),
        orders_page(
            3,
            {"orderId": "new", "totalValue": "n/a"},
            {"orderId": "again", "coupon": "stale"},
        ),
    )
    load = load_stream(store.warehouse(), api.ORDERS)
    assert rows(
        load.rows_with_change(), "orderid", "coupon", "totalvalue", "change"
    ) == [
        ("again", None, 2.5, "replaced"),
        ("kept", "spring", None, "kept"),
        ("new", None, None, "inserted"),
    ]
    assert load.table.count(load.after.last_write) == 2
    for rewrite in (False, True):
        rerun = load_stream(store.warehouse(), api.ORDERS, rewrite=rewrite)
        assert rows(rerun.table.read()) == rows(load.table.read(load.after))
    assert len(rerun.after.parts) == 1


def test_rejected_records_are_stored_with_raw_payload(store):
    # The second body is deliberately truncated.
    store.add(
        "api_pages",
        page(1, "orders", None),
        page(2, "orders", '{"orders":[{'),
        orders_page(3, {"coupon": "x"}),
    )
    warehouse = store.warehouse()
    load_stream(warehouse, api.ORDERS)
    assert rows(warehouse.read("audit.rejected_orders")) == [
        (1, None, "unreadable_page", None),
        (2, None, "unreadable_page", '{"orders":[{'),
        (3, 0, "missing_key", '{"coupon":"x"}'),
    ]


def test_json_objects_and_arrays_are_not_coerced_to_strings_or_keys(store):
    nested_record = {"orderId": 7, "clientId": ["z"], "items": [1]}
    stringified_record = {"orderId": '{"a":1}', "clientId": '["z"]'}
    store.add(
        "api_pages",
        orders_page(1, {"orderId": {"a": 1}}, nested_record, stringified_record),
    )
    load = load_stream(store.warehouse(), api.ORDERS)
    assert rows(load.table.read(), "orderid", "clientid", "items") == [
        ("7", None, "[1]"),
        ('{"a":1}', '["z"]', None),
    ]
    assert load.delivery.rejected_records == 1


def test_inferred_endpoint_schema_adds_columns_and_widens_types(store, stop_before):
    def add_reviews_page(page_id, *reviews):
        return store.add(
            "api_pages", page(page_id, "reviews", {"data": {"list": reviews}})
        ).warehouse()

    endpoint = Endpoint("reviews", "data.list", key="Id")
    first_batch = [
        {"Id": 1, "stars": 4, "by": {"Name": "ana"}, "never": None},
        {"Id": 2, "seen": True},
        {"Id": [3], "odd": 1},
        9,
    ]
    assert load_endpoint(add_reviews_page(1, *first_batch), endpoint).read().dtypes[
        1:
    ] == [
        ("by_name", "string"),
        ("id", "bigint"),
        ("seen", "boolean"),
        ("stars", "bigint"),
    ]
    warehouse = add_reviews_page(
        2, {"Id": "2", "stars": 2.0, "a.b`c": [1], "_version": 5}
    )
    stop_before(endpoint.table, skip=1)
    with pytest.raises(Stopped):
        load_endpoint(warehouse, endpoint)
    assert rows(
        load_endpoints(warehouse, [endpoint]),
        "column_name",
        "column_type",
        "filled_rows",
    ) == [
        ("_version_", "bigint", 1),
        ("a.b`c", "string", 1),
        ("by_name", "string", 1),
        ("id", "string", 2),
        ("seen", "boolean", 0),
        ("stars", "double", 2),
    ]
    assert rows(warehouse.read(endpoint.table), "id", "stars", "by_name") == [
        ("1", 4.0, "ana"),
        ("2", 2.0, None),
    ]
    assert rows(warehouse.read("audit.rejected_endpoint_reviews")) == [
        (1, 2, "missing_key", '{"Id":[3],"odd":1}')
    ]


def test_bookmark_is_saved_but_does_not_filter_records(store):
    recent_record = {"orderId": "a", "creationDate": "2026-07-10"}
    missing_key_record = {"creationDate": "2026-07-30"}
    for api_page in (
        orders_page(1, recent_record, missing_key_record),
        orders_page(2, {"orderId": "b", "creationDate": "2026-01-01"}),
    ):
        summary = load_streams(
            store.add("api_pages", api_page).warehouse(),
            ["orders"],
            new_pages_only=True,
        )
        assert rows(summary, "pages") == [(1,)]
    table = store.warehouse().table("raw.raw_orders")
    assert table.state == {
        "last_page_id": 2,
        "bookmark": datetime(2026, 7, 10, tzinfo=UTC).timestamp(),
    }
    assert rows(table.read(), "orderid") == [("a",), ("b",)]


def test_profile_pages_are_appended_exactly_once_including_late_arrivals(store):
    store.add("raw_profiles", profile(40, "ana"))
    store.add("api_pages", profiles_page(8, "bia", "bia"), profiles_page(5, None))
    load_stream(store.warehouse(), api.PROFILES)
    store.add("api_pages", profiles_page(6, "caio"))
    load = load_stream(store.warehouse(), api.PROFILES)
    actual = rows(load.table.read(), "load_seq", "identity_cdpid")
    assert actual == [(40, "ana"), (41, None), (42, "bia"), (43, "bia"), (44, "caio")]


def test_stream_failure_fails_job_and_retry_is_idempotent(store, stop_before):
    store.add("raw_orders", order("old")).add(
        "api_pages", orders_page(1, {"orderId": "new"}), profiles_page(2, "ana")
    )
    stop_before("raw.raw_orders")
    with pytest.raises(Stopped):
        load_streams(store.warehouse())
    assert rows(store.warehouse().read("raw.raw_orders"), "orderid") == [("old",)]

    summary = load_streams(store.warehouse(), ["orders", "cdp_customer_profiles"])
    assert rows(summary, "stream", "rows_before", "rows_after") == [
        ("cdp_customer_profiles", 1, 1),
        ("orders", 1, 2),
    ]


def test_bootstraps_warehouse_from_saved_responses_only(spark, tmp_path):
    for page_id, name in ((2, "Old"), (10, "New")):
        path = tmp_path / f"landing/api_pages/affiliates/{page_id}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps([{"id": "a", "name": name}], indent=2))
    warehouse = Warehouse(
        LandingZone(spark, f"{tmp_path}/landing"), f"{tmp_path}/warehouse"
    )
    summary = {record["stream"]: record for record in records(load_streams(warehouse))}
    assert (summary["affiliates"]["pages"], summary["affiliates"]["rows_before"]) == (
        2,
        0,
    )
    assert rows(warehouse.read("raw.raw_affiliates"), "id", "name") == [("a", "New")]
    assert warehouse.read("raw.raw_profiles").count() == 0
