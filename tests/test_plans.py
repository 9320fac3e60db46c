"""Tests for warehouse builds, quality gates, refreshes, incremental merges and resets."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.comparing import run_reference_sql, connect, records, rows, settings
from tests.store import Stopped, event, item, order, page, profile, populate_valid_store
from tillhouse import plain_sql
from tillhouse.dashboard.refresh import refresh_cards
from tillhouse.ingest import api_loads, customer_scan
from tillhouse.models import lineage
from tillhouse.plans import catalog, queries, refresh, views
from tillhouse.plans.build import PROMOTION_ERRORS_TABLE, build
from tillhouse.plans.gate import BUILD_STATUS_TABLE, build_gated
from tillhouse.plans.merge import ORDER_FACTS, merge_changes, merge_orders
from tillhouse.plans.release import ReleasedMarts, superseded_folders
from tillhouse.quality.checks import ChecksFailedError
from tillhouse.quality.suites import SUITES
from tillhouse.sources import api
from tillhouse.sources.events import NoEventFiles
from tillhouse.storage.warehouse import Warehouse

ORDERS = "stg_customer_orders"
ITEMS = "stg_customer_order_items"
REFUNDS = "stg_customer_refunds"


def test_lineage_of_marts_with_multiple_parents():
    multi_parent_marts = {
        name: parents
        for name in lineage.PUBLISHED_MODELS
        if len(parents := lineage.parents(name)) > 1
    }
    assert multi_parent_marts == {
        "dim_affiliates": {"stg_affiliates", ORDERS},
        "dim_customers": {
            "stg_cdp_customer_profiles",
            ORDERS,
            ITEMS,
            REFUNDS,
            "stg_ga4_customer_behavior",
        },
        "dim_date": {ORDERS, "stg_ga4_site_traffic"},
        "fct_order_line": {ORDERS, ITEMS, "dim_products"},
    }


def test_builds_selected_model_with_parents_and_as_of_date(store):
    warehouse = populate_valid_store(store).warehouse()
    result = build(warehouse, ["dim_customers"], as_of=date(2027, 6, 10))
    assert set(result.names) == {"dim_customers", *lineage.parents("dim_customers")}
    assert rows(warehouse.read("marts.dim_customers"), "age", "recency_days") == [
        (37, 365)
    ]
    assert not {"full_name", "document_id", "primary_email", "birth_date"} & set(
        result.models["dim_customers"].columns
    )
    assert store.spark.newSession().table(f"global_temp.{ORDERS}").count() == 1
    with pytest.raises(ValueError, match="no model"):
        build(warehouse, ["dim_nothing"])


def test_unparseable_promotion_timestamps_are_reported_as_errors(store, caplog):
    store.add(
        "raw_promotions",
        {"name": "Vague", "lastmodifiedutc": "last week"},
        {"name": "Timeless"},
    )
    warehouse = store.warehouse()
    build(warehouse, ["dim_promotions"])
    assert rows(warehouse.read(PROMOTION_ERRORS_TABLE)) == [("Vague", "last week")]
    assert [
        record.levelname
        for record in caplog.records
        if record.name.startswith("tillhouse")
    ] == ["ERROR"]


def test_interrupted_build_is_not_released(store, stop_before):
    warehouse = populate_valid_store(store).warehouse()
    build(warehouse, ORDER_FACTS)
    store.add("raw_orders", order("second", "ana", "2026-06-11", item("sku")))
    stop_before("marts.fct_order_line")
    with pytest.raises(Stopped):
        build(warehouse, ORDER_FACTS)
    assert [ReleasedMarts(warehouse).read(fact).count() for fact in ORDER_FACTS] == [
        1,
        1,
    ]
    assert superseded_folders(warehouse) == []
    build(warehouse, ORDER_FACTS)
    assert [ReleasedMarts(warehouse).read(fact).count() for fact in ORDER_FACTS] == [
        2,
        2,
    ]
    superseded_counts = Counter(
        folder.split("/")[-3] for folder in superseded_folders(warehouse)
    )
    assert superseded_counts == dict.fromkeys(["dim_products", *ORDER_FACTS], 2)


def test_quality_gate_passes_valid_data_and_skips_models_downstream_of_failures(store):
    warehouse = populate_valid_store(store).warehouse()
    report = build_gated(warehouse)
    report.raise_for_failures()
    assert (
        len(report.failures) == 88
        and rows(warehouse.read(BUILD_STATUS_TABLE), "status") == [("passed",)] * 23
    )

    store.add("raw_promotions", {"name": "No slug"})
    store.add(
        "raw_products",
        {"productid": "twin", "brandid": 1, "items": '[{"itemId": "sku"}]'},
    )
    store.add(
        "raw_orders",
        order("second", coupon="unknown", paymentnames="Pix", saleschannel=1),
    )
    with pytest.raises(ChecksFailedError, match="2 of"):
        build_gated(warehouse).raise_for_failures()
    assert rows(
        warehouse.read(BUILD_STATUS_TABLE).filter(
            "status != 'passed' OR model = 'fct_customer_orders'"
        )
    ) == [
        ("dim_products", "failed", 2, 1),
        ("dim_promotions", "skipped", None, None),
        ("fct_customer_orders", "passed", 2, 0),
        ("fct_order_line", "skipped", None, None),
        ("stg_promotions", "failed", 2, 1),
    ]
    assert rows(warehouse.read("marts.dim_promotions"), "promotion_id") == [("spring",)]
    assert ReleasedMarts(warehouse).read("fct_customer_orders").count() == 1
    assert warehouse.read("raw.raw_orders").count() == 2


def failed_checks(connection):
    checks = [
        row
        for suite in ("staging", "dimensions", "facts")
        for row in run_reference_sql(connection, f"check_{suite}")
    ]
    return [check for check in checks if not check["passed"]]


def apply_reference_loads(connection, *streams):
    """Run each stream's reference load SQL and point its raw view at the result."""
    for stream in streams:
        columns = ", ".join(connection.table(stream.table).columns)
        load_sql = plain_sql.statement(stream.table.replace("raw_", "el_"))
        connection.sql(
            f"CREATE TABLE loaded_{stream.name} AS SELECT {columns} FROM ({load_sql})"
        )
        connection.sql(
            f"CREATE OR REPLACE VIEW {stream.table} AS FROM loaded_{stream.name}"
        )
    return connection


def apply_reference_scan(connection, history="web_events"):
    """Replace the `web_events` view with the union of `history` and the events from newer files."""
    sample_event_sql = "SELECT * EXCLUDE (file_date) FROM web_events LIMIT 1"
    [(event_schema,)] = connection.sql(
        f"SELECT typeof(event) FROM ({sample_event_sql}) event"
    ).fetchall()
    connection.sql(
        f"""CREATE TABLE all_events AS FROM {history} UNION ALL
            SELECT file_date, unnest(json_transform(e, '{json.dumps(event_schema)}'))
            FROM ({plain_sql.statement("read_event_lines")})
            WHERE e IS NOT NULL AND file_date > (SELECT max(file_date) FROM web_events)"""
    )
    connection.sql("CREATE OR REPLACE VIEW web_events AS FROM all_events")
    return connection


def test_refresh_loads_profiles_first_resumes_after_interruption_and_is_idempotent(
    store, stop_before, monkeypatch
):
    new_profile = {"identity": {"cdpId": "bia", "userPseudoId": "tablet"}}
    populate_valid_store(store).add(
        "api_pages", page(1, "cdp_customer_profiles", {"profiles": [new_profile]})
    )
    # The second line is intentionally malformed.
    store.export(
        "event_lines",
        "events_20260611.json.gz",
        {"user_pseudo_id": "tablet", "event_date": "20260611"},
        "?",
    )
    stop_before("raw.ga4_site_traffic")
    with pytest.raises(Stopped):
        refresh.refresh(store.warehouse())
    assert not any(
        name.startswith("marts.") for name in store.warehouse().table_names()
    )

    resumed = refresh.refresh(store.warehouse())
    resumed.checks.raise_for_failures()
    customers = store.warehouse().read("marts.dim_customers")
    assert rows(customers, "customer_id", "ga4_total_events") == [
        ("ana", 1),
        ("bia", 1),
    ]

    def spy_read_delivery(pages, stream, read=api_loads.read_delivery):
        deliveries[stream.name] = read(pages, stream)
        return deliveries[stream.name]

    raw_dir = Path(store.warehouse().root, "raw")
    deliveries = {}
    raw_files = sorted(raw_dir.rglob("*"))
    monkeypatch.setattr(api_loads, "read_delivery", spy_read_delivery)
    assert rows(refresh.refresh(store.warehouse()).tables) == rows(resumed.tables)
    assert [delivery.pages for delivery in deliveries.values()] == [0] * 6 and sorted(
        raw_dir.rglob("*")
    ) == raw_files
    assert rows(store.warehouse().read("audit.rejected_event_lines"), "line") == [
        ("?",)
    ]


def test_refresh_fails_without_event_files(store):
    with pytest.raises(NoEventFiles):
        refresh.refresh(store.warehouse())


def test_merge_writes_only_redelivered_orders(store, stop_before):
    order_dates = {
        "moved": "2026-06-01",
        "stays": "2026-06-01",
        "emptied": None,
        "far": "2026-03-01",
    }
    store.add(
        "raw_orders",
        *[
            order(order_id, "ana", day, item("a"), item("b"))
            for order_id, day in order_dates.items()
        ],
    )
    updates = [
        {"orderId": "moved", "authorizedDate": "2026-06-02", "items": [item("c")]},
        {"orderId": "emptied"},
    ]
    warehouse = store.add(
        "api_pages", page(1, "orders", {"orders": updates})
    ).warehouse()
    build(warehouse, ORDER_FACTS)
    stop_before("marts.fct_order_line")
    with pytest.raises(Stopped):
        merge_orders(warehouse)
    merge_orders(warehouse)

    lines = warehouse.table("marts.fct_order_line")
    assert rows(lines.read(lines.current().last_write), "order_id") == [("moved",)]
    assert merge_orders(warehouse) == {}
    store.add("api_pages", page(2, "orders", {"orders": updates}))
    assert rows(merge_orders(warehouse)["fct_order_line"]) == [("emptied",), ("moved",)]
    catalog.publish(warehouse)
    for fact in ORDER_FACTS:
        rebuilt_rows = rows(lineage.Models.of(warehouse).derive(fact))
        assert rows(ReleasedMarts(warehouse).read(fact)) == rebuilt_rows
        assert rows(store.spark.newSession().table(f"marts.{fact}")) == rebuilt_rows


def test_fact_file_count_is_bounded_and_merge_writes_only_affected_lines(
    spark, sample_data
):
    warehouse = Warehouse.scratch(spark, str(sample_data / "sf0.1"))
    warehouse.store("raw.raw_orders", warehouse.read("raw.raw_orders").repartition(32))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.maxPartitionBytes": "1m",
        },
    ):
        build(warehouse, ORDER_FACTS)
    for fact in ORDER_FACTS:
        assert (
            max(
                Counter(
                    Path(file).parent
                    for file in warehouse.read(f"marts.{fact}").inputFiles()
                ).values()
            )
            <= 8
        )
    affected_keys = merge_orders(warehouse)["fct_order_line"]
    lines = warehouse.table("marts.fct_order_line")
    assert (
        lines.count(lines.current().last_write)
        == lines.read().join(affected_keys, "order_id").count()
        < lines.count() / 4
    )


def test_dashboard_cards_after_merge_match_full_build(store):
    def refresh_and_collect_cards():
        return {
            card: rows(warehouse.read(f"cards.{card}"))
            for card, _ in rows(refresh_cards(warehouse))
        }

    warehouse = (
        populate_valid_store(store).add("raw_profiles", profile(2, "bia")).warehouse()
    )
    build(warehouse)
    order_fields = {
        "clientId": "bia",
        "authorizedDate": "2026-06-20",
        "affiliateId": "blog",
        "totalValue": 90,
        "salesChannel": 2,
    }
    new_orders = [
        {
            "orderId": "second",
            "items": [item("sku", 9)],
            "statusDescription": "Faturando",
            **order_fields,
        }
    ]
    store.add("api_pages", page(1, "orders", {"orders": new_orders}))
    merge_orders(warehouse)
    merged_cards = refresh_and_collect_cards()
    assert len(merged_cards) == 21 and merged_cards["affiliate_detail"] == [
        ("blog", "A blog", None, 100.0, 2)
    ]
    build(warehouse)
    assert refresh_and_collect_cards() == merged_cards


def test_building_one_model_also_rebuilds_stale_released_marts(store):
    warehouse = populate_valid_store(store).warehouse()
    build(warehouse, ["dim_channel", "dim_brands"])
    store.add(
        "api_pages",
        page(1, "orders", {"orders": [{"orderId": "second", "salesChannel": 2}]}),
    )
    api_loads.load_stream(warehouse, api.ORDERS)
    assert build(warehouse, ["fct_customer_orders"]).names == [
        ORDERS,
        "dim_channel",
        "fct_customer_orders",
    ]
    assert rows(ReleasedMarts(warehouse).read("dim_channel"), "channel_id") == [
        (1,),
        (2,),
    ]


def test_resumed_merge_updates_all_affected_customers(store, stop_before):
    names = ("seller", "buyer", "browser", "reloaded", "idle", None)
    store.add(
        "raw_profiles",
        *[profile(i, name, f"{name} phone") for i, name in enumerate(names)],
    )
    store.add("raw_orders", order("resold", "seller"), order("kept", "idle"))
    warehouse = store.add("web_events", event("idle phone", "2026-07-01")).warehouse()
    customer_scan.scan_customer_events(warehouse, warehouse.landing.event_history())
    build(warehouse, ["dim_customers"])

    store.add(
        "api_pages",
        page(1, "orders", {"orders": [{"orderId": "resold", "clientId": "buyer"}]}),
    )
    stop_before("marts.dim_customers")
    with pytest.raises(Stopped):
        merge_orders(warehouse)
    store.add(
        "api_pages",
        page(
            2,
            "cdp_customer_profiles",
            {"profiles": [{"identity": {"cdpId": "reloaded"}}, {}]},
        ),
    )
    api_loads.load_stream(warehouse, api.PROFILES)
    store.add("web_events", event("browser phone", "2026-07-02"))
    customer_scan.scan_customer_events(warehouse, warehouse.landing.event_history())

    assert rows(merge_changes(warehouse)["dim_customers"]) == [
        (None,),
        ("browser",),
        ("buyer",),
        ("reloaded",),
        ("seller",),
    ]
    assert rows(
        warehouse.read("marts.dim_customers"),
        "customer_id",
        "total_orders",
        "ga4_total_events",
    ) == [
        (None, 0, None),
        ("browser", 0, 1),
        ("buyer", 1, None),
        ("idle", 1, 1),
        ("reloaded", 0, None),
        ("seller", 0, None),
    ]


def test_publish_includes_empty_mart_and_ignores_interrupted_build(store, stop_before):
    warehouse = store.warehouse()
    build(warehouse, ["fct_customer_orders"])
    store.add("raw_orders", order("first"))
    stop_before("audit.releases")
    with pytest.raises(Stopped):
        build(warehouse, ["fct_customer_orders"])
    assert catalog.publish(warehouse) == [
        f"staging.{ORDERS}",
        "marts.fct_customer_orders",
    ]
    published_df = store.spark.newSession().table("marts.fct_customer_orders")
    assert (
        published_df.count() == 0
        and published_df.dtypes == warehouse.read("marts.fct_customer_orders").dtypes
    )


def test_reset_requires_confirmation_and_preserves_events_and_landing_data(store):
    populate_valid_store(store).add(
        "api_pages", page(1, "orders", {"orders": [{"orderId": "fresh"}]})
    )
    warehouse = store.warehouse()
    refresh.load_events(warehouse, warehouse.landing.event_history())
    views.register_views(warehouse)
    with pytest.raises(PermissionError):
        refresh.reset_and_reload(warehouse)
    assert store.spark.catalog.tableExists(ORDERS)

    result = rows(refresh.reset_and_reload(warehouse, confirmed=True))
    assert {
        ("raw_orders", "reloaded", 1, 1, 1),
        ("ga4_customer_behavior", "kept", 1, 1, 0),
    } < set(result)
    assert not store.spark.catalog.tableExists(ORDERS)
    assert customer_scan.read_cursor(warehouse) == date(2026, 6, 10)
    assert rows(warehouse.landing.table("raw_orders"), "orderid") == [("first",)]
