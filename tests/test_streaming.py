"""Tests that streaming results match batch results regardless of batch boundaries, input order and interruptions."""

import json
import os
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_store
from tests.comparing import assert_matches_sql, connect, rows
from tests.store import event, july, order, profile
from tillhouse.streaming import (
    abandoned_carts,
    customer_activity,
    micro_batches,
    orders,
    queries,
    sessions,
    site_traffic,
)
from tillhouse.streaming.streams import (
    process_available_files,
    rejects_table_name,
    start,
)

EVENT_STREAMS = [
    abandoned_carts.TABLE,
    customer_activity.TABLE,
    sessions.TABLE,
    site_traffic.TABLE,
]


def interrupt_and_resume(store, stop_before, table):
    stop_before(table, skip=2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        process_available_files(store.warehouse(), table, files_per_batch=1)
    return process_available_files(store.warehouse(), table, files_per_batch=1)


def test_out_of_order_pages_match_batch_result_after_restart(store, stop_before):
    pages = awkward_store.pages(Random(6))
    store.add("raw_orders", order("o1"), order("untouched"))
    for batch_index in range(3):
        store.add("api_pages", *pages[batch_index::3])
    streamed_df = interrupt_and_resume(store, stop_before, orders.TABLE)
    single_batch_df = store.run(queries.stream_order_upsert)
    assert_matches_sql(
        streamed_df.select(single_batch_df.columns),
        connect(store.data),
        "stream_order_upsert",
    )
    rejects = rows(store.warehouse().read(orders.REJECTS_TABLE), "page_id", "position")
    assert rejects and len(rejects) == len(set(rejects))


def test_late_event_merges_two_sessions_and_rewrites_only_nearby_days(store):
    timestamps = (
        "2026-07-01 12:00",
        "2026-07-09 23:40",
        "2026-07-10 00:40",
        "2026-07-20 12:00",
    )
    store.export(
        "web_events",
        "events_20260720.json.gz",
        *[event("phone", ts) for ts in timestamps],
    )
    assert process_available_files(store.warehouse(), sessions.TABLE).count() == 4

    store.export(
        "web_events",
        "events_20260721.json.gz",
        event("phone", "2026-07-10 00:10", "purchase"),
    )
    assert process_available_files(store.warehouse(), sessions.TABLE).count() == 3
    table = store.warehouse().table(sessions.TABLE)
    merged_session = (
        "phone",
        datetime(2026, 7, 9, 23, 40),
        datetime(2026, 7, 10, 0, 40),
        3,
        False,
        True,
        july(10),
    )
    assert rows(table.read(table.current().last_write)) == [merged_session]


def test_late_event_extends_multi_day_session(store):
    timestamps = [
        str(datetime(2026, 7, 1) + timedelta(minutes=30 * step))
        for step in range(6 * 48)
    ]
    store.add("web_events", *[event("kiosk", ts) for ts in timestamps])
    store.add("web_events", event("kiosk", "2026-06-30 23:30"))
    streamed_df = process_available_files(
        store.warehouse(), sessions.TABLE, files_per_batch=2
    )
    assert rows(streamed_df, "started_at", "events") == [
        (datetime(2026, 6, 30, 23, 30), len(timestamps) + 1)
    ]


def test_cart_is_abandoned_as_event_time_advances_and_retracted_by_late_purchase(store):
    def ingest_and_get_abandoned_carts(*events):
        store.add("web_events", *events)
        return rows(process_available_files(store.warehouse(), abandoned_carts.TABLE))

    assert (
        ingest_and_get_abandoned_carts(
            event("phone", "2026-07-01 10:00", "add_to_cart"),
            event("other", "2026-07-02 10:00"),
        )
        == []
    )
    assert ingest_and_get_abandoned_carts(event("other", "2026-07-09 00:00")) == [
        ("phone", datetime(2026, 7, 1, 10))
    ]
    assert (
        ingest_and_get_abandoned_carts(event("phone", "2026-07-02 10:00", "purchase"))
        == []
    )


@pytest.mark.parametrize(
    "table", [abandoned_carts.TABLE, customer_activity.TABLE, sessions.TABLE]
)
def test_stream_tolerates_out_of_range_timestamps(store, table):
    store.add("raw_profiles", profile(1, "ana", "phone"))
    for micros in (1_780_000_000_000_000_000, -(2**62)):
        store.add(
            "web_events",
            event("phone", "2026-07-01", "add_to_cart", event_timestamp=micros),
        )
    assert process_available_files(
        store.warehouse(), table, files_per_batch=2
    ).count() == (2 if table == sessions.TABLE else 1)


def test_running_stream_processes_new_files(store):
    store.export(
        "web_events", "events_20260701.json.gz", event("phone", "2026-07-01", session=1)
    )
    stream = start(store.warehouse(), site_traffic.TABLE, interval="1 second")
    try:
        stream.processAllAvailable()
        store.export(
            "incoming",
            "events_20260702.json.gz",
            event("phone", "2026-07-01", "purchase", session=1),
        )
        os.link(
            store.data / "incoming/events_20260702.json.gz",
            store.data / "web_events/events_20260702.json.gz",
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert rows(
        store.warehouse().read(site_traffic.TABLE), "sessions", "purchasing_sessions"
    ) == [(1, 1)]


def test_stream_writes_rejects_exactly_once_and_ignores_temp_files(store, stop_before):
    # The second line is intentionally malformed.
    store.export(
        "web_events",
        "events_20260701.json.gz",
        event("phone", "2026-07-01", session=1),
        "[",
    )
    store.export(
        "web_events",
        "events_20260702.json.gz._COPYING_",
        event("phone", "2026-07-01", session=2),
    )
    stop_before(site_traffic.TABLE)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        process_available_files(store.warehouse(), site_traffic.TABLE)
    assert rows(
        process_available_files(store.warehouse(), site_traffic.TABLE), "sessions"
    ) == [(1,)]
    assert rows(
        store.warehouse().read(rejects_table_name(site_traffic.TABLE)), "line"
    ) == [("[",)]


def test_micro_batch_compaction_preserves_counts(store, monkeypatch):
    monkeypatch.setattr(micro_batches, "MAX_WRITES_PER_DAY", 2)
    store.add("raw_profiles", profile(1, "ana", "phone"))
    for hour in (10, 11, 10, 12):
        store.add("web_events", event("phone", f"2026-07-01 {hour}:00"))
    streamed_df = process_available_files(
        store.warehouse(), customer_activity.TABLE, files_per_batch=1
    )
    assert rows(streamed_df, "events", "active_days") == [(3, 1)]
    assert (
        store.warehouse()
        .table("live.customer_activity_events")
        .current()
        .writes_on([july(1)])
        == 2
    )


def test_saved_api_responses_can_be_streamed(store):
    folder = store.data / "api_pages" / "orders"
    folder.mkdir(parents=True)
    for page_id, status in ((12, "Faturado"), (3, "Faturando")):
        record = {"orderId": "a", "statusDescription": status}
        (folder / f"{page_id}.json").write_text(
            json.dumps({"orders": [record]}, indent=2)
        )
        streamed_df = process_available_files(store.warehouse(), orders.TABLE)
    assert rows(streamed_df, "statusdescription", "source_page_id", "records_seen") == [
        ("Faturado", 12, 2)
    ]
