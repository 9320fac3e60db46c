"""Tests for incremental event loads from real gzip files."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, connect, rows
from tests.store import Stopped, event, july, profile
from tillhouse.ingest import customer_scan, queries, traffic_scan
from tillhouse.ingest.customer_scan import (
    BEHAVIOR,
    CURSOR,
    EVENTS_TABLE,
    catch_up,
    read_cursor,
    scan_customer_events,
)
from tillhouse.ingest.event_folder import load_folder
from tillhouse.ingest.event_intake import REJECTED_LINES, ingest_lines
from tillhouse.ingest.traffic_scan import (
    TRAFFIC,
    TrafficRun,
    extend_site_traffic,
    load_site_traffic,
)
from tillhouse.sources.events import EventFiles, NoEventFiles


@pytest.fixture
def exported(store):
    """Return a store with three daily event files, the first of which has no known customer."""
    store.add("raw_profiles", profile(1, "ana", "phone"), profile(2, "ana", "phone"))
    for day, visitors in (
        (1, ["late"]),
        (2, ["phone", "phone", "late"]),
        (4, ["phone"]),
    ):
        events = [
            event(visitor, f"2026-07-0{day} 10:00", "add_to_cart", session=day)
            for visitor in visitors
        ]
        store.export("web_events", f"events_2026070{day}.json.gz", *events, "")
    return store


def scan(store, **options):
    warehouse = store.warehouse()
    return scan_customer_events(warehouse, warehouse.landing.event_history(), **options)


def count_traffic(store, load=load_site_traffic, **options):
    warehouse = store.warehouse()
    return load(warehouse, warehouse.landing.event_history(), **options)


def read_event_totals(store):
    return rows(store.warehouse().read(BEHAVIOR), "user_pseudo_id", "total_events")


@pytest.mark.parametrize("load", [scan, count_traffic])
def test_load_raises_when_source_has_no_dated_files(store, load):
    store.export("web_events", "events_backup.json.gz", event("phone", "2026-07-01"))
    with pytest.raises(NoEventFiles):
        load(store)


def test_bounded_runs_advance_cursor_even_without_matches(exported):
    warehouse = exported.warehouse()
    runs = list(catch_up(warehouse, warehouse.landing.event_history(), days_per_run=1))
    progress = [
        (run.cursor_date, run.matched_events, run.stored_events, run.stored_customers)
        for run in runs
    ]
    assert progress == [(july(1), 0, 0, 0), (july(2), 2, 2, 1), (july(4), 1, 3, 1)]
    assert rows(warehouse.read(CURSOR)) == [(1, july(1)), (2, july(2)), (3, july(4))]


def test_scan_skips_already_processed_files(exported):
    scan(exported)
    version = exported.warehouse().table(BEHAVIOR).current()
    # Overwrite the file with invalid gzip data so that any attempt to read it fails.
    (exported.data / "web_events/events_20260702.json.gz").write_bytes(b"ruined")
    assert scan(exported) is None
    assert exported.warehouse().table(BEHAVIOR).current() == version

    exported.export(
        "web_events", "events_20260705.json.gz", event("phone", "2026-07-05")
    )
    assert scan(exported).matched_events == 1 and read_event_totals(exported) == [
        ("phone", 4)
    ]


@pytest.mark.parametrize("table", [EVENTS_TABLE, BEHAVIOR, CURSOR])
def test_interrupted_scan_resumes_without_data_loss_or_duplicates(
    exported, stop_before, table
):
    scan(exported, max_days=1)
    stop_before(table)
    with pytest.raises(Stopped):
        scan(exported)
    assert read_cursor(exported.warehouse()) == july(1)
    assert scan(exported).stored_events == 3 and read_event_totals(exported) == [
        ("phone", 3)
    ]


def test_full_reload_backfills_late_arriving_customer_even_if_interrupted(
    exported, stop_before
):
    scan(exported)
    exported.add("raw_profiles", profile(3, "bia", "late"))
    assert scan(exported) is None
    stop_before(BEHAVIOR)
    with pytest.raises(Stopped):
        scan(exported, full_reload=True, max_days=1)
    assert scan(exported).cursor_date == july(4)
    assert read_event_totals(exported) == [("late", 2), ("phone", 3)]


def test_traffic_is_appended_once_per_file(exported, stop_before):
    assert count_traffic(exported, max_days=2) == TrafficRun(2, 2, 2, 2, 0)
    stop_before(TRAFFIC)
    with pytest.raises(Stopped):
        count_traffic(exported)
    assert count_traffic(exported) == TrafficRun(1, 3, 3, 3, 0)
    assert count_traffic(exported) is None
    assert count_traffic(exported, full_reload=True) == TrafficRun(3, 3, 3, 3, 0)


def test_empty_file_does_not_block_bounded_traffic_runs(exported):
    exported.export("web_events", "events_20260630.json.gz")
    assert [count_traffic(exported, max_days=1).rows for _ in range(2)] == [0, 1]


def test_file_with_only_late_events_is_not_appended_twice(exported):
    count_traffic(exported)
    exported.export(
        "web_events", "events_20260706.json.gz", event("phone", "2026-07-02", session=2)
    )
    assert count_traffic(exported, extend_site_traffic).rows == 4
    assert count_traffic(exported, extend_site_traffic) is None


def test_temporary_and_backup_files_do_not_advance_cursor_or_add_rows(exported):
    def load():
        return rows(
            load_folder(exported.warehouse(), str(exported.data / "web_events"))
        )

    visit = event("phone", "2026-07-05", session=5)
    file_name = "events_20260705.json.gz"
    for skipped_name in (
        f"{file_name}._COPYING_",
        f"{file_name}.bak",
        f"{file_name}.part",
        "events_backup.json.gz",
    ):
        exported.export("web_events", skipped_name, visit)
    assert [row[1:] for row in load()] == [
        ("loaded", 0, 0, 1, 1),
        ("loaded", 0, 2, 1, 1),
        ("loaded", 0, 1, 1, 1),
        *[("ignored", 0, 0, 0, 0)] * 3,
        ("undated", 0, 0, 0, 0),
    ]
    assert scan(exported) is count_traffic(exported) is None
    # The second line is intentionally malformed.
    exported.export("web_events", file_name, visit, "{")
    assert [row[1:] for row in load()[:4]] == [
        *[("already_scanned", 0, 0, 0, 0)] * 3,
        ("loaded", 1, 1, 1, 1),
    ]


def test_file_pattern_is_configurable(exported):
    exported.export("web_events", "app_20260709.jsonl.gz", event("phone", "2026-07-09"))
    assert EventFiles(
        exported.spark, str(exported.data / "web_events"), "app_*.jsonl.gz"
    ).file_dates == [july(9)]


@pytest.mark.parametrize(
    "load, table, rejects",
    [
        (scan, EVENTS_TABLE, customer_scan.REJECTS),
        (count_traffic, TRAFFIC, traffic_scan.REJECTS),
    ],
)
def test_each_load_stores_malformed_lines_once(
    exported, stop_before, load, table, rejects
):
    # This line is intentionally malformed.
    exported.export("web_events", "events_20260705.json.gz", '{"event_')
    stop_before(table)
    with pytest.raises(Stopped):
        load(exported)
    assert load(exported).rejected_lines == 1
    assert rows(exported.warehouse().read(rejects), "file_name", "line") == [
        ("events_20260705.json.gz", '{"event_')
    ]


def test_rejected_lines_and_files_are_stored_with_raw_text(store):
    # These lines are intentionally invalid.
    store.export(
        "event_lines",
        "events_20260716.json.gz",
        ' {"event_name":"scroll"} ',
        "  ",
        '{"event_',
        "[]",
    )
    store.export("event_lines", "events_backup.json.gz", "{}")
    warehouse = store.warehouse()
    events_df = ingest_lines(warehouse, warehouse.landing.event_arrivals().lines())
    assert rows(events_df, "file_date", "event_name") == [(july(16), "scroll")]
    assert rows(warehouse.read(REJECTED_LINES), "file_name", "problem", "line") == [
        ("events_20260716.json.gz", "unreadable_line", "[]"),
        ("events_20260716.json.gz", "unreadable_line", '{"event_'),
        ("events_backup.json.gz", "undated_file", "{}"),
    ]


def test_large_gzip_file_is_parsed_by_multiple_tasks(store):
    store.export(
        "web_events",
        "events_20260701.json.gz",
        *[event(f"v{n}", "2026-07-01") for n in range(2000)],
    )
    events_df = EventFiles(
        store.spark, str(store.data / "web_events"), bytes_per_task=1000
    ).read()
    task_counts = rows(
        events_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert len(task_counts) > 3 and sum(count for (count,) in task_counts) == 2000


@pytest.mark.parametrize(
    "query",
    [
        queries.load_customer_behavior,
        queries.catch_up_site_traffic,
        queries.scan_event_files,
        queries.event_file_audit,
    ],
)
def test_gzip_files_give_the_same_results_as_tables(store, sample_data, query):
    data_dir = sample_data / "sf0.001"
    lines_by_file = defaultdict(list)
    for row in pq.read_table(data_dir / "web_events.parquet").to_pylist():
        lines_by_file["web_events", f"events_{row['file_date']:%Y%m%d}.json.gz"].append(
            row
        )
    for row in pq.read_table(data_dir / "event_lines.parquet").to_pylist():
        lines_by_file["event_lines", row["file_name"]].append(row["line"])
    for (folder, file_name), lines in lines_by_file.items():
        store.export(folder, file_name, *lines)
    store.add(
        "raw_profiles", *pq.read_table(data_dir / "raw_profiles.parquet").to_pylist()
    )
    assert_matches_sql(store.run(query), connect(data_dir), query.__name__)
