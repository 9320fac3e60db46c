"""Tests for dashboard card queries against hand-computed results, and for the materialized cards."""

from datetime import date

import pytest

from tests.comparing import run_reference_sql, connect, records, rows
from tests.store import item, order, page, profile, populate_valid_store
from tillhouse.dashboard import queries
from tillhouse.dashboard.refresh import REQUIRED_MARTS, refresh_cards
from tillhouse.ingest.api_loads import load_streams
from tillhouse.periods import Period
from tillhouse.plans.build import build
from tillhouse.plans.merge import merge_orders
from tillhouse.storage.table import TableNotFoundError

JUNE = date(2026, 6, 1)
MONTHLY_CARDS = {
    "sales_scorecard",
    "net_revenue_by_month",
    "orders_by_status",
    "conversion_by_month",
}


def test_scorecard_filters_by_period(store):
    store.add(
        "raw_orders",
        order("a", "ana", "2026-06-10", item("x", 2, 10), item("x", 1, 10)),
        order(
            "b",
            None,
            "2026-06-11T23:30:00-03:00",
            item("", 1, 50),
            statusdescription="Cancelado",
        ),
        order("no lines", "bia", "2026-06-11"),
        order("too late", "bia", "2026-06-13", item("y")),
    )
    card = store.run(
        queries.sales_scorecard, period=Period(date(2026, 6, 10), date(2026, 6, 12))
    )
    assert rows(card) == [(JUNE, 80.0, 2, 40.0, 0.5, 1, 2)]


def test_top_brands_breaks_rounded_revenue_ties_by_name(store):
    line_items = [
        item("x", 1, price, brand=brand)
        for brand, price in (("b", 0.1), ("b", 0.2), ("a", 0.3), ("", 9))
    ]
    store.add("raw_orders", order("a", "ana", "2026-06-10", *line_items))
    assert rows(store.run(queries.top_brands), "position", "brand") == [
        (1, "a"),
        (2, "b"),
    ]


def test_repurchase_rate_counts_only_second_order(store):
    order_dates = {
        "same day": ("2026-01-01", "2026-01-01"),
        "day 30": ("2026-01-31", "2026-01-01"),
        "day 61": ("2026-01-01", "2026-03-03", "2026-03-04"),
        "undated": ("2026-01-01", None),
    }
    store.add(
        "raw_orders",
        *[
            order(f"{customer} {n}", customer, day)
            for customer in order_dates
            for n, day in enumerate(order_dates[customer])
        ],
    )
    expected = [("30 dias", 4, 2, 0.5), ("60 dias", 4, 2, 0.5), ("90 dias", 4, 3, 0.75)]
    assert rows(store.run(queries.repurchase_rate)) == expected


def test_cohort_retention_counts_only_elapsed_months(store):
    sales = (
        ("ana", "2025-12-31"),
        ("ana", "2026-02-01"),
        ("bia", "2026-01-15"),
        ("caio", None),
    )
    store.add(
        "raw_orders",
        *[order(str(n), customer, day) for n, (customer, day) in enumerate(sales)],
    )
    store.add(
        "customer_segments",
        *[{"customer_id": customer, "segment_label": "Loyal"} for customer, _ in sales],
    )
    assert rows(store.run(queries.cohort_retention)) == [
        ("Loyal", 3, 1.0, 0.0, 1.0, *[None] * 7)
    ]


def test_boxplot_uses_discrete_quartiles_and_whiskers_exclude_outliers(store):
    values = (1.0, 2.0, 3.0, 4.0, 4.0, 100.0)
    store.add(
        "raw_orders",
        *[
            order(str(n), str(n), "2026-07-20", totalvalue=value)
            for n, value in enumerate(values)
        ],
    )
    store.add("raw_profiles", *[profile(n, str(n)) for n in range(7)])
    assert rows(store.run(queries.revenue_boxplot_by_recency)) == [
        ("0-30 dias", 6, 1.0, 2.0, 4.0, 19.0, 4.0, 4.0)
    ]


@pytest.mark.parametrize(
    "card, first_labels",
    [
        (
            queries.cohort_retention,
            ["Champions", "Loyal", "Promising", "At Risk", "Hibernating", "Lost"],
        ),
        (
            queries.revenue_boxplot_by_recency,
            ["0-30 dias", "31-60 dias", "61-90 dias", "90+ dias"],
        ),
    ],
)
def test_card_rows_are_sorted_in_display_order(spark, sample_data, card, first_labels):
    labels = [row[0] for row in card(spark, str(sample_data / "sf0.01")).collect()]
    assert labels[: len(first_labels)] == first_labels


def expected_card_rows(data_dir, card):
    return [
        row
        for row in run_reference_sql(connect(data_dir), card)
        if card not in MONTHLY_CARDS or row["month"] == JUNE
    ]


def test_merge_and_card_refresh_handle_extreme_source_values(store):
    boundary_timestamps = ("0001-01-01T00:00:00+03:00", "9999-12-31T23:59:59-03:00")
    overflow_items = [item("sku", 2**63 - 1, 1e308)] * 2
    populate_valid_store(store).add(
        "raw_orders",
        *[
            order(ts, "ana", ts, *overflow_items, totalvalue=float("nan"))
            for ts in boundary_timestamps
        ],
    )
    updated_orders = [
        {
            "orderId": ts,
            "authorizedDate": boundary_timestamps[1],
            "items": overflow_items,
        }
        for ts in boundary_timestamps
    ]
    warehouse = store.add(
        "api_pages", page(1, "orders", {"orders": updated_orders})
    ).warehouse()
    build(warehouse, REQUIRED_MARTS)
    merge_orders(warehouse)
    assert dict(rows(refresh_cards(warehouse)))["monthly_revenue"] == 2
    assert rows(warehouse.read("cards.top_brands")) == [(1, "Acme", 10.0)]


def test_cards_ignore_data_loaded_after_build(store):
    refund = {"orderId": "first", "refundedAt": "2026-06-12", "refundValue": 4}
    warehouse = (
        populate_valid_store(store)
        .add("api_pages", page(1, "orders", {"orders": [refund]}))
        .warehouse()
    )
    with pytest.raises(TableNotFoundError):
        refresh_cards(warehouse)
    build(warehouse, REQUIRED_MARTS)
    load_streams(warehouse, ["orders"])
    refresh_cards(warehouse)
    assert rows(warehouse.read("cards.net_revenue_by_month")) == [
        (JUNE, 10.0, 0.0, 10.0)
    ]

    row_counts = dict(
        rows(refresh_cards(warehouse, Period(date(2026, 5, 1), date(2026, 5, 31))))
    )
    assert (
        row_counts["top_brands"],
        row_counts["monthly_revenue"],
        row_counts["sales_funnel"],
    ) == (0, 1, 3)
