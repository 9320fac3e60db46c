"""Sketch-based estimates match the exact results within their error bounds."""

from collections import Counter
from datetime import date, timedelta

from tests.comparing import connect, parametrize_datasets, records, rows
from tests.store import event, order
from tillhouse.analytics import estimates, queries


@parametrize_datasets("sf0.1", "awkward")
def test_unique_visitors_within_error_bounds(spark, data):
    daily_visitors = connect(data).sql(
        r"""SELECT try_strptime(event_date, '%Y%m%d')::DATE AS day, count(*), list(DISTINCT user_pseudo_id)
            FROM web_events WHERE user_pseudo_id <> '' AND event_date ~ '\d{8}' AND day IS NOT NULL GROUP BY day"""
    )
    exact_by_day = {
        day: (event_count, visitors)
        for day, event_count, visitors in daily_visitors.fetchall()
    }
    actual = rows(queries.approx_unique_visitors(spark, str(data)))
    assert [row[:2] for row in actual] == sorted(
        (day, event_count) for day, (event_count, _) in exact_by_day.items()
    )
    for day, _, *approx_counts in actual:
        for window_days, estimate in zip(
            estimates.VISITOR_WINDOWS, approx_counts, strict=True
        ):
            window = [day - timedelta(offset) for offset in range(window_days)]
            exact_count = len(
                {
                    visitor
                    for event_date in window
                    if event_date in exact_by_day
                    for visitor in exact_by_day[event_date][1]
                }
            )
            assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_unique_visitors_skips_date_gaps_and_invalid_rows(store):
    visits = (
        ("a", "2026-06-01"),
        ("a", "2026-06-01"),
        ("b", "2026-06-07"),
        ("c", "2026-06-08"),
        ("", "2026-06-09"),
    )
    store.add(
        "web_events",
        *[event(*visit) for visit in visits],
        event("d", "2026-06-08", event_date="2026-06-08"),
    )
    expected = [
        (date(2026, 6, 1), 2, 1, 1, 1),
        (date(2026, 6, 7), 1, 1, 2, 2),
        (date(2026, 6, 8), 1, 1, 2, 3),
    ]
    assert rows(store.run(queries.approx_unique_visitors)) == expected


def test_all_quantiles_equal_the_value_of_a_single_order(store):
    store.add(
        "raw_orders",
        order("a", totalvalue=-3.0),
        order("no total"),
        order("undated", at=None, totalvalue=1.0),
    )
    assert rows(store.run(queries.approx_order_value_quantiles)) == [
        (date(2026, 6, 1), None, 1, *[-3.0] * 5)
    ]


def assert_frequent_items(actual, exact_counts, expected_total):
    assert {
        item for item, count in exact_counts.items() if count >= 0.001 * expected_total
    } <= {item for item, *_ in actual}
    for item, estimate, total_views in actual:
        assert total_views == expected_total
        assert (
            exact_counts[item] >= 0.0008 * expected_total
            and abs(estimate - exact_counts[item]) <= 0.0002 * expected_total
        )


@parametrize_datasets("sf0.1", "awkward")
def test_most_viewed_items_within_error_bounds(spark, data):
    viewed_items = connect(data).sql(
        "SELECT unnest(items).item_id FROM web_events WHERE event_name IN ('view_item', 'select_item')"
    )
    exact_counts = Counter(item for (item,) in viewed_items.fetchall() if item)
    assert_frequent_items(
        rows(queries.approx_top_viewed_items(spark, str(data))),
        exact_counts,
        exact_counts.total(),
    )


def test_most_viewed_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "struct(if(id % 20 = 0, concat('hot', int(sqrt(id div 20 % 2500))), string(id)) AS item_id)"
    events = spark.range(3_000_000).selectExpr(
        "'view_item' AS event_name", f"array({item_expr}) AS items"
    )
    exact_counts = Counter({f"hot{n}": 60 * (2 * n + 1) for n in range(50)})
    assert_frequent_items(
        rows(estimates.most_viewed_items(events)), exact_counts, 3_000_000
    )


def test_most_viewed_items_is_empty_without_valid_views(store):
    store.add(
        "web_events",
        event("a", "2026-06-01", "view_item", items=[None, {"item_id": ""}]),
    )
    assert rows(store.run(queries.approx_top_viewed_items)) == []
