"""Small test cases with hand-computed expected results, covering nulls, empty strings and tie-breaking."""

import json
from datetime import date, datetime

import pytest

from tests.comparing import rows
from tests.store import event, item, july, order, page, product, profile
from tillhouse.dashboard.filters import FilterSelection
from tillhouse.queries import QUERIES

JUNE = date(2026, 6, 1)


@pytest.fixture
def answer(store):
    return lambda name, *columns, **options: rows(
        store.run(QUERIES[name], **options), *columns
    )


def campaign_event(device_id, timestamp, event_name, slug, **fields):
    return event(
        device_id, timestamp, event_name, traffic_source={"name": slug}, **fields
    )


def geo_event(device_id, country, region, city=None):
    return event(
        device_id,
        "2026-06-01",
        geo={"country": country, "region": region, "city": city},
    )


def test_promotion_engagement(store, answer):
    store.add("raw_profiles", profile(1, "ana", "phone"), profile(2, "bia", ""))
    store.add(
        "web_events",
        *[campaign_event("phone", "2026-06-02 10:00:00.9", "view_promotion", "spring")]
        * 2,
        campaign_event(
            "phone", "2026-06-03", "select_promotion", "spring", event_timestamp=None
        ),
        campaign_event("phone", "2026-06-04", "select_promotion", "(Direct)"),
        *[
            campaign_event("phone", "2026-06-04", "view_promotion", slug)
            for slug in (None, "", "(direct)")
        ],
        campaign_event("phone", "2026-06-09", "page_view", "spring"),
        campaign_event("", "2026-06-09", "view_promotion", "spring"),
    )
    assert answer("load_promotion_engagement") == [
        ("phone", "(Direct)", 0, 1, datetime(2026, 6, 4), datetime(2026, 6, 4)),
        ("phone", "spring", 2, 1, datetime(1970, 1, 1), datetime(2026, 6, 2, 10)),
    ]


def test_customer_behavior_most_frequent_values_per_device(store, answer):
    viewed_items = [
        {"item_category": "toys", "item_brand": ""},
        {"item_category": "Tools"},
        {"item_brand": "Zed"},
    ]
    store.add("raw_profiles", profile(1, "ana", "phone"), profile(2, "bia", "blank"))
    store.add(
        "web_events",
        *[geo_event("phone", "", "Nowhere")] * 3,
        geo_event("phone", "Brazil", "Bahia", "Ilheus"),
        geo_event("phone", "Brazil", None, "Recife"),
        event(
            "phone",
            "2026-06-01",
            "view_item",
            items=viewed_items,
            device={"category": "tablet"},
        ),
        event(
            "phone",
            "2026-06-01",
            "add_to_cart",
            items=viewed_items[:1],
            device={"category": "mobile"},
        ),
        event(
            "blank",
            "2026-06-01",
            "select_item",
            items=[{"item_brand": ""}],
            device={"category": ""},
        ),
    )
    assert [(row[0], *row[5:]) for row in answer("load_customer_behavior")] == [
        ("blank", None, None, None, None, None, None),
        ("phone", "Brazil", "", "Recife", "mobile", "Tools", "Zed"),
    ]


def test_customer_favorites(store, answer):
    tied_items = [
        item("a", 2, category="toys", brand="Zed"),
        item("b", 3, category="Tools"),
        item("c", -1, category="Tools"),
    ]
    store.add(
        "raw_orders",
        order("1", "ana", None, *tied_items),
        order("2", None, None, item("a", 0)),
        order("3", "bia"),
    )
    assert answer("customer_favorites") == [
        (None, "", 0, "", 0),
        ("ana", "Tools", 2, "", 2),
    ]


def test_customer_order_summary(store, answer):
    store.add(
        "raw_orders",
        order(
            "1",
            "ana",
            "2026-07-16T22:00:00-03:00",
            totalvalue=30.0,
            statusdescription="Cancelado",
        ),
        order(
            "2",
            "ana",
            "01/07/2026 08:00:00",
            totalvalue=10.0,
            refundedat="",
            refundvalue=4.0,
        ),
        order("3", "ana", "soon", refundvalue=99.0),
        order("4", None, None, refundedat="2026-07-01"),
    )
    assert answer("customer_order_summary") == [
        (None, 1, 0.0, None, None, None, None, 1, 0.0, 0.0),
        (
            "ana",
            3,
            40.0,
            20.0,
            datetime(2026, 7, 1, 8),
            datetime(2026, 7, 17, 1),
            -1,
            1,
            4.0,
            36.0,
        ),
    ]


def test_category_hierarchy_and_revenue_rollup(store, answer):
    shared_node = {"id": 4, "name": "Pans", "children": [{"id": 5}]}
    children = [
        {"id": "2", "name": "Cook", "children": [shared_node]},
        {"id": 3, "children": [shared_node]},
        {"children": [{"id": 9}]},
    ]
    store.add(
        "raw_categories",
        {"id": 1, "name": "Home", "children": json.dumps(children)},
        {"id": 6, "children": "[{"},
    )
    store.add("raw_products", *[product(sku, sku, categoryid=sku) for sku in "259"])
    store.add(
        "raw_orders", order("1", "ana", None, item("2", 1), item("5", 2), item("9", 7))
    )
    assert answer("dim_categories") == [
        (0, "", 1, 2),
        (1, "Home", None, 1),
        (2, "Cook", 1, 2),
        (3, "", 1, 2),
        (4, "Pans", 2, 3),
        (4, "Pans", 3, 3),
        (6, None, None, 1),
        (9, "", 0, 3),
    ]
    assert answer("category_revenue_rollup") == [
        (1, 1, 4, 0.0, 30.0),
        (2, 2, 2, 10.0, 30.0),
        (3, 2, 2, 0.0, 20.0),
        (4, 3, 1, 0.0, 20.0),
        (5, 4, 0, 20.0, 20.0),
        (6, 1, 0, 0.0, 0.0),
    ]


def test_daily_funnel_and_session_flow(store, answer):
    store.add(
        "web_events",
        event("a", "2026-06-01", "add_to_cart", session=1, platform="IOS"),
        event("a", "2026-06-01", "purchase", session=1, platform="ANDROID"),
        event("a", "2026-06-01", "purchase", session=2, platform="ANDROID"),
        event(
            "b", "2026-06-01", "purchase", platform="web", traffic_source={"medium": ""}
        ),
        event(None, "2026-06-01", session=3, event_date="20260631"),
    )
    assert answer("fct_site_traffic") == [
        (None, 1, "(not set)", 1, 0, 0, 0, 0.0, None, 0.0),
        (JUNE, None, "", 0, 0, 0, 1, None, None, None),
        (JUNE, 2, "(not set)", 3, 1, 2, 2, 0.3333, 2.0, 0.6667),
    ]
    assert answer("session_flow_by_medium") == [
        (1, "", "Sessoes no Site", "", 0),
        (1, "(not set)", "Sessoes no Site", "(not set)", 3),
        (2, "", "", "Adicionou ao Carrinho", 0),
        (2, "(not set)", "(not set)", "Adicionou ao Carrinho", 1),
        (3, "", "Adicionou ao Carrinho", "Compra Concluida", 0),
        (3, "(not set)", "Adicionou ao Carrinho", "Compra Concluida", 2),
    ]


@pytest.fixture
def regional(store):
    """Populate the store with orders from customers in different regions.

    Ana's current region is Bahia; she has two orders with line items and one without.
    Bia's region is an empty string, and the guest order has no region.
    """
    store.add(
        "raw_profiles",
        profile(1, "ana", "old"),
        profile(2, "ana", "phone"),
        profile(3, "bia", "tablet"),
    )
    store.add(
        "web_events",
        geo_event("old", "BR", "Acre"),
        geo_event("phone", "BR", "Bahia"),
        geo_event("tablet", "BR", ""),
    )
    toy = item("toy", category="toys", brand="Zed")
    refund = {"refundedat": "", "refundvalue": 3.0}
    store.add(
        "raw_orders",
        order(
            "1",
            "ana",
            "2026-06-01",
            toy,
            toy,
            item("pen", 4),
            saleschannel=1,
            affiliateid="blog",
            **refund,
        ),
        order(
            "2",
            "ana",
            "2026-06-30",
            toy,
            saleschannel=1,
            statusdescription="Cancelado",
            **refund,
        ),
        order("3", "ana", "2026-06-05", saleschannel=2, **refund),
        order("4", "bia", "2026-06-05", toy),
        order("5", None, None, item("pen", 10)),
    )


def test_revenue_by_region_kpi_cube_and_scorecard(regional, answer):
    assert answer("revenue_by_region") == [(None, 110.0), ("Bahia", 70.0)]
    cube = {row[1:7]: row[7:] for row in answer("kpi_cube")}
    assert len(cube) == 18
    assert cube[True, None, True, None, True, None] == (80.0, 3, 2, 80 / 3, 1 / 3)
    assert cube[True, None, False, None, False, None] == (10.0, 1, 1, 10.0, 0.0)
    assert cube[False, "", True, None, True, None] == (40.0, 1, 1, 40.0, 0.0)
    assert cube[False, "toys", False, "Bahia", False, 1] == (30.0, 2, 1, 15.0, 0.5)

    metrics = (
        "gmv",
        "orders",
        "active_customers",
        "average_ticket",
        "cancellation_rate",
    )
    assert answer(
        "sales_scorecard", *metrics, setting=FilterSelection("toys", "Bahia", 1)
    ) == [(30.0, 2, 1, 15.0, 0.5)]
    assert answer(
        "sales_scorecard",
        *metrics,
        setting=FilterSelection(region=None, channel_id=None),
    ) == [(10.0, 1, 1, 10.0, 0.0)]


def test_dashboard_cards_apply_filters(regional, answer):
    toys_filter = FilterSelection("toys", "Bahia")
    assert answer(
        "filtered_sales_cards", "card", "label", "value", setting=toys_filter
    ) == [
        ("net_revenue_by_month", None, 17.0),
        ("orders_by_status", "Cancelado", 1.0),
        ("orders_by_status", "Faturado", 1.0),
        ("top_affiliates", "Sem afiliado", 20.0),
        ("top_brands", "Zed", 30.0),
        ("top_categories", "toys", 30.0),
    ]
    assert answer("net_revenue_by_month", setting=toys_filter) == [
        (JUNE, 20.0, 3.0, 17.0)
    ]
    assert answer("orders_by_status", setting=FilterSelection(channel_id=2)) == [
        (JUNE, "Faturado", 1)
    ]


def test_affiliate_ranking_and_commissions(store, answer):
    names = {"a": "Twin", "b": "Twin", "c": None, "d": "blog"}
    store.add(
        "raw_affiliates",
        *[{"id": key, "name": name, "comission": 0.5} for key, name in names.items()],
    )
    sales = [
        order(key, "ana", "2026-06-10", item("x"), affiliateid=key, totalvalue=10.0)
        for key in ("a", "c", "?", "")
    ]
    store.add(
        "raw_orders",
        *sales,
        order(
            "1",
            "ana",
            "2026-06-10",
            item("x"),
            affiliateid="b",
            totalvalue=10.0,
            statusdescription="Cancelado",
        ),
        order(
            "2",
            "ana",
            "2026-06-10",
            item("x", 1, 20.004),
            affiliateid="d",
            refundedat="",
            refundvalue=4.0,
        ),
        order("3", "ana", None, item("x", 99), affiliateid="d", totalvalue=8.0),
    )
    assert answer("top_affiliates") == [
        (1, "Sem afiliado", 20.0),
        (2, "Twin", 20.0),
        (3, "blog", 20.004),
    ]
    assert answer("affiliate_commissions") == [
        (None, "d", 1, 8.0, 0.5, 4.0),
        (JUNE, "?", 1, 10.0, None, None),
        (JUNE, "a", 1, 10.0, 0.5, 5.0),
        (JUNE, "c", 1, 10.0, 0.5, 5.0),
        (JUNE, "d", 1, -4.0, 0.5, -2.0),
    ]


def test_oldest_open_orders(store, answer):
    store.add(
        "raw_orders",
        order(
            "9",
            at="2026-06-02 01:00:00",
            statusdescription="faturado",
            saleschannel=4,
            totalvalue=5.0,
        ),
        order(
            "10",
            at="2026-06-02 23:00:00",
            statusdescription="",
            saleschannel=3,
            paymentnames="Pix",
        ),
        *[
            order(str(status), statusdescription=status)
            for status in (None, "Faturado", "Cancelado")
        ],
        order("may", at="2026-05-31", statusdescription="Faturando"),
    )
    assert answer("oldest_open_orders") == [
        (1, "10", date(2026, 6, 2), "", None, "Pix", None),
        (2, "9", date(2026, 6, 2), "faturado", "Marketplace", None, 5.0),
    ]


def test_opt_in_shares(store, answer):
    email_col, sms_col = (
        f"descriptive_communicationpreferences_{channel}optin"
        for channel in ("email", "sms")
    )
    store.add(
        "raw_profiles",
        profile(1, "ana", **{sms_col: True}),
        profile(
            2,
            "ana",
            **{email_col: True},
            identity_phones='[{"verified": false}, {"verified": true}]',
        ),
        profile(3, "", identity_emails='[{"verified": true}, {"isPrimary": true}]'),
        *[profile(i, None, **{email_col: True}) for i in (4, 5)],
    )
    shares = answer("opt_in_shares")
    assert len(shares) == 6 and [row for row in shares if row[1]] == [
        ("Email opt-in", 2, 1.0),
        ("Telefone verificado", 1, 0.5),
    ]


def test_promotion_performance(store, answer):
    slugs = {"A": "spring", "B": "spring", "C": "idle", "D": "", "E": None}
    store.add(
        "raw_promotions",
        *[{"name": name, "utmicampaign": slug} for name, slug in slugs.items()],
    )
    store.add("raw_profiles", profile(1, "ana", "phone"))
    store.add(
        "web_events",
        campaign_event("phone", "2026-06-10 12:00:00.5", "view_promotion", "spring"),
    )
    sales = [
        ("ana", "2026-06-10 12:00:00"),
        ("ana", "2026-06-10 11:59:59"),
        ("ana", None),
        (None, "2026-06-11"),
    ]
    store.add(
        "raw_orders",
        *[
            order(str(i), customer_id, ts, coupon="spring", totalvalue=i or None)
            for i, (customer_id, ts) in enumerate(sales)
        ],
        order("other case", coupon="Spring"),
        order("no status", coupon="spring", statusdescription=None),
    )
    assert answer("promotion_performance") == [
        ("idle", 0, 0, 0, 0, 0, 0.0, 0),
        ("spring", 1, 1, 0, 4, 1, 6.0, 1),
    ]


def test_rfm_scores(store, answer):
    store.add(
        "raw_profiles",
        *[profile(i, customer_id) for i, customer_id in enumerate("abcdef")],
    )
    sales = [
        ("a", 15, 10.001),
        ("b", 15, 10.002),
        ("c", 6, 4.0),
        ("c", 1, None),
        ("d", 1, 50.0),
        ("stranger", 1, 1.0),
    ]
    for i, (customer_id, day, amount) in enumerate(sales):
        store.add(
            "raw_orders", order(str(i), customer_id, str(july(day)), totalvalue=amount)
        )
    store.add("raw_orders", order("undated", "e", None))
    assert answer("rfm_scores") == [
        ("a", 1, 1, 10.0, 3, 1, 2),
        ("b", 1, 1, 10.0, 3, 1, 2),
        ("c", 10, 2, 4.0, 2, 4, 1),
        ("d", 15, 1, 50.0, 1, 1, 4),
    ]


def test_raw_schema_inference(store, answer):
    records = [
        {"Id": 1, "a": {"B": "2", "c": {}}, "tags": [{"x": 1}]},
        {"id": 2.5, "a": None},
        "no record",
    ]
    store.add(
        "api_pages",
        page(7, "affiliates", records),
        page(3, "affiliates", [{"id": ""}]),
        page(1, "orders", records),
    )
    assert answer("infer_raw_schemas") == [
        ("affiliates", "a", "null", 1, 7),
        ("affiliates", "a_b", "string", 1, 7),
        ("affiliates", "id", "number", 2, 7),
        ("affiliates", "id", "string", 1, 3),
        ("affiliates", "tags", "array", 1, 7),
    ]


def test_order_total_reconciliation(store, answer):
    store.add(
        "raw_orders",
        order(
            "a cent off", "ana", None, item("x", 2), shippingvalue=5.0, totalvalue=25.01
        ),
        order(
            "short",
            "ana",
            None,
            item("x", 2),
            item("y", "many"),
            taxvalue=1.0,
            totalvalue=20.98,
        ),
        order("empty", totalvalue=0.0),
        order("blank"),
    )
    assert answer("order_total_reconciliation") == [
        ("blank", "no_total", 0, 0.0, 0.0, None, None),
        ("empty", "no_lines", 0, 0.0, 0.0, 0.0, 0.0),
        ("short", "mismatch", 2, 20.0, 21.0, 20.98, -0.02),
    ]


def test_orphan_references(store, answer):
    store.add("raw_profiles", profile(1, "ana"), profile(2, None))
    store.add("raw_products", product("p", "sku", categoryid="8"))
    store.add(
        "raw_orders",
        order("9", "Ana", None, item("sku"), item("sku")),
        order("10", None, None, item("sku"), coupon=""),
    )
    assert answer("orphan_references") == [
        ("fct_customer_orders", "customer_id", "Ana", 1, 1, "9"),
        ("fct_customer_orders", "promotion_id", "", 1, 1, "10"),
        ("fct_order_line", "category_id", "8", 3, 2, "10"),
        ("fct_order_line", "customer_id", "Ana", 2, 1, "9"),
        ("fct_order_line", "promotion_id", "", 1, 1, "10"),
    ]


def test_event_export_health(store, answer):
    store.add(
        "web_events",
        *[
            event("a", str(july(day)))
            for day, count in ((1, 4), (2, 2), (4, 1))
            for _ in range(count)
        ],
    )
    assert answer("event_export_health") == [
        (july(1), 4, None, "ok"),
        (july(2), 2, 4.0, "ok"),
        (july(3), 0, 3.0, "missing"),
        (july(4), 1, 3.0, "thin"),
    ]


def test_purchase_event_reconciliation(store, answer):
    def make_purchase_event(timestamp, *ids):
        return event(
            None,
            timestamp,
            "purchase",
            event_params=[
                {"key": "transaction_id", "value": {"string_value": i}} for i in ids
            ],
        )

    store.add("raw_orders", order("once"), order("twice"), order("never"))
    purchases = [
        ("09:00:00.9", "twice"),
        ("10:00", "twice"),
        ("11:00", "once", "never"),
    ]
    purchases += [("12:00", "Once"), ("13:00", ""), ("14:00",)]
    store.add(
        "web_events",
        *[make_purchase_event(f"2026-06-01 {time}", *ids) for time, *ids in purchases],
    )
    assert answer(
        "purchase_event_reconciliation",
        "order_id",
        "outcome",
        "purchase_events",
        "first_event_at",
    ) == [
        (None, "no_id", 2, datetime(2026, 6, 1, 13)),
        ("Once", "no_order", 1, datetime(2026, 6, 1, 12)),
        ("never", "untracked", 0, None),
        ("once", "matched", 1, datetime(2026, 6, 1, 11)),
        ("twice", "repeated", 2, datetime(2026, 6, 1, 9)),
    ]


def test_source_freshness_ignores_malformed_input(store, answer):
    store.add(
        "raw_orders",
        order("1", creationdate="2026-07-14T22:00:00-03:00"),
        order("2", creationdate="later"),
    )
    store.add(
        "api_pages",
        page(1, "orders", {"orders": []}),
        page(2, "orders", {"error": 500}),
    )
    store.export("event_lines", "events_20260718.json.gz", "{}").export(
        "event_lines", "events_20260719.json.gz", "?"
    )
    freshness = {row[0]: row[1:] for row in answer("source_freshness")}
    assert len(freshness) == 8 and freshness["products"] == (None, None, None, None)
    assert freshness["orders"] == (
        datetime(2026, 7, 15, 1),
        1,
        datetime(2026, 7, 17, 0, 1),
        -1,
    )
    assert freshness["ga4_site_traffic"] == (None, None, datetime(2026, 7, 18), -2)
