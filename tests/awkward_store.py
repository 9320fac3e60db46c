"""Generate a small store dataset covering every data quality issue the loads must handle.

All data is synthetic, and the malformed JSON is intentional. Keys are skewed: a third of the orders belong
to one account, a third of the events to one device, and one order appears in a third of the API order records.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.store import Store, to_json_line, event, item, order, page, product, profile

_TIMESTAMP_FORMATS = (
    "{:%Y-%m-%dT%H:%M:%S}.999Z",
    "{:%Y-%m-%dT%H:%M:%S}-03:00",
    "{:%Y-%m-%d %H:%M:%S}.1234567+14:00",
    " {:%Y-%m-%d %H:%M:%S} ",
    "{:%d/%m/%Y %H:%M:%S}",
    "{:%Y-%m-%d}",
)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2026-02-30",
    "2026-06-10T24:00:00",
    "2026-06-10T10:00",
    "2026-06-10Z",
    "10/06/2026",
)
_INVALID_JSON_ARRAYS = (
    None,
    "",
    "[]",
    '[{"itemId":"s1"',
    '{"itemId":"s1"}',
    "null",
    '[{"itemId":"s1"}] tail',
)
_BIRTH_DATES = (
    "1950-02-28",
    "2000-02-30",
    "1990-1-1",
    " 1990-01-01",
    "1990-01-01T00",
    None,
)
_STATUSES = (
    "Faturado",
    "Faturado",
    "Faturado",
    "Cancelado",
    "Faturando",
    "cancelado",
    " Faturado",
    None,
)
_NAMES = ("Água", "água", "Zebra", "Ｚebra", "😀", "", None, "O'Neil")
_CUSTOMERS = [f"c{i:02d}" for i in range(30)]
_DEVICES = [f"d{i:02d}" for i in range(25)]
_SKUS = [f"s{i}" for i in range(40)]
_SLUGS = ("spring", "Spring", "winter", "unknown", "", None, "(direct)", "(Direct)")
_EVENT_NAMES = (
    "page_view",
    "view_item",
    "select_item",
    "add_to_cart",
    "purchase",
    "view_promotion",
    "select_promotion",
)


def populate_store(store: Store, seed: int = 7) -> Store:
    """Populate all landing tables with seeded random data."""
    rng = Random(seed)
    store.add("raw_orders", *[_random_order(rng, f"o{i}") for i in range(300)])
    store.add("raw_profiles", *[_random_profile(rng, i) for i in range(70)])
    store.add("web_events", *random_events(rng, datetime(2026, 5, 25), 1500))
    store.add("event_lines", *_lines(rng))
    store.add("api_pages", *pages(rng))
    _populate_catalogue(store, rng)
    _populate_external_tables(store, rng)
    return store


def random_events(
    rng: Random, start: datetime, count: int, days: int = 12
) -> list[dict]:
    """Generate events on a 30-minute grid with 1 microsecond of jitter, so many gaps hit boundary conditions."""
    events = []
    for _ in range(count):
        timestamp = start + timedelta(
            minutes=30 * rng.randrange(48 * days),
            microseconds=rng.choice((0, 0, 1, -1)),
        )
        visitor_id = (
            "kiosk"
            if rng.random() < 1 / 3
            else rng.choice([*_DEVICES, "stranger", "", None])
        )
        session_param = {
            "key": "ga_session_id",
            "value": {"int_value": rng.choice((1, 2, 3, None))},
        }
        sku = rng.choice(_SKUS)
        brand = rng.choice(_NAMES)
        category = rng.choice(_NAMES)
        viewed_item = {"item_id": sku, "item_brand": brand, "item_category": category}
        row = event(
            visitor_id,
            timestamp.isoformat(),
            rng.choice([*_EVENT_NAMES, "Purchase", None]),
            file_date=timestamp.date() + timedelta(rng.choice((0, 0, 0, 1))),
            platform=rng.choice(("WEB", "WEB", "IOS", "ANDROID", "web", "", None)),
            geo=rng.choice(
                [
                    None,
                    *[
                        {
                            "country": rng.choice(("BR", "PT", "")),
                            "region": rng.choice(_NAMES),
                        }
                    ]
                    * 4,
                ]
            ),
            device=rng.choice(
                (
                    None,
                    {"category": "mobile"},
                    {"category": "desktop"},
                    {"category": ""},
                )
            ),
            traffic_source={
                "name": rng.choice(_SLUGS),
                "medium": rng.choice(("cpc", "email", "(none)", "", None)),
            },
            event_params=rng.choice(
                (
                    None,
                    [],
                    [session_param],
                    [None, {"key": "x"}, session_param],
                    [session_param, {**session_param, "value": {"int_value": 9}}],
                )
            ),
            items=rng.choice(
                (None, [], [viewed_item], [viewed_item, None, viewed_item])
            ),
        )
        if rng.random() < 0.05:
            row.update(
                rng.choice(
                    (
                        {"event_timestamp": None},
                        {"traffic_source": None},
                        {"event_timestamp": -1},
                    )
                )
            )
        if rng.random() < 0.05:
            row["event_date"] = rng.choice(
                (None, "", "2026-06-01", "20260231", "2026060")
            )
        events += [row] * rng.choice((1, 1, 1, 2))
    return events


def pages(rng: Random) -> list[dict]:
    def random_order_record() -> dict:
        order_id = (
            "o1"
            if rng.random() < 1 / 3
            else rng.choice((f"o{rng.randrange(280, 320)}", "O1", "", None, 77))
        )
        return {
            "orderId": order_id,
            "clientId": rng.choice(_CUSTOMERS),
            "clientid": "wrong spelling",
            "creationDate": _random_timestamp(rng),
            "authorizedDate": _random_timestamp(rng),
            "totalValue": rng.choice((12.5, "12.50", "n/a", None, 7, [])),
            "salesChannel": rng.choice((1, "2", "two", 99999999999)),
            "statusDescription": rng.choice(("Faturado", "Cancelado", None)),
            "items": rng.choice(
                (
                    None,
                    [],
                    [_random_item(rng)],
                    [_random_item(rng), 5, _random_item(rng)],
                )
            ),
            "extra": rng.choice(
                ({}, None, {"a": {"b": {"c": {"d": {"e": True}}}}, "a_b": 1, "A_B": 2})
            ),
        }

    identity = {
        "cdpId": "c01",
        "userPseudoId": "stranger",
        "emails": [{"address": "new@mail.example"}],
    }
    responses = [
        ("orders", {"orders": [random_order_record() for _ in range(6)]})
        for _ in range(25)
    ]
    responses += [
        ("orders", body)
        for body in (None, "", '{"orders":[{"orderId":"x"}', '{"error":"busy"}', "[]")
    ]
    responses += [
        ("orders", {"orders": []}),
        ("orders", {"orders": {"orderId": "x"}}),
        ("orders", {"Orders": [{"orderId": "x"}]}),
        ("orders", '{"orders":[{"orderId":"x"}]}}'),
        (
            "orders",
            {
                "orders": [
                    None,
                    3,
                    '{"orderId":"x"}',
                    [{"orderId": "x"}],
                    {},
                    {"orderId": "o2"},
                ]
            },
        ),
        ("Orders", {"orders": [{"orderId": "x"}]}),
        (
            "products",
            {
                "products": [
                    {"productId": "p1", "priceRange": None, "brandId": "7"},
                    {"brand": "keyless"},
                ]
            },
        ),
        (
            "products",
            {
                "products": [
                    {"productId": 900, "priceRange": {"listPrice": {"lowPrice": "1e2"}}}
                ]
            },
        ),
        (
            "cdp_customer_profiles",
            {"profiles": [{"identity": identity, "descriptive": None}, {}, {}]},
        ),
        (
            "cdp_customer_profiles",
            {
                "profiles": [
                    {"descriptive": {"communicationPreferences": {"smsOptIn": True}}}
                ]
            },
        ),
        (
            "categories",
            [
                {"id": "1", "name": "again"},
                {"id": 1.5},
                {"id": "x"},
                {"id": 50, "children": [{}, {}]},
            ],
        ),
        ("categories", {"id": 60}),
        (
            "promotions",
            [
                {"name": "spring sale", "maxUsage": "5", "isActive": "maybe"},
                {"name": None},
            ],
        ),
    ]
    page_numbers = rng.sample(range(-50, 10**6), len(responses))
    return [
        page(number, stream, body)
        for number, (stream, body) in zip(page_numbers, responses, strict=True)
    ]


def _random_timestamp(rng: Random) -> str | None:
    timestamp = datetime(2026, 7, 20) - timedelta(
        days=rng.choice((rng.randrange(330), rng.randrange(15, 58)))
    )
    timestamp += timedelta(minutes=30 * rng.randrange(48))
    return (
        rng.choice(_INVALID_TIMESTAMPS)
        if rng.random() < 0.1
        else rng.choice(_TIMESTAMP_FORMATS).format(timestamp)
    )


def _random_item(rng: Random) -> dict:
    return item(
        "s0" if rng.random() < 1 / 3 else rng.choice([*_SKUS, "", None, 123]),
        rng.choice((1, 2, 3, "2", 2.9, "-1.5", 0, "two", None)),
        rng.choice((10.0, 19.75, "4.5", 3, "12,50", None, -2.25)),
        brand=rng.choice(_NAMES),
        category=rng.choice(_NAMES),
    )


def _random_order(rng: Random, order_id: str) -> dict:
    num_items = rng.randrange(1, 6)
    items = [
        _random_item(rng) if rng.random() < 0.95 else rng.choice((None, 7, "x"))
        for _ in range(num_items)
    ]
    row = order(
        order_id,
        (
            "guest"
            if rng.random() < 1 / 3
            else rng.choice([*_CUSTOMERS[:26], "unknown", "", None])
        ),
        _random_timestamp(rng),
        *items,
        totalvalue=rng.choice((None, 10.0, 10.0, rng.randrange(4000) / 4)),
        shippingvalue=rng.choice((None, 0.0, 5.0)),
        coupon=rng.choice(_SLUGS),
        paymentnames=rng.choice(("Pix", "Pix,Visa", "", None)),
        status=rng.choice(("invoiced", None)),
        statusdescription=rng.choice(_STATUSES),
        saleschannel=rng.choice((1, 4, 9, None)),
        affiliateid=rng.choice(("a1", "a2", "a3", "A1", "", None)),
        refundedat=rng.choice((None, None, None, "", _random_timestamp(rng))),
        refundvalue=rng.choice((None, 10.0, 2000.0)),
    )
    return (
        {**row, "items": rng.choice(_INVALID_JSON_ARRAYS)}
        if rng.random() < 0.1
        else row
    )


def _random_profile(rng: Random, index: int) -> dict:
    def random_email() -> dict:
        address = rng.choice(
            (f"u{rng.randrange(300)}@mail.example", " U1@Mail.Example ", "", None)
        )
        return {
            "address": address,
            "isPrimary": rng.choice((True, False, None)),
            "verified": rng.random() < 0.5,
        }

    return profile(
        index * 3 - 20,
        "guest" if index == 69 else rng.choice([*_CUSTOMERS, None]),
        "kiosk" if index == 69 else rng.choice([*_DEVICES, "", "", None]),
        loaded_at=datetime(2026, 5, 20) + timedelta(hours=7 * index),
        identity_documentid=rng.choice((None, None, "", f"doc{index}", "d01")),
        identity_firstname=rng.choice(_NAMES),
        identity_lastname=rng.choice(_NAMES),
        identity_emails=rng.choice(
            (
                json.dumps([random_email(), random_email()]),
                json.dumps([4, random_email()]),
                *_INVALID_JSON_ARRAYS[:4],
            )
        ),
        identity_phones=rng.choice(
            ('[{"verified":false},{"verified":true}]', "[{}]", None, "[")
        ),
        descriptive_birthdate=rng.choice(_BIRTH_DATES),
        descriptive_communicationpreferences_emailoptin=rng.choice((True, False, None)),
    )


def _lines(rng: Random) -> list[dict]:
    lines = [
        {
            "file_name": f"events_{row['file_date']:%Y%m%d}.json.gz",
            "line": rng.choice(("{}", " {} ")).format(to_json_line(row)),
        }
        for row in random_events(rng, datetime(2026, 6, 4), 200, days=9)
    ]
    mistyped_event = {
        "user_pseudo_id": "kiosk",
        "event_timestamp": "12",
        "geo": "nowhere",
        "items": 4,
        "event_date": 20260601,
    }
    session_param = {"key": "ga_session_id", "value": {"int_value": "x"}}
    uncastable_event = {
        "event_name": "purchase",
        "event_timestamp": "soon",
        "event_params": [3, session_param],
        "items": [1],
    }
    for file_name in (
        "events_20260610.json.gz",
        "copy_20260610_2.json.gz",
        "events_backup.json.gz",
        "e_20261301.gz",
    ):
        raw_lines = (
            "",
            " \t",
            "{}",
            "null",
            "[{}]",
            '{"event_name":"x"',
            "{} {}",
            '{"a":1},"b":2',
        )
        lines += [
            {"file_name": file_name, "line": to_json_line(line)}
            for line in (*raw_lines, mistyped_event, uncastable_event)
        ]
    return [*lines, {"file_name": "events_20260620.json.gz", "line": ""}]


def _populate_catalogue(store: Store, rng: Random) -> None:
    category_ids = (
        "1",
        "2",
        "3",
        "+4",
        "5",
        "007",
        " 2",
        "2.0",
        "99999999999",
        "404",
        None,
    )
    products = [
        product(
            f"p{i}",
            *rng.sample(_SKUS[:36], 2),
            categoryid=rng.choice(category_ids),
            brandid=i % 3 or None,
        )
        for i in range(30)
    ]
    image_items = [
        {"itemId": 123, "images": [{}, {"imageUrl": "second"}]},
        {"images": [{"imageUrl": "first"}]},
        5,
    ]
    malformed_products = [
        {"productid": f"b{i}", "items": text, "brand": ""}
        for i, text in enumerate(_INVALID_JSON_ARRAYS)
    ]
    store.add(
        "raw_products",
        *products,
        *malformed_products,
        {"productid": "p99", "items": json.dumps(image_items)},
    )

    def make_node(category_id, *children) -> dict:
        return {
            "id": category_id,
            "name": f"n{category_id}",
            "children": list(children),
        }

    deep_subtree = make_node(
        "2",
        make_node(
            3, make_node(4, make_node(5, make_node(6, make_node(7, make_node(1)))))
        ),
    )
    store.add(
        "raw_categories",
        {
            "id": 1,
            "name": "root",
            "children": json.dumps(
                [
                    deep_subtree,
                    make_node(None, make_node(8)),
                    {"id": 9, "children": "x"},
                    3,
                ]
            ),
        },
        {
            "id": 10,
            "name": None,
            "children": json.dumps([make_node(4), make_node("x", make_node(11))]),
        },
        {"id": 20, "name": "cut", "children": '[{"id":21'},
        {"id": 30, "name": "bare"},
    )


def _populate_external_tables(store: Store, rng: Random) -> None:
    store.add(
        "raw_promotions",
        {
            "name": "Spring sale",
            "utmicampaign": "spring",
            "isactive": True,
            "lastmodifiedutc": "01/03/2026 10:00:00",
        },
        {
            "name": "spring sale",
            "utmicampaign": "spring",
            "lastmodifiedutc": "last week",
        },
        {
            "name": "Winter",
            "utmicampaign": "winter",
            "isactive": True,
            "isarchived": False,
        },
        {"name": "Old", "utmicampaign": "old", "isactive": True, "isarchived": True},
        {"name": "No slug", "isactive": True},
    )
    affiliate_names = {
        "a1": "Twin",
        "a2": "Twin",
        "a3": None,
        "a4": "Idle",
        "": "Blank",
    }
    store.add(
        "raw_affiliates",
        *[
            {"id": key, "name": name, "comission": 0.05}
            for key, name in affiliate_names.items()
        ],
    )
    labels = ("Loyal", "Loyal", "Lost", "no_purchase", "", None)
    customers = [*_CUSTOMERS, "guest", None]
    segments = [
        {"customer_id": rng.choice(customers), "segment_label": rng.choice(labels)}
        for _ in range(70)
    ]
    store.add("customer_segments", *segments)
    for table_name in ("revenue_trend", "order_volume_trend"):
        days = [
            None,
            None,
            *[date(2026, 5, 1) + timedelta(rng.randrange(90)) for _ in range(80)],
        ]
        store.add(
            table_name,
            *[
                {"day": day, "is_forecast": rng.choice((False, False, True, None))}
                for day in days
            ],
        )
