"""Helpers for building small landing zones. All people, addresses and orders in the tests are synthetic."""

from __future__ import annotations

import gzip
import json
import os
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.landing import SCHEMAS, LandingZone
from tillhouse.storage.warehouse import Warehouse

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Stopped(Exception):
    """Raised to simulate a job crash."""


class Store:
    """A test landing zone, initialized with an empty table for every source schema."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.data = folder / "landing"
        self._root = folder / "warehouse"
        self._arrivals = count(1)
        for name in SCHEMAS:
            self.add(name)

    def add(self, name: str, *rows: dict) -> Store:
        """Append rows to a landing table as a new Parquet file. Omitted columns are null."""
        schema = to_arrow_schema(
            StructType.fromDDL(SCHEMAS[name].replace(" timestamp", " timestamp_ntz"))
        )
        file_seq = next(self._arrivals)
        path = self.data / f"{name}.parquet" / f"{file_seq:05d}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
        os.utime(path, (file_seq, file_seq))
        return self

    def export(self, folder: str, file_name: str, *lines: dict | str) -> Store:
        """Write events or raw text lines to a gzip file in `web_events` or `event_lines`."""
        path = self.data / folder / file_name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(
            gzip.compress("".join(f"{to_json_line(line)}\n" for line in lines).encode())
        )
        file_seq = next(self._arrivals)
        os.utime(path, (file_seq, file_seq))
        return self

    def warehouse(self) -> Warehouse:
        """Return a fresh `Warehouse` instance, as a new process would open it."""
        return Warehouse(LandingZone(self.spark, str(self.data)), str(self._root))

    def run(self, query, **options):
        return query(self.spark, str(self.data), **options)


def to_json_line(line: dict | str) -> str:
    return (
        line
        if isinstance(line, str)
        else json.dumps({k: v for k, v in line.items() if k != "file_date"})
    )


def event(
    visitor: str | None,
    at: str,
    name: str | None = "page_view",
    session: int | None = None,
    **fields,
) -> dict:
    """Build an event at UTC time `at`. `file_date` and `event_date` use that day unless overridden in `fields`."""
    event_time = datetime.fromisoformat(at).replace(tzinfo=UTC)
    return {
        "file_date": event_time.date(),
        "event_date": f"{event_time:%Y%m%d}",
        "event_timestamp": (event_time - _EPOCH) // timedelta(microseconds=1),
        "event_name": name,
        "user_pseudo_id": visitor,
        "platform": "WEB",
        "event_params": (
            None
            if session is None
            else [{"key": "ga_session_id", "value": {"int_value": session}}]
        ),
        **fields,
    }


def item(sku: str, quantity=1, price=10.0, **fields) -> dict:
    return {"itemId": sku, "quantity": quantity, "price": price, **fields}


def order(
    order_id: str,
    customer: str | None = "ana",
    at: str | None = "2026-06-10",
    *items: dict,
    **columns,
) -> dict:
    """Build a `raw_orders` row. The status is invoiced unless overridden in `columns`."""
    base_row = {
        "orderid": order_id,
        "clientid": customer,
        "authorizeddate": at,
        "items": json.dumps(items),
    }
    return {**base_row, "statusdescription": "Faturado", **columns}


def product(product_id: str, *skus: str, **columns) -> dict:
    return {
        "productid": product_id,
        "items": json.dumps([{"itemId": sku} for sku in skus]),
        **columns,
    }


def profile(
    load_seq: int, customer: str | None, device: str | None = None, **columns
) -> dict:
    base_row = {
        "load_seq": load_seq,
        "identity_cdpid": customer,
        "identity_userpseudoid": device,
    }
    return {**base_row, "loaded_at": datetime(2026, 1, 1), **columns}


def page(page_id: int, stream: str, body) -> dict:
    """Build an API response row, serializing `body` as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    fetched_at = datetime(2026, 7, 17) + timedelta(minutes=page_id % 100_000)
    return {
        "page_id": page_id,
        "stream": stream,
        "fetched_at": fetched_at,
        "body": body_text,
    }


def july(day: int) -> date:
    return date(2026, 7, day)


def populate_valid_store(store: Store) -> Store:
    """Add a single order and every record it references, so that all data quality checks pass."""
    dimension_keys = {
        "coupon": "spring",
        "affiliateid": "blog",
        "paymentnames": "Pix",
        "saleschannel": 1,
    }
    return (
        store.add(
            "raw_orders",
            order(
                "first",
                "ana",
                "2026-06-10",
                item("sku", brand="Acme"),
                totalvalue=10.0,
                **dimension_keys,
            ),
        )
        .add("raw_products", product("kettle", "sku", categoryid="1", brandid=1))
        .add(
            "raw_profiles",
            profile(1, "ana", "phone", descriptive_birthdate="1990-12-31"),
        )
        .add("raw_categories", {"id": 1, "name": "Kitchen"})
        .add(
            "raw_promotions",
            {"name": "Spring sale", "utmicampaign": "spring", "isactive": True},
        )
        .add("raw_affiliates", {"id": "blog", "name": "A blog"})
        .add("web_events", event("phone", "2026-06-10 09:00", "purchase", session=1))
    )
