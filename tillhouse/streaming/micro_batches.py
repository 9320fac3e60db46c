"""Shared streaming helpers for exactly-once micro-batch writes and partitioning events by day."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least

from tillhouse.functions.times import utc_date
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.table import Day, Table
from tillhouse.storage.warehouse import Warehouse

MAX_WRITES_PER_DAY = 16

# Out-of-range dates are clamped to these bounds, which leave room to compute adjacent days without overflow.
_EARLIEST_DAY = "DATE '1600-01-01'"
_LATEST_DAY = "DATE '9000-01-01'"


@dataclass(frozen=True)
class MicroBatch:
    """The rows and batch ID of one trigger.

    After a restart, Spark replays the unfinished batch with the same ID. Tables commit the ID together
    with their rows, so a replayed batch can skip the writes it has already completed.
    """

    rows: DataFrame
    number: int

    @property
    def progress(self) -> dict[str, int]:
        """The state to commit with each write of this batch."""
        return {"batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        last_batch_id = table.state.get("batch", -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} holds batch {last_batch_id}, but the stream's checkpoint is older"
            )
        return last_batch_id < self.number

    def append_once(self, table: Table, rows: DataFrame) -> set[Day]:
        """Append `rows` idempotently for this batch and return the affected days.

        Once those days span more than `MAX_WRITES_PER_DAY` writes, they are compacted to keep reads fast.
        """
        if self.is_new_to(table):
            table.append(rows, self.progress)
        version = table.current()
        days = version.last_write.days
        if version.writes_on(days) > MAX_WRITES_PER_DAY:
            table.replace_days(table.read(days=days), days, self.progress)
        return days


@dataclass(frozen=True)
class LiveTable:
    """A live table's name, streaming source and micro-batch handler.

    A micro-batch is opaque to the optimizer, so filters and projections in `apply_batch` are not pushed
    down to the file scan. `narrow` therefore applies them to the stream itself.
    """

    name: str
    source: Callable[[LandingZone, int], DataFrame]
    narrow: Callable[[DataFrame], DataFrame]
    apply_batch: Callable[[Warehouse, MicroBatch], None]


def timed_events(events: DataFrame) -> DataFrame:
    """Select events with a visitor ID and timestamp, adding the event time `at` and the UTC partition `day`."""
    return (
        events.filter("user_pseudo_id != '' AND event_timestamp IS NOT NULL")
        .selectExpr(
            "user_pseudo_id", "event_name", "timestamp_micros(event_timestamp) AS at"
        )
        .withColumn("day", partition_day("at"))
    )


def partition_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, clamped to the supported date range."""
    return least(
        greatest(utc_date(timestamp_col), expr(_EARLIEST_DAY)), expr(_LATEST_DAY)
    )


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Return `days` plus the given number of days before and after each one."""
    return {
        day + timedelta(offset) for day in days for offset in range(-before, after + 1)
    }
