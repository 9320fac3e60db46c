"""Readers for the daily web and app event export in each of its storage formats.

The export is one gzip JSON-lines file per day, with the date in the file name. Events may also be stored as a
table of raw lines or an archive of typed rows. Ingestion jobs read all of these through `EventSource`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import date
from fnmatch import fnmatchcase
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    regexp_extract,
    when,
)

from tillhouse.functions.json_text import parse_json
from tillhouse.functions.times import parse_compact_date
from tillhouse.operators.rows import (
    create_literal_df,
    repartition_if_small,
    with_column_no_pushdown,
)
from tillhouse.periods import Period, filter_by_period
from tillhouse.storage.files import HadoopFiles

# Schema of an exported event.
EVENT_FIELDS = """
    event_date string,
    event_timestamp bigint,
    event_name string,
    user_pseudo_id string,
    platform string,
    geo struct<country: string, region: string, city: string>,
    device struct<category: string>,
    traffic_source struct<name: string, medium: string>,
    event_params array<struct<key: string, value: struct<string_value: string, int_value: bigint>>>,
    items array<struct<item_id: string, item_brand: string, item_category: string>>
"""
EVENT_SCHEMA = f"file_date date, {EVENT_FIELDS}"
LINE_SCHEMA = "file_name string, line string"

FILE_PATTERN = "events_*.json.gz"

BLANK = "blank"
ACCEPTED = "accepted"
UNREADABLE = "unreadable"

# Gzip is not splittable, so lines are repartitioned before parsing if any file exceeds this size.
COMPRESSED_BYTES_PER_TASK = 32 * 1024 * 1024

# Optional replacement for `parse_lines` that can also inspect lines that are not valid events.
LineParser = Callable[[DataFrame], DataFrame] | None


class NoEventFiles(FileNotFoundError):
    """Raised when an event source contains no dated files."""


class EventSource(Protocol):
    """Interface for reading events by file date range."""

    @property
    def file_dates(self) -> Sequence[date]:
        """The file dates in ascending order, bounded in size at one entry per calendar day."""

    def read(
        self, period: Period | None = None, parser: LineParser = None
    ) -> DataFrame:
        """Read events in `EVENT_SCHEMA` from files dated within `period`, or from all dated files by default."""


class EventArchive:
    """Event source backed by typed rows. File dates are inferred from the `file_date` column unless provided."""

    def __init__(
        self, events: DataFrame, file_dates: Sequence[date] | None = None
    ) -> None:
        self._events = events
        self._given_dates = file_dates

    @cached_property
    def file_dates(self) -> Sequence[date]:
        if self._given_dates is not None:
            return self._given_dates
        return sorted(
            day
            for (day,) in self._events.select("file_date").distinct().collect()
            if day
        )

    def read(
        self, period: Period | None = None, parser: LineParser = None
    ) -> DataFrame:
        return filter_by_period(self._events, "file_date", period)


class EventLines:
    """Event source backed by a table of raw lines from export files."""

    def __init__(self, lines: DataFrame) -> None:
        self._lines = lines

    @cached_property
    def _name_ranges(self) -> dict[date, tuple[str, str]]:
        """The minimum and maximum file name for each date."""
        names_by_date = (
            self._lines.select("file_name").distinct().groupBy(_file_date_column())
        )
        ranges = names_by_date.agg(F.min("file_name"), F.max("file_name")).collect()
        return {day: (min_name, max_name) for day, min_name, max_name in ranges if day}

    @property
    def file_dates(self) -> list[date]:
        return sorted(self._name_ranges)

    def lines(self, after: date | None = None) -> DataFrame:
        """Return raw lines. If `after` is set, include only undated files and files with a later date."""
        return (
            self._lines
            if after is None
            else self._lines.filter(coalesce(_file_date_column() > after, lit(True)))
        )

    def read(
        self, period: Period | None = None, parser: LineParser = None
    ) -> DataFrame:
        file_names = [
            name
            for day, bounds in self._name_ranges.items()
            if period is None or day in period
            for name in bounds
        ]
        # A file name range can be pushed down to Parquet, but a filter on the derived date cannot.
        in_range = col("file_name").between(
            min(file_names, default=""), max(file_names, default="")
        )
        parsed_df = (parser or parse_lines)(self._lines.filter(in_range))
        return filter_by_period(select_valid_events(parsed_df), "file_date", period)


class EventFiles:
    """Event source backed by a folder of export files. Files outside the requested period are never opened.

    Only files whose full name matches `pattern` are read. Partial copies and backups are listed in `ignored`,
    since loading one would advance the cursor past the actual export file for that date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pattern: str = FILE_PATTERN,
        bytes_per_task: int = COMPRESSED_BYTES_PER_TASK,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._bytes_per_task = bytes_per_task
        all_sizes = HadoopFiles(spark).sizes(folder)
        self._sizes = {
            name: size for name, size in all_sizes.items() if fnmatchcase(name, pattern)
        }
        self.names = sorted(self._sizes)
        self.ignored = sorted(all_sizes.keys() - self._sizes.keys())
        self._dates = {name: day for name in self._sizes if (day := file_date(name))}
        self.file_dates = sorted(set(self._dates.values()))

    def lines(self, after: date | None = None) -> DataFrame:
        """Return raw lines. If `after` is set, include only undated files and files with a later date."""
        skipped_files = {
            name for name, day in self._dates.items() if after and day <= after
        }
        return self._lines_of(
            [name for name in self._sizes if name not in skipped_files]
        )

    def read(
        self, period: Period | None = None, parser: LineParser = None
    ) -> DataFrame:
        file_names = [
            name for name, day in self._dates.items() if period is None or day in period
        ]
        return select_valid_events((parser or parse_lines)(self._lines_of(file_names)))

    def _lines_of(self, file_names: list[str]) -> DataFrame:
        if not file_names:
            return create_literal_df(self._spark, [], LINE_SCHEMA)
        lines = select_lines_with_file_name(
            self._spark.read.text([f"{self._folder}/{name}" for name in file_names])
        )
        sizes = [self._sizes[name] for name in file_names]
        if max(sizes) <= self._bytes_per_task:
            return lines
        return lines.repartition(sum(sizes) // self._bytes_per_task + 1)


class ChainedEventSource:
    """Event source that combines `history` with the files in `arrivals` dated after the latest history file."""

    def __init__(self, history: EventSource, arrivals: EventSource) -> None:
        self._history = history
        self._arrivals = arrivals
        latest_history_date = max(history.file_dates, default=None)
        self._new_dates = file_dates_after(arrivals, latest_history_date)
        self.file_dates = [*history.file_dates, *self._new_dates]

    def read(
        self, period: Period | None = None, parser: LineParser = None
    ) -> DataFrame:
        history_df = self._history.read(period, parser)
        new_dates = [day for day in self._new_dates if period is None or day in period]
        return (
            history_df.unionByName(
                self._arrivals.read(Period(new_dates[0], new_dates[-1]), parser)
            )
            if new_dates
            else history_df
        )


def file_dates_after(
    source: EventSource, cursor: date | None, max_days: int | None = None
) -> list[date]:
    """Return file dates after `cursor`, oldest first. Any beyond the `max_days` limit are left for a later run."""
    if max_days is not None and max_days < 1:
        raise ValueError("max_days must be at least 1")
    return [day for day in source.file_dates if cursor is None or day > cursor][
        :max_days
    ]


def require_files(source: EventSource) -> None:
    """Raise if the source has no dated files, which usually indicates an incorrect path or a broken export."""
    if not source.file_dates:
        raise NoEventFiles("the event source holds no dated file")


def file_date(file_name: str) -> date | None:
    """Parse the first eight consecutive digits in a file name as YYYYMMDD. Return None if missing or invalid."""
    date_match = re.search("[0-9]{8}", file_name)
    try:
        return date.fromisoformat(date_match.group()) if date_match else None
    except ValueError:
        return None


def select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    """Project a text file scan to `LINE_SCHEMA`."""
    return text_df.selectExpr("_metadata.file_name AS file_name", "value AS line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `file_date`, its typed `event` and an `outcome`: blank, accepted or unreadable."""
    string_schema = f"struct<{EVENT_FIELDS.replace('bigint', 'string')}>"
    event = parse_json("line", string_schema).try_cast(f"struct<{EVENT_FIELDS}>")
    outcome = (
        when(isnotnull("event"), ACCEPTED)
        .when(col("line").rlike(r"(?U)\S"), UNREADABLE)
        .otherwise(BLANK)
    )
    dated_df = repartition_if_small(lines).withColumn("file_date", _file_date_column())
    return with_column_no_pushdown(dated_df, "event", event).withColumn(
        "outcome", outcome
    )


def select_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Select the successfully parsed events that have a file date from the output of `parse_lines`."""
    return parsed_df.filter("file_date IS NOT NULL AND event IS NOT NULL").select(
        "file_date", "event.*"
    )


def session_id() -> Column:
    """Extract the integer value of an event's first `ga_session_id` parameter, or null if absent."""
    param_position = array_position("event_params.key", "ga_session_id").cast("int")
    return get("event_params.value.int_value", param_position - 1).alias("session_id")


def _file_date_column() -> Column:
    return parse_compact_date(regexp_extract("file_name", r"\d{8}", 0))
