"""Date and timestamp parsing. All results are in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    date_trunc,
    floor,
    lit,
    regexp_replace,
    rlike,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    trim,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ZONED_TIMESTAMP_PATTERN = (
    rf"^ *{_ISO_DATE}[T ]{_TIME_OF_DAY}(?:\.\d+)?(?:Z|[+-]\d\d:\d\d) *\z"
)

# Supported timestamp formats without a time zone, as (pattern, replacement) pairs that normalize to UTC.
_NAIVE_TIMESTAMP_FORMATS = (
    (rf"({_ISO_DATE}[T ]{_TIME_OF_DAY})(?:\.\d+)?", "$1Z"),
    (rf"(\d\d)/(\d\d)/({_YEAR}) ({_TIME_OF_DAY})", "$3-$2-$1 $4Z"),
    (rf"({_ISO_DATE})", "$1 00:00:00Z"),
)


def _replace_full_match(text: Column | str, pattern: str, replacement: str) -> Column:
    """Apply `replacement` if `text` fully matches `pattern`; otherwise return null."""
    anchored_pattern = lit(rf"^{pattern}\z")
    return when(
        rlike(text, anchored_pattern),
        regexp_replace(text, anchored_pattern, replacement),
    )


def parse_time(text: Column | str) -> Column:
    """Parse an ISO date or date-time, or `dd/MM/yyyy HH:mm:ss`, as a timestamp truncated to seconds.

    Values without a time zone are treated as UTC, and surrounding spaces are ignored. Other input returns null.
    """
    zoned = when(rlike(text, lit(_ZONED_TIMESTAMP_PATTERN)), trim(text))
    naive = [
        _replace_full_match(text, f" *{pattern} *", repl)
        for pattern, repl in _NAIVE_TIMESTAMP_FORMATS
    ]
    return date_trunc("second", coalesce(zoned, *naive).try_cast("timestamp"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, or null if invalid."""
    return _replace_full_match(text, _ISO_DATE, "$0").try_cast("date")


def parse_compact_date(text: Column | str) -> Column:
    """Parse a date in strict `yyyyMMdd` format, or null if invalid."""
    return _replace_full_match(text, rf"({_YEAR})(\d\d)(\d\d)", "$1-$2-$3").try_cast(
        "date"
    )


def format_compact_date(day: date) -> str:
    """Format a date as `yyyyMMdd`, which sorts chronologically."""
    return day.isoformat().replace("-", "")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def micros_to_truncated_timestamp(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp truncated to seconds."""
    return timestamp_seconds(unix_seconds(timestamp_micros(micros)))


def date_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from `start` to `end` inclusive. Uses epoch days to avoid time zone effects."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as `month`."""
    return trunc(day, "month").alias("month")
