"""Reporting periods. Jobs never read the system clock, so runs are reproducible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.start <= day <= self.end

    def days(self) -> list[date]:
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]


def previous_month(day: date) -> Period:
    """Return the last full calendar month before `day`."""
    end = day.replace(day=1) - timedelta(1)
    return Period(end.replace(day=1), end)


DEFAULT_AS_OF = date(2026, 7, 16)
DEFAULT_PERIOD = previous_month(DEFAULT_AS_OF)


def filter_by_period(df: DataFrame, date_col: str, period: Period | None) -> DataFrame:
    """Filter to rows whose date is within `period`, or to all non-null dates if `period` is None."""
    if period is None:
        return df.filter(f"{date_col} IS NOT NULL")
    return df.filter(
        f"{date_col} BETWEEN DATE '{period.start}' AND DATE '{period.end}'"
    )
