"""Helpers that default null amounts to zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 when there are no non-null values."""
    return or_zero(F.sum(number))
