"""Number and boolean parsing, and exact rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_replace, try_divide, when

_DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_PLAIN_INTEGER = r"^[+-]?\d+\z"


def to_number(text: Column) -> Column:
    """Parse a decimal number as a double, or null if invalid. A plain cast would also accept 'NaN' and '1d'."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def to_whole_number(text: Column) -> Column:
    """Parse a decimal number truncated toward zero, or null if invalid. Integers keep full 64-bit precision."""
    return coalesce(text.try_cast("bigint"), to_number(text).try_cast("bigint"))


def to_integer(text: Column) -> Column:
    """Parse an integral number, such as 2 or 2.0, as a bigint. Return null for anything else."""
    return regexp_replace(text, r"\.0+\z", "").try_cast("bigint")


def to_plain_int(text: Column) -> Column:
    """Parse digits with an optional sign and no whitespace as a 32-bit integer, or null if invalid."""
    return when(text.rlike(_PLAIN_INTEGER), text.try_cast("int"))


def to_flag(text: Column) -> Column:
    """Parse a JSON boolean, or null if invalid. A plain cast would also accept 'yes' and '1'."""
    return when(text.isin("true", "false"), text == "true")


def rounded_rate(numerator: str, denominator: str, decimals: int = 4) -> Column:
    """Return `numerator / denominator` rounded half up, or null if `denominator` is 0.

    Uses decimal division because floating-point error can round halfway values in the wrong direction.
    """
    quotient = try_divide(
        col(numerator).cast("decimal(18,0)"), col(denominator).cast("decimal(18,0)")
    )
    return F.round(quotient, decimals).cast("double")
