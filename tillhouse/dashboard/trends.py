"""Dashboard cards for daily time series and their forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff


def trend_window(series: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Return the last `lookback_days` days of actuals and all forecast rows."""
    last_actual_day = series.filter("NOT is_forecast").select(F.max("day")).scalar()
    is_recent = date_diff(last_actual_day, "day") < lookback_days
    return (
        series.filter(col("is_forecast") | is_recent).drop("is_forecast").orderBy("day")
    )
