"""Forecast daily order count and revenue.

Order count is modeled with a level, a damped trend and weekly seasonality. Revenue is order count times the typical
order value, which is more stable than forecasting the noisier revenue directly. Each component is a recency-weighted
median over the full history, so outliers such as a sale day or one very large order do not distort the forecast.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, explode, expr, lead

from tillhouse.functions.nulls import or_zero, total
from tillhouse.functions.times import date_sequence
from tillhouse.learning.training import report_scores
from tillhouse.models.vocabulary import NOT_CANCELLED
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

REVENUE_TREND = "activation.revenue_trend"
ORDER_VOLUME_TREND = "activation.order_volume_trend"
_TREND_TABLES = {"revenue": REVENUE_TREND, "order_count": ORDER_VOLUME_TREND}

HORIZON_DAYS = 90
BACKTEST_DAYS = 28
HALF_LIFE_WEEKS = 5
_MIN_BACKTEST_TRAINING_DAYS = 56
# Lag between the weekly means used to estimate growth.
_GROWTH_WINDOW_DAYS = 42
# Daily trend damping factor, so that short-term growth is not extrapolated indefinitely.
_DAMPING = 0.99
# The variance of the median of n normal samples is roughly this constant * MAD^2 / n (MAD: median absolute deviation).
_MEDIAN_VARIANCE = 3.45


def daily_sales(orders: DataFrame) -> DataFrame:
    """Return daily revenue and order count from the first sale to the last, filling missing days with zeros."""
    daily_totals = materialize(
        orders.filter(NOT_CANCELLED)
        .groupBy(col("order_date").alias("day"))
        .agg(total("revenue").alias("revenue"), count("*").alias("order_count"))
    )
    date_range = daily_totals.selectExpr(
        "min(day) AS first_day", "max(day) AS last_day"
    )
    calendar = date_range.withColumn(
        "day", explode(date_sequence("first_day", "last_day"))
    )
    return calendar.join(daily_totals, "day", "left").fillna(0)


def forecast_sales(
    orders: DataFrame, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return the daily history and the forecast. Training weights halve every `half_life_weeks`.

    Given enough history, the final weeks also include backtest predictions, fitted only on earlier days.
    """
    history = daily_sales(orders)
    predictions = _predict(
        _fit_forecast(_build_training_data(history, half_life_weeks))
    )
    return history.join(predictions, "day", "full").selectExpr(
        "day",
        "order_count IS NULL AS is_forecast",
        "revenue AS actual_revenue",
        "order_count AS actual_order_count",
        "predicted_revenue",
        "predicted_order_count",
    )


def train_forecast(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Write both series in the trend card schema and report the backtest's mean absolute errors."""
    series = materialize(forecast_sales(orders))

    def store_and_score(measure: str) -> float | None:
        actual_col = f"actual_{measure}"
        predicted_col = f"predicted_{measure}"
        trend = warehouse.store(
            _TREND_TABLES[measure],
            series.select("day", actual_col, predicted_col, "is_forecast"),
        )
        return trend.selectExpr(f"avg(abs({predicted_col} - {actual_col}))").first()[0]

    jobs = {
        f"{measure}_error": partial(store_and_score, measure)
        for measure in _TREND_TABLES
    }
    report_scores(warehouse, "sales_forecast", run_concurrently(warehouse.spark, jobs))
    return series


def _build_training_data(history: DataFrame, half_life_weeks: float) -> DataFrame:
    """Build weighted training rows for the forecast and the backtest. `age` is the number of days before `origin`."""
    origins = f"stack(2, last_day, {HORIZON_DAYS}, last_day - {BACKTEST_DAYS}, {BACKTEST_DAYS})"
    return (
        history.selectExpr("*", f"{origins} AS (origin, horizon)")
        .selectExpr(
            "*",
            "datediff(origin, day) AS age",
            "try_divide(revenue, order_count) AS ticket",
        )
        .filter("age >= 0")
        .withColumn(
            "weight", expr(f"1 + floor(1e9 * pow(0.5, age div 7 / {half_life_weeks}))")
        )
        .filter(
            f"origin = last_day OR datediff(origin, first_day) + 1 >= {_MIN_BACKTEST_TRAINING_DAYS}"
        )
    )


def _weighted_median(value_expr: str) -> str:
    """Return a SQL expression for the weighted median. Spark requires integer weights."""
    return f"percentile({value_expr}, 0.5, weight)"


def _fit_forecast(training_df: DataFrame) -> DataFrame:
    """Fit the order `level`, daily `growth`, typical order value (`ticket`) and weekday effects for each origin.

    `trust` is a shrinkage factor: the share of the between-weekday variance in order value not explained by noise.
    """
    origin_window = Window.partitionBy("origin")
    week_window, weekday_window = (
        Window.partitionBy("origin", expr(key)) for key in ("age div 7", "age % 7")
    )
    lagged_week_mean = lead("week_mean", _GROWTH_WINDOW_DAYS).over(
        origin_window.orderBy("age")
    )
    effective_weeks = "pow(sum(weight), 2) / sum(pow(weight, 2)) / 7"
    noise_var = f"{_MEDIAN_VARIANCE} * pow({_weighted_median('abs(ticket - weekday_ticket)')}, 2) / ({effective_weeks})"
    return (
        training_df.repartition("origin")
        .withColumn("week_mean", avg("order_count").over(week_window))
        .withColumn("rise", (col("week_mean") - lagged_week_mean) / _GROWTH_WINDOW_DAYS)
        .withColumn(
            "growth", or_zero(expr(_weighted_median("rise")).over(origin_window))
        )
        .withColumn("expected", expr("week_mean + growth * (3 - age % 7)"))
        .withColumn(
            "factor",
            expr(_weighted_median("if(expected > 0, order_count / expected, 1)")).over(
                weekday_window
            ),
        )
        .withColumn(
            "weekday_ticket", expr(_weighted_median("ticket")).over(weekday_window)
        )
        .groupBy("origin", "horizon", "growth")
        .agg(
            expr(_weighted_median("week_mean + growth * (age div 7 * 7 + 3)")).alias(
                "level"
            ),
            expr("avg(factor) AS mean_factor"),
            expr(_weighted_median("ticket")).alias("ticket"),
            expr(
                f"greatest(0, 1 - try_divide({noise_var}, var_pop(weekday_ticket))) AS trust"
            ),
            expr(
                "collect_list(struct(age, struct(factor, weekday_ticket))) FILTER (WHERE age < 7) AS weekdays"
            ),
        )
    )


def _predict(model_params: DataFrame) -> DataFrame:
    trend = f"level + growth * (1 - pow({_DAMPING}D, ahead)) / (1 - {_DAMPING}D)"
    seasonality = "coalesce(try_divide(weekday.factor, mean_factor), 1)"
    order_value = "ticket + trust * coalesce(weekday.weekday_ticket - ticket, 0)"
    return (
        model_params.withColumn("ahead", expr("explode(sequence(1, horizon))"))
        .withColumn("weekday", expr("map_from_entries(weekdays)[pmod(-ahead, 7)]"))
        .selectExpr(
            "origin + ahead AS day",
            f"greatest(0, ({trend}) * {seasonality}) AS predicted_order_count",
            f"greatest(0, nanvl(predicted_order_count * ({order_value}), 0)) AS predicted_revenue",
        )
    )
