"""Dashboard cards for the session-to-purchase conversion funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from tillhouse.functions.nulls import total
from tillhouse.functions.times import month_of
from tillhouse.periods import Period, filter_by_period

# Display labels for the funnel stages and flow chart nodes.
FUNNEL_STAGES = {
    "sessions": "Sessoes",
    "cart_sessions": "Adicoes ao carrinho",
    "purchasing_sessions": "Compra",
}
FLOW_START = "Sessoes no Site"
FLOW_CART = "Adicionou ao Carrinho"
FLOW_PURCHASE = "Compra Concluida"


def _stage_totals(traffic: DataFrame, period: Period | None, *group_keys) -> DataFrame:
    totals = [total(stage).alias(stage) for stage in FUNNEL_STAGES]
    return (
        filter_by_period(traffic, "traffic_date", period)
        .groupBy(*group_keys)
        .agg(*totals)
    )


def conversion_by_month(traffic: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the monthly session-to-purchase conversion rate as a ratio of sums, not a mean of rates."""
    monthly = _stage_totals(traffic, period, month_of("traffic_date")).drop(
        "cart_sessions"
    )
    return monthly.withColumn(
        "conversion_rate", try_divide("purchasing_sessions", "sessions")
    ).orderBy("month")


def sales_funnel(traffic: DataFrame, period: Period) -> DataFrame:
    """Return total, cart and purchasing session counts for the period. Each stage is counted independently."""
    steps = [
        f"{step}, '{label}', {column}"
        for step, (column, label) in enumerate(FUNNEL_STAGES.items(), start=1)
    ]
    return _stage_totals(traffic, period).selectExpr(
        f"stack(3, {', '.join(steps)}) AS (step, stage, volume)"
    )


def session_flow_by_medium(traffic: DataFrame, period: Period) -> DataFrame:
    """Return the flow chart edges from all sessions through each medium to cart and purchase."""
    edges = _stage_totals(traffic, period, "medium").selectExpr(f"""stack(3,
            1, medium, '{FLOW_START}', medium, sessions,
            2, medium, medium, '{FLOW_CART}', cart_sessions,
            3, medium, '{FLOW_CART}', '{FLOW_PURCHASE}', purchasing_sessions
        ) AS (step, medium, source_stage, target_stage, volume)""")
    return edges.orderBy("step", "medium")
