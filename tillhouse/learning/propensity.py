"""Predict the probability that each customer redeems each active campaign's coupon in a target period.

Time is split into buckets (the `stretch` column) as long as the target period and numbered backwards from it:
age 0 is the target period itself. A logistic regression is trained to predict redemptions in each earlier bucket
from the data preceding that bucket, so orders in the target period are only used for evaluation.

A bucket's total redemption count is one of the features, so that a month without campaigns is not mistaken for
churn among loyal users. The target period's propensities are calibrated to sum to the typical redemption count.
"""

from __future__ import annotations

from statistics import fmean

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_diff,
    exp,
    explode,
    expr,
    floor,
    lit,
)

from tillhouse.learning.training import repartition_deterministically, report_scores
from tillhouse.models.events import filter_promotion_events
from tillhouse.models.lineage import Models
from tillhouse.models.vocabulary import NOT_CANCELLED
from tillhouse.operators.joins import cross_join, lookup_join
from tillhouse.operators.rows import create_literal_df
from tillhouse.periods import Period
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize, materialize_with_metrics
from tillhouse.storage.warehouse import Warehouse

TABLE = "activation.campaign_propensity"
NEXT_CAMPAIGN = "activation.next_best_campaign"

_PAIR_KEY = ("customer_id", "promotion_id")
# Weight of each time bucket relative to the next more recent one.
_DECAY_FACTOR = 0.7

# Model features. They are rounded so that pairs with similar histories aggregate into one weighted example.
_FEATURES = (
    "ln(1 + pair_uses)",
    "ln(1 + pair_views)",
    "ln(1 + pair_selects)",
    "ln(1 + pair_recent_exposures)",
    "ln(1 + customer_orders)",
    "ln(1 + customer_recent_orders)",
    "ln(1 + customer_uses)",
    "ln(1 + customer_exposures)",
    "double(customer_orders = 0)",
    "ln((1 + campaign_uses) / (1 + all_uses))",
    "ln(1 + all_uses)",
    "ln(1 + stretch_uses)",
)
_FEATURE_ARRAY = f"array({', '.join(f'rint(10 * {feature}) / 10' for feature in _FEATURES)}) AS features"


def active_campaigns(promotions: DataFrame) -> DataFrame:
    """Return the distinct slugs of active, non-archived campaigns."""
    active = promotions.filter(
        "is_active AND is_archived IS NOT TRUE AND promotion_id != ''"
    )
    return active.select("promotion_id").distinct()


def coupon_signals(
    orders: DataFrame, exposures: DataFrame, customer_devices: DataFrame, period: Period
) -> DataFrame:
    """Count orders, views and selections by customer, campaign and `age`. Orders without a coupon have no campaign."""
    period_days = (period.end - period.start).days + 1

    def age_bucket(date_col: str) -> Column:
        return floor(date_diff(lit(period.end), date_col) / period_days).alias("age")

    order_counts = (
        orders.filter(NOT_CANCELLED)
        .groupBy(*_PAIR_KEY, age_bucket("order_date"))
        .agg(F.count("*").alias("orders"))
    )
    device_exposures = exposures.groupBy(
        "user_pseudo_id",
        expr("promotion_slug AS promotion_id"),
        age_bucket("file_date"),
    ).agg(
        expr("count_if(event_name = 'view_promotion') AS views"),
        expr("count_if(event_name = 'select_promotion') AS selects"),
    )
    customer_exposures = lookup_join(
        customer_devices, device_exposures.filter("age > 0"), "user_pseudo_id", "inner"
    )
    signals = order_counts.filter("age >= 0").unionByName(
        customer_exposures.drop("user_pseudo_id"), allowMissingColumns=True
    )
    return signals.filter("customer_id IS NOT NULL").fillna(0)


def score_pairs(
    customers: DataFrame, campaigns: DataFrame, signals: DataFrame
) -> DataFrame:
    """Return the predicted `propensity` and the actual outcome (`used`) for every customer-campaign pair."""
    history = _FeatureHistory(materialize(signals), campaigns)
    probability = _fit_probability_expr(history.examples(customers))
    customer_stats, campaign_stats, pair_stats = (
        df.filter("stretch = 0").drop("stretch")
        for df in (history.of_customer, history.of_campaign, history.of_pair)
    )
    pairs = lookup_join(
        cross_join(
            customers.join(customer_stats, "customer_id", "left"), campaign_stats
        ),
        pair_stats,
        _PAIR_KEY,
    )
    features_df = pairs.fillna(0).selectExpr(
        *_PAIR_KEY, _FEATURE_ARRAY, "outcome > 0 AS used"
    )
    return features_df.select(*_PAIR_KEY, probability.alias("propensity"), "used")


def train_propensity(warehouse: Warehouse, period: Period) -> DataFrame:
    """Write all propensities for `period` and each customer's best campaign, and report evaluation metrics."""
    models = Models.of(warehouse)
    customers = (
        models["raw_profiles"]
        .selectExpr("identity_cdpid AS customer_id")
        .dropna()
        .distinct()
    )
    signals = coupon_signals(
        models["fct_customer_orders"],
        filter_promotion_events(models["customer_events"]),
        models["customer_devices"],
        period,
    )
    scored = warehouse.store(
        TABLE,
        score_pairs(customers, active_campaigns(models["dim_promotions"]), signals),
    )
    downstream_jobs = {
        "best": lambda: warehouse.store(NEXT_CAMPAIGN, best_campaigns(scored)),
        "quality": lambda: report_scores(
            warehouse, "campaign_propensity", evaluate_propensities(scored)
        ),
    }
    run_concurrently(warehouse.spark, downstream_jobs)
    return scored


def best_campaigns(scored: DataFrame) -> DataFrame:
    """Return the highest-propensity campaign for each customer."""
    best = expr("min(struct(-propensity, promotion_id, propensity)) AS best")
    return (
        scored.groupBy("customer_id")
        .agg(best)
        .select("customer_id", "best.promotion_id", "best.propensity")
    )


def evaluate_propensities(scored: DataFrame) -> dict[str, float | None]:
    """Compute calibration metrics and ROC AUC against the period's actual redemptions."""
    metrics = (
        scored.selectExpr(
            "avg(propensity) AS mean_propensity", "avg(int(used)) AS used_share"
        )
        .first()
        .asDict()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="propensity", labelCol="used"
    )
    has_both_classes = 0 < (metrics["used_share"] or 0) < 1
    auc = (
        evaluator.evaluate(
            scored.selectExpr("round(propensity, 6) AS propensity", "double(used)")
        )
        if has_both_classes
        else None
    )
    return {**metrics, "area_under_roc": auc}


class _FeatureHistory:
    """Pair, customer and campaign features as of the start of each time bucket, plus each pair's `outcome` in it.

    The buckets (`stretch`) are the target period, the one before it and every other bucket with at least one order.
    """

    def __init__(self, signals: DataFrame, campaigns: DataFrame) -> None:
        uses_expr = "if(promotion_id != '', orders, 0)"
        historical_uses = (
            signals.filter("age > 0 AND orders > 0")
            .groupBy("age")
            .agg(expr(f"sum({uses_expr})"))
        )
        uses_by_age = {1: 0} | dict(historical_uses.collect())
        uses_by_age[0] = fmean(
            uses_by_age.values(), [_DECAY_FACTOR**age for age in uses_by_age]
        )
        prior_uses = {
            age: sum(
                count for other_age, count in uses_by_age.items() if other_age > age
            )
            for age in uses_by_age
        }
        buckets = create_literal_df(
            signals.sparkSession,
            [
                {"stretch": age, "stretch_uses": count, "all_uses": prior_uses[age]}
                for age, count in uses_by_age.items()
            ],
            "stretch int, stretch_uses double, all_uses bigint",
        )
        bucket_signals = signals.withColumn(
            "stretch", explode(lit(list(uses_by_age)))
        ).filter("age >= stretch")
        prior_filter = "FILTER (WHERE age > stretch)"
        recent_filter = "FILTER (WHERE age = stretch + 1)"
        self.of_pair = bucket_signals.groupBy("stretch", *_PAIR_KEY).agg(
            expr(f"sum(orders) {prior_filter} AS pair_uses"),
            expr(f"sum(views) {prior_filter} AS pair_views"),
            expr(f"sum(selects) {prior_filter} AS pair_selects"),
            expr(f"sum(views + selects) {recent_filter} AS pair_recent_exposures"),
            expr("sum(orders) FILTER (WHERE age = stretch) AS outcome"),
        )
        self.of_customer = bucket_signals.groupBy("stretch", "customer_id").agg(
            expr(f"sum(orders) {prior_filter} AS customer_orders"),
            expr(f"sum(orders) {recent_filter} AS customer_recent_orders"),
            expr(f"sum({uses_expr}) {prior_filter} AS customer_uses"),
            expr(f"sum(views + selects) {prior_filter} AS customer_exposures"),
        )
        campaign_uses = bucket_signals.groupBy("stretch", "promotion_id").agg(
            expr(f"sum(orders) {prior_filter} AS campaign_uses")
        )
        self.of_campaign = materialize(
            cross_join(campaigns, buckets).join(
                campaign_uses, ["stretch", "promotion_id"], "left"
            )
        )

    def examples(self, customers: DataFrame) -> DataFrame:
        """Return weighted historical counts (`pairs`, `used`) and target-period counts (`coming`) per feature vector.

        Most pairs have no interactions, so they are counted rather than enumerated. All customers with the same
        features are first counted as having no interactions with a campaign, then each pair with a history is
        reassigned from that baseline to its actual feature vector.
        """
        active_customers = customers.join(self.of_customer, "customer_id").fillna(0)
        feature_cols = active_customers.drop("customer_id", "stretch").columns
        segments = active_customers.groupBy("stretch", *feature_cols).agg(
            F.count("*").alias("pairs")
        )
        totals = (
            self.of_campaign.select("stretch")
            .distinct()
            .withColumn("pairs", lit(customers.count()))
        )
        baseline = lookup_join(
            _reassign_pair_counts(segments, feature_cols, totals),
            self.of_campaign,
            "stretch",
            "inner",
        )
        with_history = self.of_pair.join(active_customers, ["stretch", "customer_id"])
        observed = lookup_join(
            with_history, self.of_campaign, ["stretch", "promotion_id"], "inner"
        )
        decay_weight = f"if(stretch > 0, pow({_DECAY_FACTOR}D, stretch - 1), 0)"
        return (
            _reassign_pair_counts(
                observed.withColumn("pairs", lit(1)),
                self.of_pair.drop("stretch", *_PAIR_KEY).columns,
                baseline,
            )
            .groupBy("stretch", expr(_FEATURE_ARRAY))
            .agg(
                F.sum("pairs").alias("pairs"),
                count_if(col("outcome") > 0).alias("used"),
            )
            .groupBy("features")
            .agg(
                *[
                    expr(f"round(sum({name} * {decay_weight}), 9) AS {name}")
                    for name in ("pairs", "used")
                ],
                expr("sum(if(stretch = 0, pairs, 0)) AS coming"),
            )
        )


def _reassign_pair_counts(
    observed: DataFrame, feature_cols: list[str], baseline: DataFrame
) -> DataFrame:
    """Move the `observed` pair counts from `baseline`, which treats `feature_cols` as 0, to their actual features."""
    negated = observed.drop(*feature_cols).withColumn("pairs", -col("pairs"))
    return (
        observed.unionByName(negated, allowMissingColumns=True)
        .unionByName(baseline, allowMissingColumns=True)
        .fillna(0)
    )


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit the logistic regression and return the predicted probability as an expression over `features`.

    One positive and one negative pseudo-count are spread across all examples. Together with L2 regularization,
    this keeps the coefficients finite however few redemptions there are.
    """
    examples_df, totals = materialize_with_metrics(
        examples,
        patterns=count_if(col("pairs") > 0),
        **{name: F.round(F.sum(name), 3) for name in ("pairs", "used")},
    )
    if not totals["patterns"]:
        # No customers or no campaigns, so there are no pairs to score.
        return lit(0.0)
    labeled = examples_df.filter("pairs > 0").selectExpr(
        "*", "stack(2, 1D, used, 0D, pairs - used) AS (label, cases)"
    )
    smoothed = labeled.selectExpr(
        "features", "label", f"cases + pairs / {totals['pairs']}D AS weight"
    )
    training_df = repartition_deterministically(
        smoothed, 2 * totals["patterns"]
    ).withColumn("features", array_to_vector("features"))
    model = LogisticRegression(weightCol="weight", regParam=1 / totals["pairs"]).fit(
        training_df
    )
    coefficients = model.coefficients.toArray().tolist()
    margin = expr(
        " + ".join(
            f"({coef!r}D) * features[{index}]"
            for index, coef in enumerate(coefficients)
        )
    )
    histogram = examples_df.groupBy(F.round(margin, 2)).agg(F.sum("coming")).collect()
    return 1 / (
        1
        + exp(
            -margin
            - _calibrate_intercept(
                histogram, (totals["used"] + 1) / (totals["pairs"] + 2)
            )
        )
    )


def _calibrate_intercept(
    histogram: list[tuple[float, int]], target_rate: float
) -> float:
    """Use bisection to find the intercept that gives a (margin, count) histogram the mean probability `target_rate`."""
    margins, counts = np.array(sorted(histogram)).T
    intercept = 0.0
    for step in 2.0 ** np.arange(7, -36, -1):
        mean_probability = np.average(
            np.exp(-np.logaddexp(0, -margins - intercept)), weights=counts
        )
        intercept += step if mean_probability < target_rate else -step
    return float(intercept)
