"""Recommend products based on each buyer's category preferences.

A product's score is its share of all purchases plus a weighted preference term: its share of its category's
purchases times the number of products the buyer purchased in that category. The weight is tuned by grid search
on the last weeks before the cut-off. The grid includes 0, which gives the bestseller baseline.

Products are ranked by popularity within groups (the `shelf` column): one per category and one storewide. A
buyer's best unpurchased products are at the top of the storewide group or of a category they purchased from,
so the top-N results are exact without scoring every product for every buyer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    row_number,
)

from tillhouse.learning.training import report_scores
from tillhouse.models.vocabulary import NOT_CANCELLED
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import running_totals
from tillhouse.operators.rows import repeat_rows
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

TABLE = "activation.personalized_showcase"
LIST_LENGTH = 10

_STOREWIDE_GROUP = "all"
_BESTSELLERS_ONLY = 0.0
_PREFERENCE_WEIGHTS = (_BESTSELLERS_ONLY, 0.003, 0.01, 0.03, 0.1, 0.3)
_VALIDATION_WINDOW = timedelta(days=45)


def first_purchases(order_lines: DataFrame) -> DataFrame:
    """Return the first purchase date per customer and product, excluding cancelled and undated orders."""
    return (
        order_lines.filter(NOT_CANCELLED)
        .dropna(subset=["customer_id", "product_id", "order_date"])
        .groupBy("customer_id", "product_id", "category_id")
        .agg(F.min("order_date").alias("first_bought_on"))
    )


class PreferenceModel:
    """Model of product popularity and category preferences, fitted on the `first_purchases` before `cut_off`."""

    def __init__(self, purchases: DataFrame, cut_off: date) -> None:
        in_training = col("first_bought_on") < lit(cut_off)
        self._bought = purchases.filter(in_training)
        self._bought_later = purchases.filter(~in_training)
        self._shelves = _rank_products_by_group(self._bought)

    def recommend(self, weight: float) -> DataFrame:
        """Return each buyer's top unpurchased products. Scores are only comparable within a buyer's list."""
        return self._lists(self._bought, [weight]).select(
            "customer_id", "position", "product_id", "score"
        )

    def hits(self, weights: Sequence[float]) -> dict[float, int]:
        """For each weight, count the buyers who purchased a recommended product in the holdout period."""
        holdout_customers = self._bought_later.select("customer_id").distinct()
        recommendations = self._lists(
            lookup_join(self._bought, holdout_customers, "customer_id", "left_semi"),
            weights,
        )
        hits_df = recommendations.join(
            self._bought_later, ["customer_id", "product_id"], "left_semi"
        )
        hit_counts = hits_df.groupBy("weight").agg(count_distinct("customer_id"))
        return dict.fromkeys(weights, 0) | dict(hit_counts.collect())

    def _lists(self, purchases: DataFrame, weights: Sequence[float]) -> DataFrame:
        group_counts = (
            _explode_product_groups(purchases)
            .groupBy("customer_id", "shelf")
            .agg(count("*").alias("taken"))
        )
        # Over-fetch by the buyer's purchase count in each group, so enough candidates remain after excluding purchases.
        candidate_ranks = repeat_rows(group_counts, col("taken") + LIST_LENGTH, "place")
        candidates = lookup_join(
            candidate_ranks, self._shelves, ["shelf", "place"], "inner"
        ).selectExpr(
            "customer_id",
            "product_id",
            "store_share",
            f"if(shelf = '{_STOREWIDE_GROUP}', 0, taken * shelf_share) AS taste",
        )
        purchased = purchases.selectExpr("customer_id", "product_id", "true AS owned")
        # Spark also applies the rank limit before the shuffle, so no single task receives all of a buyer's candidates.
        rank_window = Window.partitionBy("customer_id", "weight").orderBy(
            desc("score"), "product_id"
        )
        return (
            candidates.unionByName(purchased, allowMissingColumns=True)
            .groupBy("customer_id", "product_id")
            .agg(
                *[F.max(name).alias(name) for name in ("store_share", "taste", "owned")]
            )
            .filter("owned IS NULL")
            .withColumn("weight", explode(lit(sorted(set(weights)))))
            .withColumn("score", expr("store_share + weight * taste"))
            .withColumn("position", row_number().over(rank_window))
            .filter(col("position") <= LIST_LENGTH)
        )


def tune_preference_weight(purchases: DataFrame, cut_off: date) -> float:
    """Return the weight with the most hits in the validation window before `cut_off`. Ties go to the smallest."""
    training_df = purchases.filter(col("first_bought_on") < lit(cut_off))
    hits = PreferenceModel(training_df, cut_off - _VALIDATION_WINDOW).hits(
        _PREFERENCE_WEIGHTS
    )
    return max(_PREFERENCE_WEIGHTS, key=hits.get)


def train_showcase(
    warehouse: Warehouse, order_lines: DataFrame, cut_off: date
) -> DataFrame:
    """Train on purchases before `cut_off`, write the recommendations and report their hits on later purchases."""
    purchases = materialize(first_purchases(order_lines))
    training_jobs = {
        "model": lambda: PreferenceModel(purchases, cut_off),
        "weight": lambda: tune_preference_weight(purchases, cut_off),
    }
    model, weight = run_concurrently(warehouse.spark, training_jobs).values()
    scoring_jobs = {
        "showcase": lambda: warehouse.store(TABLE, model.recommend(weight)),
        "hits": lambda: model.hits([weight, _BESTSELLERS_ONLY]),
    }
    recommendations, hits = run_concurrently(warehouse.spark, scoring_jobs).values()
    metrics = {
        "hits": hits[weight],
        "bestseller_hits": hits[_BESTSELLERS_ONLY],
        "taste_weight": weight,
    }
    report_scores(warehouse, "personalized_showcase", metrics)
    return recommendations


def _explode_product_groups(purchases: DataFrame) -> DataFrame:
    groups_expr = (
        f"array('{_STOREWIDE_GROUP}', coalesce(string(category_id), 'uncategorised'))"
    )
    return purchases.withColumn("shelf", expr(f"explode({groups_expr})"))


def _rank_products_by_group(purchases: DataFrame) -> DataFrame:
    """Return each product's popularity rank (`place`) per group and its share of group and storewide purchases."""
    popularity = (
        _explode_product_groups(purchases)
        .groupBy("shelf", "product_id")
        .agg(count("*").alias("buyers"))
    )
    ranked = running_totals(popularity, "shelf", [desc("buyers"), "product_id"], lit(1))
    group_totals = (
        _explode_product_groups(purchases)
        .groupBy("shelf")
        .agg(count("*").alias("turnover"))
    )
    return materialize(
        lookup_join(ranked, group_totals, "shelf").select(
            "shelf",
            "product_id",
            expr("preceding AS place"),
            expr("buyers / turnover AS shelf_share"),
            (col("buyers") / purchases.select(count("*")).scalar()).alias(
                "store_share"
            ),
        )
    )
