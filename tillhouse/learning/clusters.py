"""Segment buyers by recency, frequency and monetary value (RFM) using k-means."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import dist

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, count, expr, struct

from tillhouse.analytics.customers import get_buyer_rfm
from tillhouse.functions.nulls import or_zero
from tillhouse.learning.training import repartition_deterministically
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.warehouse import Warehouse

TABLE = "activation.customer_clusters"
CLUSTERS = 6

# Log-transform the long-tailed counts and amounts so that a few outliers do not dominate the clusters.
_FEATURES = (
    "double(recency_days)",
    "ln(1 + total_orders)",
    "ln(1 + greatest(net_revenue, 0))",
)
# Round features so that floating-point summation order cannot change the clusters.
_DECIMALS = 6
_RESTARTS = 4
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.003


def cluster_buyers(customers: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Assign each buyer with an order date the `cluster_id` of the nearest centroid; cluster 0 is the most valuable."""
    stat_exprs = {
        f"{statistic}_{i}": expr(f"round({statistic}({feature}), {_DECIMALS})")
        for i, feature in enumerate(_FEATURES)
        for statistic in ("avg", "stddev_pop")
    }
    buyers, metrics = materialize_with_metrics(
        get_buyer_rfm(customers), buyers=count("*"), **stat_exprs
    )
    scaled_features = [
        F.round(
            (expr(feature) - (metrics[f"avg_{i}"] or 0.0))
            / (metrics[f"stddev_pop_{i}"] or 1.0),
            _DECIMALS,
        )
        for i, feature in enumerate(_FEATURES)
    ]
    features_df = buyers.withColumn("features", array(*map(or_zero, scaled_features)))
    centroids = _fit_best_centroids(features_df, metrics["buyers"], clusters)
    sorted_centroids = sorted(
        centroids, key=lambda centroid: centroid[::-1], reverse=True
    )
    return features_df.withColumn(
        "cluster_id", _nearest_centroid(sorted_centroids)
    ).drop("features")


def train_clusters(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Cluster the buyers and store the result in `TABLE`."""
    return warehouse.store(TABLE, cluster_buyers(customers))


def _fit_best_centroids(
    features_df: DataFrame, buyer_count: int, clusters: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, treating identical feature vectors as one weighted point."""
    points = repartition_deterministically(
        features_df.groupBy("features").agg(count("*").alias("weight")), buyer_count
    ).persist()
    try:
        sample_points = points.take(clusters + 1)
        if len(sample_points) <= clusters:
            return [point.features for point in sample_points]
        runs = {
            seed: partial(_fit, points, clusters, seed) for seed in range(_RESTARTS)
        }
        models = run_concurrently(features_df.sparkSession, runs).values()
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
        return (
            centroids
            if all(best_model.summary.clusterSizes)
            else refit_empty_clusters(points, centroids, clusters)
        )
    finally:
        points.unpersist()


def _fit(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=clusters,
        seed=seed,
        weightCol="weight",
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    return kmeans.fit(points)


def refit_empty_clusters(
    points: DataFrame, centroids: list[list[float]], clusters: int
) -> list[list[float]]:
    """Continue k-means from `centroids` until no cluster is empty and the centroids have converged.

    An empty cluster is reseeded at the point farthest from its nearest centroid. Like every other step, this lowers
    the cost, so the loop terminates. Requires more distinct (features, weight) points than clusters.
    """
    mean_sql = ", ".join(
        f"sum(weight * features[{i}]) / sum(weight)" for i in range(len(centroids[0]))
    )
    while True:
        non_empty_clusters = (
            points.groupBy(_nearest_centroid(centroids))
            .agg(expr(f"array({mean_sql})"))
            .collect()
        )
        new_centroids = [centroid for _, centroid in sorted(non_empty_clusters)]
        if len(new_centroids) < clusters:
            farthest_point = F.max(
                struct(array_min(_centroid_distances(new_centroids)), "features")
            )["features"]
            new_centroids.append(points.select(farthest_point).first()[0])
        elif max(map(dist, new_centroids, centroids)) <= _CONVERGENCE_TOLERANCE:
            return centroids
        centroids = new_centroids


def _centroid_distances(centroids: Sequence[Sequence[float]]) -> Column:
    distances_sql = ", ".join(
        " + ".join(
            f"pow(features[{i}] - ({value!r}D), 2)" for i, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({distances_sql or '0D'})")


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = _centroid_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
