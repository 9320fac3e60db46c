"""Tests for ML models: holdout performance, absence of data leakage and behavior on small inputs."""

import shutil
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    simulate_large_data,
    run_reference_sql,
    connect,
    parametrize_datasets,
    records,
    rows,
)
from tests.store import item, order, product, profile, populate_valid_store
from tillhouse.dashboard.trends import trend_window
from tillhouse.learning import clusters, forecast, propensity, queries, showcase
from tillhouse.models.lineage import Models
from tillhouse.operators.rows import create_literal_df
from tillhouse.periods import DEFAULT_PERIOD
from tillhouse.storage.warehouse import Warehouse

CUTOFF = DEFAULT_PERIOD.start
MODELS = [
    queries.campaign_propensity,
    queries.customer_clusters,
    queries.personalized_showcase,
    queries.sales_forecast,
]


@pytest.mark.parametrize("query", MODELS)
def test_empty_input_returns_no_rows(store, query):
    assert store.run(query).count() == 0


def lowest_kmeans_cost(points, runs=10):
    costs = []
    for seed in range(runs):
        rng = np.random.default_rng(seed)
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < 6:
            min_sq_dists = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())
                    ],
                ]
            )
        for _ in range(100):
            centroids = cluster_means(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def test_clustering_converges_with_low_cost_and_is_deterministic(spark, sample_data):
    actual = rows(queries.customer_clusters(spark, str(sample_data / "sf0.1")))
    points = np.array(
        [
            (days, np.log1p(orders), np.log1p(max(value, 0)))
            for _, days, orders, value, _ in actual
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[-1] for row in actual])
    distances = squared_distances(points, cluster_means(points, labels))
    assert set(labels) == set(range(6))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(points)), labels].sum() <= 1.1 * lowest_kmeans_cost(
        points
    )
    with simulate_large_data(spark):
        rerun_df = queries.customer_clusters(spark, str(sample_data / "sf0.1"))
        assert [row[-1] for row in rows(rerun_df)] == labels.tolist()


@pytest.mark.parametrize("kinds", [1, 6, 7])
def test_cluster_count_equals_distinct_feature_vectors_up_to_k(store, kinds):
    values = [10.0] * 40 + [10.0**exponent for exponent in range(1, kinds + 1)]
    store.add(
        "raw_orders",
        *[order(str(n), str(n), totalvalue=value) for n, value in enumerate(values)],
    )
    store.add("raw_profiles", *[profile(n, str(n)) for n in range(len(values))])
    assignments = set(
        rows(store.run(queries.customer_clusters), "net_revenue", "cluster_id")
    )
    assert len(assignments) == kinds and {cluster for _, cluster in assignments} == set(
        range(min(kinds, 6))
    )


def test_empty_clusters_are_reseeded_and_refitted(spark):
    samples = [
        {"features": [10.0 * cluster + offset, 0.0], "weight": 1}
        for cluster in range(4)
        for offset in (-1, 1)
    ]
    points_df = create_literal_df(
        spark, samples, "features array<double>, weight bigint"
    )
    centroids = clusters.refit_empty_clusters(
        points_df, [[15.0, 0.0], [15.0, 0.0], [999.0, 0.0]], clusters=4
    )
    assert sorted(centroids) == [[0, 0], [10, 0], [20, 0], [30, 0]]


def test_propensity_trains_on_earlier_months_when_latest_has_no_coupons(store):
    store.add("raw_profiles", *[profile(number, str(number)) for number in range(1000)])
    store.add(
        "raw_promotions",
        {"name": "Spring sale", "utmicampaign": "spring", "isactive": True},
    )
    uses = [(number, month) for number in range(250) for month in (1, 2, 3, 4, 6)]
    store.add(
        "raw_orders",
        *[
            order(f"{n}/{month}", str(n), f"2026-0{month}-15", coupon="spring")
            for n, month in uses
        ],
    )
    metrics = propensity.evaluate_propensities(store.run(queries.campaign_propensity))
    assert (
        metrics["area_under_roc"] > 0.99
        and 0.5 <= metrics["mean_propensity"] / metrics["used_share"] <= 2
    )


def test_propensity_meets_auc_and_calibration_thresholds_on_holdout_month(
    spark, sample_data
):
    warehouse = Warehouse.scratch(spark, str(sample_data / "sf0.1"))
    scored = propensity.train_propensity(warehouse, DEFAULT_PERIOD).toPandas()
    positives = scored.used.sum()
    ranks = scored.propensity.rank()
    auc = (ranks[scored.used].sum() - positives * (positives + 1) / 2) / (
        positives * (len(scored) - positives)
    )
    assert len(scored) == scored.customer_id.nunique() * scored.promotion_id.nunique()
    assert positives >= 200 and auc >= 0.7 and scored.propensity.between(0, 1).all()
    assert 0.5 <= scored.propensity.mean() / scored.used.mean() <= 2

    reported_metrics = dict(rows(warehouse.read("audit.campaign_propensity_scores")))
    assert reported_metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    top_propensities = dict(
        rows(warehouse.read(propensity.NEXT_CAMPAIGN), "customer_id", "propensity")
    )
    assert top_propensities == scored.groupby("customer_id").propensity.max().to_dict()


def test_propensity_is_robust_to_one_account_with_a_third_of_all_orders(
    store, sample_data
):
    for name in ("web_events", "raw_profiles", "raw_promotions"):
        shutil.copy(
            sample_data / "sf0.1" / f"{name}.parquet", store.data / f"{name}.parquet"
        )
    orders = pq.read_table(sample_data / "sf0.1" / "raw_orders.parquet").to_pylist()
    for row in orders[::3]:
        row["clientid"] = orders[0]["clientid"]
    metrics = propensity.evaluate_propensities(
        store.add("raw_orders", *orders).run(queries.campaign_propensity)
    )
    assert (
        metrics["area_under_roc"] >= 0.7
        and 0.5 <= metrics["mean_propensity"] / metrics["used_share"] <= 2
    )


@pytest.fixture
def past_only(store, sample_data):
    """Return a store of the sample tables, keeping only orders and event files dated before the cutoff."""
    data_dir = sample_data / "sf0.01"
    orders = run_reference_sql(connect(data_dir), "fct_customer_orders")
    pre_cutoff_ids = {
        row["order_id"]
        for row in orders
        if row["order_date"] and row["order_date"] < CUTOFF
    }
    filters = {
        "raw_orders": [("orderid", "in", pre_cutoff_ids)],
        "web_events": [("file_date", "<", CUTOFF)],
    }
    for name in (
        "raw_orders",
        "web_events",
        "raw_products",
        "raw_profiles",
        "raw_promotions",
    ):
        store.add(
            name,
            *pq.read_table(
                data_dir / f"{name}.parquet", filters=filters.get(name)
            ).to_pylist(),
        )
    return store


def test_propensity_scores_single_customer_promotion_pair(store):
    assert rows(populate_valid_store(store).run(queries.campaign_propensity)) == [
        ("ana", "spring", pytest.approx(1 / 3), True)
    ]


def test_tuned_preference_weight_is_positive_on_small_dataset(spark):
    data = [
        (f"crowd {n}", f"hit {i}", 1, "2026-01-01") for n in range(3) for i in range(12)
    ]
    data += [
        ("ana", "flour", 2, "2026-01-01"),
        ("bia", "yeast", 2, "2026-01-01"),
        ("ana", "yeast", 2, "2026-05-20"),
    ]
    columns = ("customer_id", "product_id", "category_id", "first_bought_on")
    schema = (
        "customer_id string, product_id string, category_id int, first_bought_on date"
    )
    purchases_df = create_literal_df(
        spark, [dict(zip(columns, row, strict=True)) for row in data], schema
    )
    assert showcase.tune_preference_weight(purchases_df, CUTOFF) > 0


def test_small_catalogue_returns_fewer_recommendations(store):
    store.add(
        "raw_products",
        product("a", "a", categoryid="1"),
        product("b", "b"),
        product("c", "c"),
    )
    orders = (
        ("ana", "2026-05-01", "ab"),
        ("bia", "2026-05-31", "a"),
        ("bia", "2026-06-01", "c"),
        ("caio", None, "c"),
    )
    store.add(
        "raw_orders",
        *[
            order(str(n), buyer, day, *map(item, skus))
            for n, (buyer, day, skus) in enumerate(orders)
        ],
    )
    assert rows(
        store.run(queries.personalized_showcase),
        "customer_id",
        "position",
        "product_id",
    ) == [("bia", 1, "b")]


def daily_orders(revenues):
    start_date = date(2026, 1, 1)
    return [
        order(str(n), at=str(start_date + timedelta(n)), totalvalue=value)
        for n, value in enumerate(revenues)
    ]


def test_backtest_captures_weekly_seasonality_and_ignores_holdout_and_outlier(store):
    weekly_pattern = [10.0, 20.0, 30.0, 40.0, 50.0, 0.0, 5.0]
    revenues = weekly_pattern * 8 + [999.0] * 28
    revenues[30] = 1e9
    series = store.add("raw_orders", *daily_orders(revenues)).run(
        queries.sales_forecast
    )
    assert [value for _, value in rows(series, "day", "predicted_revenue")][
        56:84
    ] == pytest.approx(weekly_pattern * 4)


def test_forecast_weights_older_weeks_by_half_life(store):
    store.add("raw_orders", *daily_orders([5.0] * 210 + [9.0] * 91))
    orders_df = Models.of(store.warehouse())["fct_customer_orders"]
    for half_life_weeks, expected in ((forecast.HALF_LIFE_WEEKS, 9.0), (1000, 5.0)):
        series = forecast.forecast_sales(orders_df, half_life_weeks)
        assert set(rows(series.where("is_forecast"), "predicted_revenue")) == {
            (expected,)
        }


@pytest.mark.parametrize("days", [1, 83])
def test_forecast_skips_backtest_for_short_history(store, days):
    series = store.add("raw_orders", *daily_orders([7.0] * days)).run(
        queries.sales_forecast
    )
    assert (
        rows(series, "is_forecast", "predicted_revenue")
        == [(False, None)] * days + [(True, 7.0)] * 90
    )
