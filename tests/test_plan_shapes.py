"""Tests for the physical plan properties that determine whether a query scales to large data."""

import re
import shutil
from collections import Counter

import pytest

from tests.comparing import simulate_large_data, settings
from tillhouse.quality import suites
from tillhouse.queries import QUERIES


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(name):
        with simulate_large_data(spark), settings(
            spark, {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            result_df = QUERIES[name](spark, str(sample_data / "sf0.001"))
            capsys.readouterr()
            result_df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["stg_customer_order_items", "order_total_reconciliation", "rejected_event_lines"],
)
def test_row_wise_queries_parse_once_and_never_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "sales_scorecard",
        "sales_funnel",
        "opt_in_shares",
        "repurchase_rate",
        "customer_favorites",
        "top_brands",
    ],
)
def test_multi_metric_cards_use_single_scan_without_joins(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "cohort_retention",
        "revenue_trend_window",
        "last_touch_attribution",
        "kpi_cube",
        "orphan_references",
    ],
)
def test_plans_have_no_cartesian_products_broadcasts_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|Broadcast|Python", plan_of(name))


def test_event_scan_pushes_down_date_filter_and_prunes_nested_columns(plan_of):
    scan = plan_of("sales_funnel").split("FileScan")[1]
    assert "GreaterThanOrEqual(event_date,20260601)" in scan
    assert not re.search("string_value|geo|items", scan.split("ReadSchema")[1])


def test_orders_are_filtered_by_period_before_items_are_parsed(plan_of):
    upstream_plan = plan_of("top_brands").split("Generate explode")[-1]
    assert re.search(r"Filter .*2026-06-01", upstream_plan)


def test_order_cards_prune_items_column(plan_of):
    assert "items" not in plan_of("orders_by_status")


def test_latest_profile_selection_prunes_unused_columns(plan_of):
    assert "identity_documentid" not in plan_of("opt_in_shares")


def test_fact_checks_scan_events_once_and_orders_once_per_fact_table(
    spark, sample_data, monkeypatch
):
    scan_counts = Counter()

    def track_scans(func):
        def wrapper(df):
            scan_counts.update(
                re.findall(
                    r"/(\w+)\.parquet\]",
                    df._jdf.queryExecution().sparkPlan().toString(),
                )
            )
            return func(df)

        return wrapper

    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(dataframe_cls, "collect", track_scans(dataframe_cls.collect))
    monkeypatch.setattr(suites, "materialize", track_scans(suites.materialize))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        QUERIES["check_facts"](spark, str(sample_data / "sf0.001"))
    assert (scan_counts["web_events"], scan_counts["raw_orders"]) == (1, 2)


def test_orphan_references_does_not_require_event_tables(spark, sample_data, tmp_path):
    for table_path in (sample_data / "sf0.001").glob("raw_*.parquet"):
        shutil.copy(table_path, tmp_path)
    assert QUERIES["orphan_references"](spark, str(tmp_path)).count() > 0


def test_partial_top_k_limit_is_applied_before_shuffle(plan_of):
    plan = plan_of("product_similarity")
    assert re.search(
        r"Exchange hashpartitioning\(item#\d+, 8\).*\n.*WindowGroupLimit .* 10, Partial",
        plan,
    )
