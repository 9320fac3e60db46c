"""End-to-end tests for the daily CLI workflow and its exit codes."""

import pytest

from tests.comparing import rows
from tests.store import item, order, page, populate_valid_store
from tillhouse.cli import main


@pytest.fixture
def run(store):
    def run_command(command, *args):
        path_args = ["--landing", str(store.data)] + (
            ["--warehouse", store.warehouse().root] if command != "query" else []
        )
        return main([command, *path_args, *args], store.spark)

    return run_command


def test_pipeline_runs_from_api_pages_to_dashboard_cards(store, run, capsys):
    populate_valid_store(store)
    assert run("refresh", "--as-of", "2026-06-20") == 0
    record = {
        "orderId": "second",
        "authorizedDate": "2026-05-02",
        "items": [item("sku", 3, brand="Acme")],
    }
    store.add("api_pages", page(1, "orders", {"orders": [record]}))
    assert run("merge-orders", "--publish") == 0
    assert store.spark.newSession().table("marts.fct_customer_orders").count() == 2
    assert run("dashboard", "--period", "2026-05-01..2026-06-30") == 0
    assert run("train", "clusters") == 0
    assert run("stream", "live.sessions") == 0

    capsys.readouterr()
    recency_sql = "SELECT max(recency_days) FROM dim_customers"
    assert (
        run(
            "sql",
            f"SELECT concat_ws('/', brand, revenue, ({recency_sql})) FROM cards_top_brands",
        )
        == 0
    )
    assert "Acme/40.0/10" in capsys.readouterr().out


def test_failed_checks_exit_with_1_and_write_report(store, run):
    populate_valid_store(store).add("raw_orders", order("stray", "nobody"))
    assert run("check", "--suite", "staging") == 1
    report = store.warehouse().read("audit.checks_staging")
    assert report.count() == 26
    assert rows(report.filter("NOT passed")) == [
        ("stg_customer_orders", "customer_id", "relationships", 1, False)
    ]


def test_missing_input_exits_with_1(run):
    assert (
        run("load-traffic")
        == run("load-customer-events", "--max-days", "2")
        == run("dashboard")
        == 1
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ("reset",),
        ("load-traffic", "--max-days", "0"),
        ("dashboard", "--period", "2026-02-01..2026-01-01"),
    ],
)
def test_invalid_arguments_exit_with_2(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)


def test_query_writes_result_to_parquet(store, run, tmp_path):
    populate_valid_store(store)
    assert run("query", "top_brands", "--output", f"{tmp_path}/result") == 0
    assert rows(store.spark.read.parquet(f"{tmp_path}/result")) == [(1, "Acme", 10.0)]
