"""Command-line interface with one subcommand per job, for manual or scheduled runs.

Commands exit with 0 on success, 1 on missing input or failed data quality checks, and 2 on invalid
usage.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboard.filters import ALL, FilterSelection
from tillhouse.dashboard.refresh import refresh_cards, refresh_filtered_cards
from tillhouse.ingest import (
    api_loads,
    customer_scan,
    endpoints,
    event_folder,
    traffic_scan,
)
from tillhouse.learning import clusters, forecast, propensity, showcase
from tillhouse.models.lineage import PUBLISHED_MODELS, Models
from tillhouse.periods import Period, previous_month
from tillhouse.plans import build, catalog, gate, merge, refresh, release, views
from tillhouse.quality import suites
from tillhouse.quality.checks import ChecksFailedError
from tillhouse.queries import QUERIES
from tillhouse.session import build_session
from tillhouse.sources import api
from tillhouse.sources.events import FILE_PATTERN, NoEventFiles
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.table import TableNotFoundError
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import streams

log = logging.getLogger("tillhouse")

Options = argparse.Namespace


def load_api(warehouse: Warehouse, options: Options) -> None:
    """Load the API pages into the raw tables."""
    stream_names = options.stream or api.STREAMS
    _show(
        api_loads.load_streams(
            warehouse, stream_names, options.new_pages_only, options.rewrite
        ),
        options,
    )


def load_endpoint(warehouse: Warehouse, options: Options) -> None:
    """Load the pages of any stream into a table, inferring the schema from its records."""
    endpoint = endpoints.Endpoint(options.name, options.records, options.key)
    _show(endpoints.load_endpoints(warehouse, [endpoint]), options)


def load_event_folder(warehouse: Warehouse, options: Options) -> None:
    """Run both event loads on a folder, and report on every file in it."""
    _show(
        event_folder.load_folder(warehouse, options.folder, options.event_pattern),
        options,
    )


def load_customer_events(warehouse: Warehouse, options: Options) -> None:
    """Scan new event files for known customers and rebuild their behaviour and engagement."""
    source = warehouse.landing.all_events()
    customer_scan.scan_customer_events(
        warehouse, source, options.max_days, options.full_reload
    )


def load_traffic(warehouse: Warehouse, options: Options) -> None:
    """Count the sessions and visitors of new event files."""
    source = warehouse.landing.all_events()
    traffic_scan.load_site_traffic(
        warehouse, source, options.max_days, options.full_reload
    )


def build_models(warehouse: Warehouse, options: Options) -> None:
    """Build staging views and marts."""
    if options.gated:
        report = gate.build_gated(warehouse, options.as_of)
        _show(warehouse.read(gate.BUILD_STATUS_TABLE), options)
        report.raise_for_failures()
    else:
        _show(
            build.build(
                warehouse, options.model or PUBLISHED_MODELS, options.as_of
            ).summary(),
            options,
        )


def check(warehouse: Warehouse, options: Options) -> None:
    """Run a suite of checks and store its report."""
    report = suites.run_suite(warehouse, options.suite)
    _show(warehouse.read(suites.report_table_name(options.suite)), options)
    report.raise_for_failures()


def refresh_all(warehouse: Warehouse, options: Options) -> None:
    """Run all loads, then build and check every model."""
    result = refresh.refresh(warehouse, options.as_of)
    _show(result.tables, options)
    result.checks.raise_for_failures()


def merge_orders(warehouse: Warehouse, options: Options) -> None:
    """Load new order pages and incrementally update the marts for orders and customers affected by any load."""
    merge.merge_orders(warehouse)


def publish(warehouse: Warehouse, options: Options) -> None:
    """Register the released staging models and marts in the catalog."""
    log.info("published %s", ", ".join(catalog.publish(warehouse)))


def reset(warehouse: Warehouse, options: Options) -> None:
    """Drop the API-loaded raw tables and reload them from the API pages."""
    _show(refresh.reset_and_reload(warehouse, confirmed=options.confirm), options)


def dashboard(warehouse: Warehouse, options: Options) -> None:
    """Refresh all dashboard cards for a period."""
    _show(
        refresh_cards(
            warehouse,
            options.period,
            FilterSelection(options.category, options.region, options.channel),
        ),
        options,
    )
    if options.all_settings:
        refresh_filtered_cards(warehouse, options.period)


def train(warehouse: Warehouse, options: Options) -> None:
    """Train a model on the marts and store its output."""
    _show(
        _TRAINERS[options.model](warehouse, Models.of(warehouse), options.period),
        options,
    )


def stream(warehouse: Warehouse, options: Options) -> None:
    """Stream incoming files into a live table."""
    streams.start(warehouse, options.table, options.every).awaitTermination()


def sql(warehouse: Warehouse, options: Options) -> None:
    """Run Spark SQL over the staging views and all stored tables."""
    views.register_views(warehouse, options.as_of)
    _show(warehouse.spark.sql(options.statement), options)


def superseded(warehouse: Warehouse, options: Options) -> None:
    """List the data folders referenced only by old table versions."""
    print(*release.superseded_folders(warehouse), sep="\n")


def query(warehouse: Warehouse, options: Options) -> None:
    """Run a named query on the landing folder without requiring or modifying a warehouse."""
    result = QUERIES[options.name](warehouse.spark, options.landing)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)


_TRAINERS: dict[str, Callable[[Warehouse, Models, Period], DataFrame]] = {
    "clusters": lambda warehouse, models, _: clusters.train_clusters(
        warehouse, models["dim_customers"]
    ),
    "forecast": lambda warehouse, models, _: forecast.train_forecast(
        warehouse, models["fct_customer_orders"]
    ),
    "propensity": lambda warehouse, _, period: propensity.train_propensity(
        warehouse, period
    ),
    "showcase": lambda warehouse, models, period: showcase.train_showcase(
        warehouse, models["fct_order_line"], period.start
    ),
}


def _show(df: DataFrame, options: Options) -> None:
    df.show(options.rows, truncate=40)


def period(text: str) -> Period:
    """Parse a period in `START..END` format."""
    start, end = text.split("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end))


def day_count(text: str) -> int:
    """Parse a positive number of days."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="An online store's data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    today = datetime.now(UTC).date()

    def add_command(
        name: str, job: Callable[[Warehouse, Options], None], with_as_of: bool = False
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, warehouse=None, publish=False)
        subparser.add_argument(
            "--landing", required=True, help="the folder of delivered data"
        )
        if job is not query:
            subparser.add_argument(
                "--warehouse",
                required=True,
                help="the folder of the warehouse's tables",
            )
        subparser.add_argument(
            "--event-pattern",
            default=FILE_PATTERN,
            help="the names of the export files",
        )
        if job in (build_models, refresh_all, merge_orders):
            subparser.add_argument(
                "--publish",
                action="store_true",
                help="register the release in the catalog",
            )
        if with_as_of:
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=today,
                help="the day that ages refer to",
            )
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
        return subparser

    subparser = add_command("load-api", load_api)
    subparser.add_argument("--stream", action="append", choices=api.STREAMS)
    subparser.add_argument(
        "--new-pages-only",
        action="store_true",
        help="skip the pages up to the last one loaded",
    )
    subparser.add_argument(
        "--rewrite", action="store_true", help="fold all upserts into one folder"
    )
    subparser = add_command("load-endpoint", load_endpoint)
    subparser.add_argument("name")
    subparser.add_argument(
        "--records",
        metavar="PATH",
        help="where a body holds its records, unless it is their array",
    )
    subparser.add_argument(
        "--key", metavar="FIELD", help="upsert by this field instead of appending"
    )
    add_command("load-event-folder", load_event_folder).add_argument("folder")
    for name, job in (
        ("load-customer-events", load_customer_events),
        ("load-traffic", load_traffic),
    ):
        subparser = add_command(name, job)
        subparser.add_argument(
            "--max-days", type=day_count, help="leave later file dates to the next run"
        )
        subparser.add_argument(
            "--full-reload", action="store_true", help="start again from the first file"
        )

    build_mode_group = add_command(
        "build", build_models, with_as_of=True
    ).add_mutually_exclusive_group()
    build_mode_group.add_argument(
        "--model", action="append", choices=PUBLISHED_MODELS, metavar="MODEL"
    )
    build_mode_group.add_argument(
        "--gated",
        action="store_true",
        help="skip what is made from a model that fails a check",
    )
    add_command("check", check).add_argument(
        "--suite", choices=suites.SUITES, default="all"
    )
    add_command("refresh", refresh_all, with_as_of=True)
    add_command("merge-orders", merge_orders)
    add_command("publish", publish)
    add_command("reset", reset).add_argument(
        "--confirm", action="store_true", required=True
    )

    period_kwargs = {
        "type": period,
        "default": previous_month(today),
        "metavar": "START..END",
    }
    subparser = add_command("dashboard", dashboard)
    subparser.add_argument("--period", **period_kwargs)
    for name, arg_type in (("category", str), ("region", str), ("channel", int)):
        subparser.add_argument(
            f"--{name}",
            type=arg_type,
            default=ALL,
            help=f"limit the sales cards to one {name}",
        )
    subparser.add_argument(
        "--all-settings",
        action="store_true",
        help="also store five cards under every filter setting",
    )
    subparser = add_command("train", train)
    subparser.add_argument("model", choices=_TRAINERS)
    subparser.add_argument(
        "--period",
        help="the period to predict; only earlier data is learned from",
        **period_kwargs,
    )

    subparser = add_command("stream", stream)
    subparser.add_argument("table", choices=streams.LIVE_TABLES)
    subparser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for files this often",
    )
    add_command("sql", sql, with_as_of=True).add_argument("statement")
    add_command("superseded", superseded)
    subparser = add_command("query", query)
    subparser.add_argument("name", choices=QUERIES, metavar="NAME")
    subparser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session()
    if options.warehouse:
        warehouse = Warehouse(
            LandingZone(spark, options.landing, options.event_pattern),
            options.warehouse,
        )
    else:
        warehouse = Warehouse.scratch(spark, options.landing)
    try:
        options.job(warehouse, options)
    except (
        AnalysisException,
        ChecksFailedError,
        TableNotFoundError,
        NoEventFiles,
    ) as exc:
        log.error("%s", exc)
        return 1
    finally:
        if options.publish:
            publish(warehouse, options)
    return 0
