"""Freshness of each raw source, based on its latest stored record and latest readable page or file."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    isnull,
    lit,
    timestamp_seconds,
    unix_date,
    when,
)

from tillhouse.functions.times import SECONDS_PER_DAY, parse_time, utc_date
from tillhouse.models.lineage import Models
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import create_literal_df
from tillhouse.periods import Period
from tillhouse.sources import api
from tillhouse.sources.events import EventSource
from tillhouse.storage.scratch import materialize

_EVENT_SOURCES = {
    "ga4_site_traffic": "web_events",
    "ga4_customer_behavior": "customer_events",
}


def compute_source_freshness(models: Models) -> DataFrame:
    """Return one row per source with `stored_at`, `arrived_at` and their ages in calendar days at the as-of date.

    Product, category and affiliate records have no timestamp. File dates are treated as midnight UTC, and
    unknown timestamps and their ages are null.
    """
    latest_stored_by_source = {
        api.ORDERS.name: models["raw_orders"].select(F.max(parse_time("creationdate"))),
        api.PROMOTIONS.name: models["raw_promotions"].select(
            F.max(parse_time("lastmodifiedutc"))
        ),
        api.PROFILES.name: models["raw_profiles"].select(F.max("loaded_at")),
        **{
            source: models[table].select(_midnight(F.max("file_date")))
            for source, table in _EVENT_SOURCES.items()
        },
    }
    latest_file_date = _latest_readable_file_date(models.landing.event_arrivals())
    source_rows = [{"source": name} for name in api.STREAMS]
    source_rows += [
        {"source": name, "day": latest_file_date} for name in _EVENT_SOURCES
    ]
    sources_df = create_literal_df(
        models.landing.spark, source_rows, "source string, day date"
    )
    timestamp_dfs = [
        sources_df.select("source", _midnight(col("day")).alias("arrived_at")),
        _latest_readable_page_times(models.landing.pages()).toDF(
            "source", "arrived_at"
        ),
        *(
            df.toDF("stored_at").withColumn("source", lit(source))
            for source, df in latest_stored_by_source.items()
        ),
    ]
    agg_exprs = [
        expr
        for prefix in ("stored", "arrived")
        for expr in (
            F.max(f"{prefix}_at").alias(f"{prefix}_at"),
            date_diff(lit(models.as_of), utc_date(F.max(f"{prefix}_at"))).alias(
                f"{prefix}_age_days"
            ),
        )
    ]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), timestamp_dfs)
        .groupBy("source")
        .agg(*agg_exprs)
    )


def _midnight(date_col: Column) -> Column:
    return timestamp_seconds(unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def _latest_readable_file_date(source: EventSource) -> date | None:
    return next(
        (
            day
            for day in reversed(source.file_dates)
            if not source.read(Period(day, day)).isEmpty()
        ),
        None,
    )


def _latest_readable_page_times(pages: DataFrame) -> DataFrame:
    """Return (stream, fetched_at) for each stream's latest readable page.

    Older pages are parsed only for streams whose latest pages are unreadable.
    """
    record_arrays = (
        when(
            col("stream") == stream.name,
            api.extract_page_elements(stream.envelope, "struct<>"),
        )
        for stream in api.STREAMS.values()
    )
    is_readable = coalesce(*record_arrays).isNotNull()

    def get_latest_readable_times(df: DataFrame) -> DataFrame:
        return df.groupBy("stream").agg(
            F.max(when(is_readable, col("fetched_at"))).alias("fetched_at")
        )

    latest_fetch_df = pages.groupBy("stream").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    first_pass_df = materialize(
        get_latest_readable_times(
            lookup_join(pages, latest_fetch_df, ["stream", "fetched_at"], "semi")
        )
    )
    unresolved_rows = first_pass_df.filter(
        isnull("fetched_at") & col("stream").isin(*api.STREAMS)
    ).collect()
    return first_pass_df.dropna().union(
        get_latest_readable_times(
            pages.filter(col("stream").isin([row.stream for row in unresolved_rows]))
        )
    )
