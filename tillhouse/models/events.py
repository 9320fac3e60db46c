"""Models built from the event export: behavior of known customers and site traffic for all visitors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from tillhouse.functions.nulls import or_zero
from tillhouse.functions.times import format_compact_date, micros_to_truncated_timestamp
from tillhouse.operators.joins import lookup_join
from tillhouse.periods import Period
from tillhouse.sources.events import session_id

# Placeholder traffic source names that identify an acquisition channel rather than a campaign.
PSEUDO_SOURCES = ("(direct)", "(email)", "(organic)", "(referral)", "(none)")

TRAFFIC_GROUP_COLUMNS = ("event_date", "platform", "medium")

_GEO_COLUMNS = ("geo_country", "geo_region", "geo_city")


def get_known_devices(raw_profiles: DataFrame) -> DataFrame:
    """Return every device found in any profile load, with its earliest load time as `first_loaded_at`."""
    return (
        raw_profiles.selectExpr("identity_userpseudoid AS user_pseudo_id", "loaded_at")
        .filter("user_pseudo_id != ''")
        .groupBy("user_pseudo_id")
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )


def filter_to_known_devices(events: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Filter events to known customer devices. The semi join prevents fan-out from duplicate profiles."""
    return lookup_join(
        events, get_known_devices(raw_profiles), "user_pseudo_id", "left_semi"
    )


def customer_events(events: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Flatten known customers' events, defaulting null strings to '' and null timestamps to the Unix epoch."""
    return (
        filter_to_known_devices(events, raw_profiles)
        .withColumn(
            "event_datetime", micros_to_truncated_timestamp(or_zero("event_timestamp"))
        )
        .selectExpr(
            "file_date",
            "user_pseudo_id",
            "coalesce(event_date, '') AS event_date",
            "event_datetime",
            "coalesce(event_name, '') AS event_name",
            "coalesce(geo.country, '') AS geo_country",
            "coalesce(geo.region, '') AS geo_region",
            "coalesce(geo.city, '') AS geo_city",
            "coalesce(device.category, '') AS device_category",
            "coalesce(traffic_source.name, '') AS traffic_source_name",
            "coalesce(items, array()) AS items",
        )
    )


def customer_behavior(customer_events: DataFrame) -> DataFrame:
    """Aggregate activity and the most frequent location, device type, category and brand per customer device."""
    top_location = _most_frequent("location")
    return (
        _count_attribute_values(customer_events)
        .groupBy("user_pseudo_id")
        .agg(
            expr("sum(events) FILTER (WHERE habit = 'day') AS total_events"),
            expr("count_if(habit = 'day') AS distinct_days_active"),
            F.min("first_seen_at").alias("ga4_first_seen_at"),
            F.max("last_seen_at").alias("ga4_last_seen_at"),
            top_location["value"].alias("location_country"),
            top_location["region"].alias("location_region"),
            top_location["city"].alias("location_city"),
            _most_frequent("device")["value"].alias("preferred_device_category"),
            _most_frequent("category")["value"].alias("viewed_top_category"),
            _most_frequent("brand")["value"].alias("viewed_top_brand"),
        )
    )


def device_regions(customer_events: DataFrame) -> DataFrame:
    """Compute only the `location_region` of `customer_behavior`, so most event columns can be pruned."""
    location_counts = (
        customer_events.filter("geo_country != ''")
        .groupBy("user_pseudo_id", *_GEO_COLUMNS)
        .count()
    )
    top_location = F.min(struct(-col("count"), *_GEO_COLUMNS))
    return location_counts.groupBy("user_pseudo_id").agg(
        top_location["geo_region"].alias("location_region")
    )


def _count_attribute_values(customer_events: DataFrame) -> DataFrame:
    """Count events per device, attribute (`habit`) and `value`, so one aggregation can find every attribute's mode.

    Events in a visit share the same day, location and device, so they are pre-aggregated before being unpivoted
    by attribute. Only location rows populate `region` and `city`; their `value` is the country.
    """
    passthrough_cols = ("user_pseudo_id", "events", "first_seen_at", "last_seen_at")
    visit_attributes = (
        customer_events.groupBy(
            "user_pseudo_id", "event_date", *_GEO_COLUMNS, "device_category"
        )
        .agg(
            count("*").alias("events"),
            F.min("event_datetime").alias("first_seen_at"),
            F.max("event_datetime").alias("last_seen_at"),
        )
        .selectExpr(
            *passthrough_cols,
            """stack(3,
                'day', event_date, NULL, NULL,
                'location', geo_country, geo_region, geo_city,
                'device', device_category, NULL, NULL
            ) AS (habit, value, region, city)""",
        )
    )
    item_attributes = (
        customer_events.filter("event_name IN ('view_item', 'select_item')")
        .selectExpr("user_pseudo_id", "inline(items)")
        .selectExpr(
            "user_pseudo_id",
            "1L AS events",
            "stack(2, 'category', item_category, 'brand', item_brand) AS (habit, value)",
        )
    )
    return (
        visit_attributes.unionByName(item_attributes, allowMissingColumns=True)
        .filter("habit = 'day' OR value != ''")
        .groupBy("user_pseudo_id", "habit", "value", "region", "city")
        .agg(
            F.sum("events").alias("events"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )


def _most_frequent(attribute: str) -> Column:
    """Return the attribute's most frequent value by event count, breaking ties by the smallest value."""
    return expr(
        f"min(struct(-events, value, region, city)) FILTER (WHERE habit = '{attribute}')"
    )


def filter_promotion_events(customer_events: DataFrame) -> DataFrame:
    """Filter to promotion view and select events, with the campaign identified by `promotion_slug`."""
    return (
        customer_events.withColumnRenamed("traffic_source_name", "promotion_slug")
        .filter("event_name IN ('view_promotion', 'select_promotion')")
        .filter(~col("promotion_slug").isin("", *PSEUDO_SOURCES))
    )


def promotion_engagement(customer_events: DataFrame) -> DataFrame:
    """Aggregate view and select counts and first and last event times per customer device and campaign."""
    return (
        filter_promotion_events(customer_events)
        .groupBy("user_pseudo_id", "promotion_slug")
        .agg(
            expr("count_if(event_name = 'view_promotion') AS view_count"),
            expr("count_if(event_name = 'select_promotion') AS select_count"),
            F.min("event_datetime").alias("first_seen_at"),
            F.max("event_datetime").alias("last_seen_at"),
        )
    )


def filter_events_by_period(events: DataFrame, period: Period) -> DataFrame:
    """Keep events whose `event_date` may fall in `period`. Comparing strings enables Parquet predicate pushdown."""
    return events.filter(
        col("event_date").between(
            format_compact_date(period.start), format_compact_date(period.end)
        )
    )


def visits(events: DataFrame) -> DataFrame:
    """Select the event columns and funnel flags needed for traffic counts."""
    return events.select(
        "file_date",
        "event_date",
        "platform",
        "traffic_source.medium",
        "user_pseudo_id",
        session_id(),
        expr("event_name <=> 'add_to_cart' AS carted"),
        expr("event_name <=> 'purchase' AS purchased"),
    )


def count_traffic(visits: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact distinct counts of sessions, cart sessions, purchasing sessions and visitors by `group_cols`.

    Four `count_distinct` calls would expand every event into four rows. Grouping sets that deduplicate by session
    and by visitor need only two, and distribute a skewed group across all tasks.
    """
    sessions_and_visitors = visits.groupingSets(
        [[*group_cols, "session_id"], [*group_cols, "user_pseudo_id"]],
        *group_cols,
        "session_id",
        "user_pseudo_id",
    ).agg(F.max("carted").alias("carted"), F.max("purchased").alias("purchased"))
    return sessions_and_visitors.groupBy(*group_cols).agg(
        count("session_id").alias("sessions"),
        expr("count(session_id) FILTER (WHERE carted) AS cart_sessions"),
        expr("count(session_id) FILTER (WHERE purchased) AS purchasing_sessions"),
        count("user_pseudo_id").alias("visitors"),
    )


def site_traffic(events: DataFrame) -> DataFrame:
    """Aggregate traffic for all visitors per source file, so rows for previously loaded files never change."""
    return count_traffic(visits(events), ["file_date", *TRAFFIC_GROUP_COLUMNS])
