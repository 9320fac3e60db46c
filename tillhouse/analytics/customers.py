"""Customer RFM scoring and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from tillhouse.functions.json_text import json_elements
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import value_ranks
from tillhouse.storage.scratch import materialize

SCORE_LEVELS = 5

# SQL expression for each score's metric. Recency is negated so that higher is always better.
_RFM_METRICS = {
    "r_score": "double(-recency_days)",
    "f_score": "double(total_orders)",
    "m_score": "net_revenue",
}


def get_buyer_rfm(customers: DataFrame) -> DataFrame:
    """Return recency, frequency and monetary value for customers with at least one dated order."""
    buyers = customers.filter("total_orders > 0 AND recency_days IS NOT NULL")
    return buyers.select("customer_id", "recency_days", "total_orders", "net_revenue")


def rfm_scores(customers: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5 based on the exact fraction of buyers who rank strictly lower.

    Only distinct metric values are ranked. This yields the minimum value for each score level (at most
    fifteen thresholds), so buyers can be scored without a sort or join.
    """
    buyers = materialize(
        get_buyer_rfm(customers).withColumn("net_revenue", F.round("net_revenue", 2))
    )
    metrics = buyers.selectExpr(
        *[f"{metric_expr} AS {score}" for score, metric_expr in _RFM_METRICS.items()]
    )
    thresholds = (
        value_ranks(metrics.unpivot([], None, "score", "merit"), "score", "merit")
        .groupBy(
            "score",
            expr(f"int(1 + {SCORE_LEVELS} * preceding div group_total) AS level"),
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )
    score_columns = dict.fromkeys(_RFM_METRICS, lit(1))
    for score, level, threshold in sorted(thresholds):
        score_columns[score] = when(
            expr(_RFM_METRICS[score]) >= threshold, level
        ).otherwise(score_columns[score])
    return buyers.withColumns(score_columns)


def resolve_identities(raw_profiles: DataFrame) -> DataFrame:
    """Assign one `person_id` to accounts transitively linked by a device, document or email address.

    The `person_id` is the minimum `customer_id` in the connected component. Each account is linked only to
    the minimum ID that shares its identifier, so the edge count grows linearly rather than quadratically.
    """
    profiles = raw_profiles.withColumnRenamed("identity_cdpid", "customer_id").dropna(
        subset="customer_id"
    )
    identifiers = materialize(
        profiles.withColumn(
            "emails", json_elements("identity_emails", "struct<address:string>")
        )
        .selectExpr(
            "customer_id",
            """explode(map(
                'device', array(identity_userpseudoid),
                'document', array(identity_documentid),
                'email', transform(emails, email -> lower(trim(email.address)))
            )) AS (kind, identifiers)""",
        )
        .selectExpr("customer_id", "kind", "explode(identifiers) AS identifier")
        .filter("identifier != ''")
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "identifier")
        .agg(
            F.min("customer_id").alias("smallest"),
            F.max("customer_id").alias("greatest"),
        )
        .filter("smallest != greatest")
    )
    edges = lookup_join(
        identifiers, shared_identifiers, ["kind", "identifier"], "inner"
    ).selectExpr("customer_id AS a", "smallest AS b")
    components = connected_components(edges).toDF("customer_id", "person_id")
    component_sizes = components.groupBy("person_id").agg(
        expr("count(*) + 1 AS accounts")
    )
    resolved_accounts = (
        profiles.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("person_id", coalesce("person_id", "customer_id"))
    )
    return lookup_join(resolved_accounts, component_sizes, "person_id").selectExpr(
        "customer_id", "person_id", "coalesce(accounts, 1) AS accounts"
    )
