"""Iterative graph algorithms for paths of any length. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map the nodes of (a, b) edges to the smallest node in their component, as (node, root) rows.

    Roots have no row of their own. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and the number of
    iterations is logarithmic in path length. Neighbours are aggregated with `min` and never collected.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        materialized, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), moved=count_if("moved")
        )
        edges = materialized.drop("moved")
        if not metrics["moved"]:
            return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, "root").selectExpr(
        "node", "coalesce(smallest, root) AS root", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other lower neighbours to that one."""
    return (
        lookup_join(edges, _min_root_per_node(edges), "node")
        .selectExpr(
            "if(root = smallest, node, root) AS node",
            "smallest AS root",
            "moved OR root != smallest AS moved",
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all distinct (ancestor, descendant) pairs reachable through `edges`, which has the same columns.

    Each iteration doubles the path length covered. Cycles are supported.
    """
    pairs, metrics = materialize_with_metrics(edges.distinct(), pairs=count("*"))
    while True:
        incoming = pairs.withColumnRenamed("descendant", "middle")
        outgoing = pairs.withColumnRenamed("ancestor", "middle")
        extended_pairs = pairs.unionByName(
            incoming.join(outgoing, "middle").drop("middle")
        ).distinct()
        previous_count = metrics["pairs"]
        pairs, metrics = materialize_with_metrics(extended_pairs, pairs=count("*"))
        if metrics["pairs"] == previous_count:
            return pairs
