"""Product catalogue analytics: co-purchase similarity and revenue rollups over the category hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    element_at,
    explode,
    expr,
    isnotnull,
    size,
    struct,
    transform,
    try_variant_get,
)

from tillhouse.functions.json_text import parse_json, flatten_tree
from tillhouse.functions.nulls import total
from tillhouse.functions.numbers import to_integer
from tillhouse.models.vocabulary import NOT_CANCELLED
from tillhouse.operators.cooccurrence import nearest_neighbours
from tillhouse.operators.graphs import transitive_closure

# Category tree node: the path of IDs from the root to the node, and its unexpanded children as a variant.
_NODE_SCHEMA = "struct<path:array<bigint>,children:variant>"
_CHILDREN_SCHEMA = "array<struct<id:string,children:variant>>"


def similar_products(order_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each product's `top_n` nearest neighbours by cosine similarity of their non-cancelled order sets."""
    sold_lines = order_lines.filter(f"product_id IS NOT NULL AND {NOT_CANCELLED}")
    neighbours = nearest_neighbours(
        sold_lines.selectExpr("order_id AS basket", "product_id AS item"), top_n
    )
    return neighbours.toDF(
        "product_id", "similar_product_id", "position", "shared_orders", "similarity"
    )


def category_paths(raw_categories: DataFrame) -> DataFrame:
    """Return the root-to-node `path` of IDs for every category, at any depth.

    Subcategories without an ID are dropped along with their descendants.
    """
    root = struct(
        array("id").alias("path"), parse_json("children", "variant").alias("children")
    )
    nodes = flatten_tree(
        array(root), _subcategories, expr("coalesce(children, '')"), _NODE_SCHEMA
    )
    return raw_categories.select(explode(nodes["path"]).alias("path"))


def _subcategories(node: Column) -> Column:
    children = transform(
        try_variant_get(node["children"], "$", _CHILDREN_SCHEMA),
        lambda child: struct(
            array_append(node["path"], to_integer(child["id"])).alias("path"),
            child["children"].alias("children"),
        ),
    )
    return F.filter(children, lambda child: isnotnull(element_at(child["path"], -1)))


def category_revenue_rollup(
    raw_categories: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return each category's direct revenue and its rolled-up total, counting each descendant once.

    A category can have multiple parents, so descendants come from the transitive closure rather than from
    nesting alone. Order lines are pre-aggregated by category so that only those sums are joined to the hierarchy.
    """
    paths = category_paths(raw_categories).withColumn(
        "category_id", element_at("path", -1)
    )
    depths = paths.groupBy("category_id").agg(F.min(size("path")).alias("depth"))
    closure = transitive_closure(
        paths.selectExpr("explode(path) AS ancestor", "category_id AS descendant")
    )
    revenue = order_lines.groupBy(expr("bigint(category_id) AS descendant")).agg(
        F.sum("line_amount").alias("revenue")
    )
    totals = (
        closure.join(revenue, "descendant", "left")
        .groupBy(col("ancestor").alias("category_id"))
        .agg(
            expr("count_if(descendant != ancestor) AS descendants"),
            total(expr("if(descendant = ancestor, revenue, NULL)")).alias(
                "direct_revenue"
            ),
            total("revenue").alias("total_revenue"),
        )
    )
    return depths.join(totals, "category_id")
