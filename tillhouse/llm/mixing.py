"""Mix data sources to target weights under a token budget.

The budget is allocated top-down through a hierarchy, such as domain, language, source. A node's capacity is its
token count times the maximum number of epochs. Excess budget is redistributed to its siblings, and to its parent's
siblings only when all of its own are at capacity. Each leaf then reads its documents in a seeded random order until
its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.llm.columns import WORD_PATTERN, null_to_empty, unique_column_name
from tillhouse.operators.joins import lookup_join, size_aware_lookup_join
from tillhouse.operators.ordering import running_totals
from tillhouse.operators.rows import repeat_rows
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column identifying a document's branch, and the relative weights of siblings.

    Branches missing from `weights`, including null, use the default weight `others`.
    """

    branch: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    others: float = 1.0

    def __post_init__(self) -> None:
        if min([self.others, *self.weights.values()]) < 0:
            raise ValueError("weights cannot be negative")

    def weight_of(self, branch_name: Column) -> Column:
        names = lit(list(self.weights)).cast("array<string>")
        weight_map = map_from_arrays(names, lit([*map(float, self.weights.values())]))
        return coalesce(
            try_element_at(weight_map, branch_name), lit(float(self.others))
        )


def allocate_leaf_budgets(
    leaf_totals: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None,
    max_epochs: float,
) -> DataFrame:
    """Add a token `budget` to (leaf, supply) rows, where `leaf` is the path of branches from the root.

    The total budget defaults to the sum of `supply`, and is met up to the capacity of the leaves with positive weight.
    """
    weights = [
        level.weight_of(get("node", depth)) for depth, level in enumerate(levels)
    ]
    capacity = when(
        least(lit(1.0), *weights) > 0, col("supply") * float(max_epochs)
    ).otherwise(0.0)
    leaves = leaf_totals.withColumn("node", col("leaf")).withColumn(
        "capacity", capacity
    )
    total_budget = (
        leaf_totals.select(F.sum("supply")).scalar()
        if total_tokens is None
        else lit(total_tokens)
    )
    budgets = None
    for depth, weight in enumerate(weights):
        nodes = (
            leaves.filter("capacity > 0")
            .groupBy(F.slice("node", 1, depth + 1).alias("node"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumns({"weight": weight, "parent": F.slice("node", 1, depth)})
        )
        if budgets is None:
            budgets = _allocate_sibling_budgets(
                nodes.withColumn("budget", total_budget)
            )
        else:
            budgets = _allocate_sibling_budgets(
                lookup_join(
                    nodes, budgets.withColumnRenamed("node", "parent"), "parent"
                )
            )
    return leaves.join(budgets, "node", "left").selectExpr(
        "leaf", "supply", "bigint(round(nvl(budget, 0))) AS budget"
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split the parent's `budget` among siblings in proportion to `weight`, capped at `capacity` (water-filling).

    Siblings saturate in order of capacity / weight. Each gives a candidate rate in tokens per unit weight, assuming
    all preceding siblings are saturated. No candidate exceeds the true rate and one equals it, so the maximum is used.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), "node")
    preceding_capacity = F.sum("capacity").over(ordered_window) - col("capacity")
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(ordered_window)
        + col("weight")
    )
    node_rates = nodes.withColumn(
        "rate",
        (col("budget") - preceding_capacity) / greatest(remaining_weight, "weight"),
    )
    return node_rates.select(
        "node",
        least("capacity", col("weight") * F.max("rate").over(sibling_window)).alias(
            "budget"
        ),
    )


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: float = 4,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample rows of `docs`, emitting each once per zero-based `epoch` in which it is selected.

    `tokens` is a row's token count and defaults to its word count. A leaf's last epoch is the shortest prefix that
    meets its budget, ordered by a hash of `seed`, the epoch and `doc_id`. Sampling is therefore independent of
    partitioning, and only ids and counts are shuffled. Rows in a leaf with the same id, including null, are selected
    together. Null and empty texts use no budget and are included when they fall in the selected range; a leaf with
    no tokens is skipped. An existing `epoch` column is replaced.
    """
    leaf = array(*(coalesce(level.branch).cast("string") for level in levels))
    token_count = (
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        if tokens is None
        else greatest(tokens, lit(0))
    )
    doc_tokens = materialize(
        docs.select(
            leaf.alias("leaf"), "doc_id", token_count.cast("bigint").alias("tokens")
        )
    )
    leaf_totals = materialize(
        doc_tokens.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
    )
    epoch_plans = materialize(
        allocate_leaf_budgets(leaf_totals, levels, total_tokens, max_epochs)
        .filter("budget > 0")
        .selectExpr(
            "leaf", "budget DIV supply AS whole_epochs", "budget % supply AS rest"
        )
    )

    def sort_key(epoch: Column) -> Column:
        return xxhash64(lit(seed), epoch, "doc_id")

    last_epoch = (
        size_aware_lookup_join(
            doc_tokens, epoch_plans.filter("rest > 0"), "leaf", "inner"
        )
        .groupBy("leaf", "rest", sort_key(col("whole_epochs")).alias("place"))
        .agg(F.sum("tokens").alias("tokens"))
    )
    prefixes = running_totals(last_epoch, "leaf", ["place"], col("tokens")).filter(
        "preceding < rest"
    )
    cutoffs = epoch_plans.join(
        prefixes.groupBy("leaf").agg(F.max("place").alias("last_place")), "leaf", "left"
    )

    join_key = unique_column_name(docs, "leaf")
    plan_col = unique_column_name(docs, "plan")
    plan_lookup = cutoffs.select(
        col("leaf").alias(join_key),
        struct("whole_epochs", "last_place").alias(plan_col),
    )
    whole_epochs = col(plan_col)["whole_epochs"]
    n_repeats = whole_epochs + when(
        sort_key(whole_epochs) <= col(plan_col)["last_place"], 1
    ).otherwise(0)
    return repeat_rows(
        size_aware_lookup_join(
            docs.withColumn(join_key, leaf), plan_lookup, join_key, "inner"
        ),
        n_repeats,
        "epoch",
    ).drop(join_key, plan_col)
