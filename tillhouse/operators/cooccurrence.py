"""Exact item-to-item nearest neighbours by basket co-occurrence, for baskets of any size.

Enumerating pairs is quadratic in basket size, so it is only done up to `max_small_basket_size` items.
Larger baskets are fully counted without enumerating their pairs, because most cannot reach the top N:

* Among partners with the same co-occurrence count, the least frequent are the most similar. A large basket
  therefore contributes only its few least frequent items as candidate partners for all of its items.
* Items that appear in exactly the same large baskets form an equivalence class, called a family. Overlaps
  are counted between families, and each family likewise contributes only its least frequent items.
* Two families that share several baskets share one that is not the largest of either. Each family's largest
  basket is therefore excluded from the overlap count and looked up afterwards.

The remaining cost scales with the number of distinct overlap patterns among large baskets, not their sizes.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    nth_value,
    row_number,
    sort_array,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import repeat_rows
from tillhouse.storage.scratch import materialize, materialize_with_metrics

MAX_SMALL_BASKET_SIZE = 1024
_FAMILIES_PER_TILE = 128
# Round similarities to this many decimals for ranking, so floating-point error does not affect the order.
RANK_DECIMALS = 9


def nearest_neighbours(
    basket_items: DataFrame,
    top: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return each item's `top` partners by cosine similarity of their basket sets.

    Takes (basket, item) rows and returns (item, partner, position, shared, similarity). Ties are broken by
    shared basket count descending, then by partner ascending.
    """
    deduplicated = materialize(basket_items.select("basket", "item").distinct())
    frequencies = deduplicated.groupBy("item").agg(count("*").alias("frequency"))
    large_baskets, metrics = materialize_with_metrics(
        deduplicated.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > max_small_basket_size),
        baskets=count("*"),
    )
    pairs = _count_small_basket_pairs(
        lookup_join(deduplicated, large_baskets, "basket", "left_anti")
    )
    if metrics["baskets"]:
        large_basket_items = lookup_join(
            lookup_join(deduplicated, large_baskets, "basket", "inner"),
            frequencies,
            "item",
        )
        max_frequency = frequencies.select(F.max("frequency")).first()[0]
        pairs = _add_large_basket_pairs(
            pairs, _assign_families(large_basket_items), top, max_frequency
        )

    partner_frequencies = frequencies.toDF("partner", "partner_frequency")
    # Spark also applies the rank limit before the shuffle, so a hot item shuffles at most `top` rows per task.
    rank_window = Window.partitionBy("item").orderBy(
        F.round("similarity", RANK_DECIMALS).desc(), desc("shared"), "partner"
    )
    return (
        lookup_join(
            lookup_join(pairs, frequencies, "item"), partner_frequencies, "partner"
        )
        .withColumn(
            "similarity", expr("shared / sqrt(double(frequency) * partner_frequency)")
        )
        .select(
            "item",
            "partner",
            row_number().over(rank_window).alias("position"),
            "shared",
            "similarity",
        )
        .filter(col("position") <= top)
    )


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count co-occurrences as (item, partner, shared) in both directions, shuffling only one direction."""
    return (
        basket_items.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (place, item)")
        .selectExpr("item", "explode(slice(items, 1, place)) AS partner")
        .groupBy("item", "partner")
        .agg(count("*").alias("shared"))
        .selectExpr(
            "stack(2, item, partner, partner, item) AS (item, partner)", "shared"
        )
    )


def _assign_families(basket_items: DataFrame) -> DataFrame:
    """Add each item's `family` (a 128-bit hash of its large baskets) and `biggest` (the largest of them)."""
    families = basket_items.groupBy("item").agg(
        expr(
            "concat(bit_xor(xxhash64(1, basket)), '/', bit_xor(xxhash64(2, basket))) AS family"
        ),
        expr("max(struct(size, basket)) AS biggest"),
    )
    return materialize(lookup_join(basket_items, families, "item"))


def _top_candidates_per_group(
    items: DataFrame, group_column: str, top: int, max_frequency: int
) -> DataFrame:
    """Return (group, partner) rows for items that could reach the top N through that group alone.

    Keeps the group's `top` least frequent items, one extra because an item cannot be its own partner, and
    any whose frequency is close enough to tie once the similarity is rounded.
    """
    same_frequency_window = Window.partitionBy(group_column, "frequency").orderBy(
        "item"
    )
    frequency_rank_window = Window.partitionBy(group_column).orderBy(
        "frequency", "item"
    )
    tolerance = 2 * 10**-RANK_DECIMALS * sqrt(max_frequency)
    return (
        items.withColumn("place", row_number().over(same_frequency_window))
        .filter(col("place") <= top + 1)
        .withColumn(
            "last_needed", nth_value("frequency", top + 1).over(frequency_rank_window)
        )
        .filter(
            f"last_needed IS NULL OR 1 / sqrt(last_needed) - 1 / sqrt(frequency) <= {tolerance:e}"
        )
        .select(group_column, col("item").alias("partner"))
    )


def _count_family_overlaps(family_baskets: DataFrame) -> DataFrame:
    """Count shared baskets as (family, other, overlap), excluding either family's largest basket.

    Each basket's families are hashed into tiles to spread the self-join across tasks. A family is joined
    only to its own tile and lower-numbered ones, and the counts are mirrored afterwards.
    """
    non_largest_baskets = family_baskets.filter("basket != biggest.basket").select(
        "basket", "family"
    )
    tile_counts = non_largest_baskets.groupBy("basket").agg(
        expr(f"count(*) div {_FAMILIES_PER_TILE} + 1 AS tiles")
    )
    tiled = lookup_join(non_largest_baskets, tile_counts, "basket").selectExpr(
        "basket", "family", "pmod(xxhash64(family), tiles) AS tile"
    )
    replicated = repeat_rows(
        tiled.toDF("basket", "other", "home"), col("home") + 1, "tile"
    )
    return (
        tiled.join(replicated.hint("merge"), ["basket", "tile"])
        .filter("tile < home OR family <= other")
        .groupBy(
            least("family", "other").alias("low"),
            greatest("family", "other").alias("high"),
        )
        .agg(count("*").alias("overlap"))
        .selectExpr(
            "explode(array_distinct(array(low, high))) AS family",
            "low",
            "high",
            "overlap",
        )
        .selectExpr("family", "if(family = low, high, low) AS other", "overlap")
    )


def _add_large_basket_pairs(
    pairs: DataFrame, basket_items: DataFrame, top: int, max_frequency: int
) -> DataFrame:
    """Add candidate pairs from large baskets to `pairs`, and count all shared baskets for each pair."""
    items = basket_items.filter("basket = biggest.basket").select(
        "item", "frequency", "family", "biggest"
    )
    family_baskets = basket_items.select("family", "basket", "biggest").distinct()
    overlaps = materialize(_count_family_overlaps(family_baskets))

    family_candidates = _top_candidates_per_group(
        items, "family", top, max_frequency
    ).withColumnRenamed("family", "other")
    pairs_by_family = lookup_join(
        items,
        lookup_join(overlaps, family_candidates, "other", "inner"),
        "family",
        "inner",
    )
    pairs_by_basket = lookup_join(
        basket_items,
        _top_candidates_per_group(basket_items, "basket", top, max_frequency),
        "basket",
        "inner",
    )
    large_basket_pairs = pairs_by_family.select("item", "partner").union(
        pairs_by_basket.select("item", "partner")
    )
    candidates = (
        pairs.unionByName(
            large_basket_pairs.filter("item != partner").withColumn("shared", lit(0))
        )
        .groupBy("item", "partner")
        .agg(F.sum("shared").alias("shared"))
    )

    item_families = items.drop("frequency")
    pairs_with_families = lookup_join(
        lookup_join(candidates, item_families, "item"),
        item_families.toDF("partner", "other", "other_biggest"),
        "partner",
    )
    # The only shared basket an overlap count can miss is the smaller of the two families' largest baskets.
    partial_counts = lookup_join(
        pairs_with_families, overlaps, ["family", "other"]
    ).selectExpr(
        "item",
        "partner",
        "shared + coalesce(overlap, 0) AS shared",
        "if(biggest < other_biggest, biggest, other_biggest).basket AS basket",
        "if(biggest < other_biggest, other, family) AS family",
    )
    counts_with_membership = lookup_join(
        partial_counts,
        family_baskets.selectExpr("family", "basket", "1 AS held"),
        ["family", "basket"],
    )
    return counts_with_membership.selectExpr(
        "item", "partner", "shared + coalesce(held, 0) AS shared"
    )
