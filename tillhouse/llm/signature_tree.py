"""Similarity self-join of shingle sets by dual-tree traversal of a signature tree.

Each node stores the OR of its sets' token bitmaps and the ranges of their sizes and families. The tree is
self-joined top down, and a node pair is pruned as soon as the upper bound on its sets' overlap is too small.
Levels from the root to blocks of sets are DataFrames; levels within blocks are arrays local to a task.

Each input set is a row of (node, component, copies, size, family, shared). `shared` lists, rarest first, those of its
`size` shingles that also occur in another component. Only sets in the same family can be similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitmap_construct_agg,
    bitmap_or_agg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nullif,
    pmod,
    struct,
    transform,
)

from tillhouse.llm.batches import (
    mix64,
    lengths_to_offsets,
    release_memory,
    ensure_package_on_workers,
)
from tillhouse.operators.joins import size_aware_lookup_join
from tillhouse.operators.ordering import running_totals
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Fixed weight added to each set's shingle count, which caps the number of sets in a block of short texts.
_SET_WEIGHT = 128
_BLOCK_FAN_OUT = 64
_BLOCK_BITS = 32768
_FAN_OUT = 4
_MAX_BITS = 8192
_PAIRS_PER_STEP = 512


def assign_blocks(
    sets: DataFrame, families: DataFrame, block_shingles: int
) -> DataFrame:
    """Add each set's `family` (defaulting to its node ID) and a `block` ID that splits sets into evenly weighted ranges.

    The sort order keeps connected and similar sets adjacent, and is computed without shuffling their shingles.
    """
    sort_keys = (
        sets.selectExpr(
            "node",
            "component",
            "array_min(shared) AS min_hash",
            "size(shared) AS weight",
            "0 AS tree",
        )
        .join(families, "node", "left")
        .withColumn("family", coalesce("family", "node"))
    )
    order_by = ["family", nullif("component", "node"), "min_hash", "node"]
    cumulative_weights = running_totals(
        sort_keys, "tree", order_by, col("weight") + _SET_WEIGHT
    )
    assignments = cumulative_weights.selectExpr(
        "node", "family", f"preceding DIV {block_shingles} AS block"
    )
    return materialize(size_aware_lookup_join(sets, assignments, "node"))


def find_candidate_block_pairs(
    blocks: DataFrame, threshold: Fraction, adjacent_only: bool
) -> DataFrame:
    """Traverse the upper levels to find block pairs (a, b) that may contain similar sets in families `low` to `high`."""
    bit_positions = array_distinct(
        transform("shared", lambda shingle: pmod(shingle, lit(_BLOCK_BITS)))
    )
    sets = blocks.withColumn("bits", bit_positions).withColumn(
        "slack", F.size("shared") - F.size("bits")
    )
    exploded_sets = sets.selectExpr(
        "block AS id",
        *(
            f"{name} AS {bound}_{name}"
            for name in ("family", "component", "size")
            for bound in ("min", "max")
        ),
        "size(shared) AS max_shared",
        "slack AS max_slack",
        "bits",
    ).withColumn("bits", explode("bits"))
    range_aggs = [
        expr(f"{name[:3]}({name}) AS {name}")
        for name in exploded_sets.columns
        if name.startswith(("min", "max"))
    ]
    leaves, metrics = materialize_with_metrics(
        exploded_sets.groupBy("id").agg(
            *range_aggs, bitmap_construct_agg("bits").alias("bits")
        ),
        last=F.max("id"),
    )
    levels = [leaves]
    parent_id = expr(f"id DIV {_BLOCK_FAN_OUT}")
    while _BLOCK_FAN_OUT ** len(levels) <= (metrics["last"] or 0):
        levels.append(
            levels[-1]
            .groupBy(parent_id.alias("id"))
            .agg(*range_aggs, bitmap_or_agg("bits").alias("bits"))
        )

    p, q = threshold.numerator, threshold.denominator
    pairs = blocks.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    for nodes in reversed(levels):
        pairs = (
            pairs.join(nodes.select(parent_id.alias("a"), struct("*").alias("x")), "a")
            .join(nodes.select(parent_id.alias("b"), struct("*").alias("y")), "b")
            .filter("y.id - x.id IN (0, 1)" if adjacent_only else "x.id <= y.id")
            .filter("x.max_family >= y.min_family")
            .filter(
                "least(x.min_component, y.min_component) < greatest(x.max_component, y.max_component)"
            )
            .filter(
                f"{q} * least(x.max_size, y.max_size) >= {p} * greatest(x.min_size, y.min_size)"
            )
            .selectExpr(
                "x.id AS a",
                "y.id AS b",
                "y.min_family AS low",
                "x.max_family AS high",
                "x.min_size + y.min_size AS sizes",
                "least(x.max_shared, y.max_shared) AS shared",
                "least(x.max_slack, y.max_slack) AS slack",
                "explode(array(x.bits, y.bits)) AS bits",
            )
            .groupBy("a", "b", "low", "high", "sizes", "shared", "slack")
            .agg(expr("bitmap_count(bitmap_and_agg(bits)) AS common"))
            .filter(f"{p + q} * least(common + slack, shared) >= {p} * sizes")
            .select("a", "b", "low", "high")
        )
    return pairs


def link_blocks(
    blocks: DataFrame, pairs: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Link similar sets within each block pair, returning (node, component, root, links) for each linked set.

    Components connected within a block pair share a `root`, so similar pairs are never materialized. `links` sums the
    copies of a set's matches, and is complete only with `count_links`; otherwise already connected sets are skipped.
    """

    def link_block_pair(sets: pa.Table) -> pa.Table:
        linked_sets = _link_sets(sets, threshold, count_links)
        release_memory()
        return linked_sets

    pair_blocks = pairs.withColumn("block", explode(array_distinct(array("a", "b"))))
    candidates = (
        ensure_package_on_workers(blocks)
        .join(pair_blocks, "block")
        .filter("family BETWEEN low AND high")
        .drop("low", "high")
    )
    return candidates.groupBy("a", "b").applyInArrow(
        link_block_pair, "node bigint, component bigint, root bigint, links bigint"
    )


class _TreeLevel(NamedTuple):
    """One level of the tree. `max_slack` is the maximum number of shingles any set lost to bit collisions."""

    bits: np.ndarray
    min_family: np.ndarray
    max_family: np.ndarray
    min_side: np.ndarray
    max_side: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    max_shared: np.ndarray
    max_slack: np.ndarray

    def parents(self) -> _TreeLevel:
        child_offsets = np.arange(0, len(self.bits), _FAN_OUT)
        reducers = {"bit": np.bitwise_or, "min": np.minimum, "max": np.maximum}
        return _TreeLevel(
            *(
                reducers[name[:3]].reduceat(values, child_offsets)
                for name, values in self._asdict().items()
            )
        )

    def prune(
        self, a: np.ndarray, b: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter node pairs, given with `a <= b`, to those that may contain similar sets from different sides."""
        p, q = threshold.numerator, threshold.denominator
        range_mask = (
            (self.max_family[a] >= self.min_family[b])
            & (
                np.minimum(self.min_side[a], self.min_side[b])
                < np.maximum(self.max_side[a], self.max_side[b])
            )
            & (
                q * np.minimum(self.max_size[a], self.max_size[b])
                >= p * np.maximum(self.min_size[a], self.min_size[b])
            )
        )
        a, b = a[range_mask], b[range_mask]
        common_bits = np.bitwise_count(self.bits[a] & self.bits[b]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            *(
                np.minimum(common_bits + self.max_slack[nodes], self.max_shared[nodes])
                for nodes in (a, b)
            )
        )
        overlap_mask = (p + q) * max_overlap >= p * (
            self.min_size[a] + self.min_size[b]
        )
        return a[overlap_mask], b[overlap_mask]


def _build_bitmaps(
    family: np.ndarray, set_index: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each set's bitmap of locally shared shingles, their count, and whether the bitmap is collision-free.

    A family's shingles get consecutive bits in descending frequency order, wrapping only if they exceed the bitmap width.
    """
    family = np.unique(family, return_inverse=True)[1]
    encoded = pa.array(
        shingles.view(np.uint64) + mix64(family.astype(np.uint64))[set_index]
    ).dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    doc_freq = np.bincount(token_ids)
    token_family = np.zeros(len(encoded.dictionary), np.int64)
    token_family[token_ids] = family[set_index]
    rank = np.lexsort((-doc_freq, token_family)).argsort()
    vocab_sizes = np.bincount(token_family[doc_freq > 1], minlength=len(family))
    width = min(_MAX_BITS, vocab_sizes.max() // 64 * 64 + 64)
    set_index = set_index[doc_freq[token_ids] > 1]
    bit = (rank % width)[token_ids[doc_freq[token_ids] > 1]].astype(np.uint64)
    bitmaps = np.zeros((len(family), width // 64), np.uint64)
    np.bitwise_or.at(
        bitmaps.reshape(-1),
        set_index * (width // 64) + (bit >> 6).astype(np.int64),
        1 << (bit & 63),
    )
    return (
        bitmaps,
        np.bincount(set_index, minlength=len(family)),
        vocab_sizes[family] <= width,
    )


def _iter_leaf_pairs(
    levels: list[_TreeLevel], a: np.ndarray, b: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield candidate leaf pairs in bounded batches, descending depth first from node pairs in the last level."""
    if len(levels) == 1:
        yield np.stack([a, b])[:, a < b]
        return
    a, b = levels[-1].prune(a, b, threshold)
    left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    for start in range(0, len(a), _PAIRS_PER_STEP):
        batch = slice(start, start + _PAIRS_PER_STEP)
        x = (a[batch, None] * _FAN_OUT + left_offsets).ravel()
        y = (b[batch, None] * _FAN_OUT + right_offsets).ravel()
        is_valid = (x <= y) & (y < len(levels[-2].bits))
        yield from _iter_leaf_pairs(levels[:-1], x[is_valid], y[is_valid], threshold)


def _link_sets(sets: pa.Table, threshold: Fraction, count_links: bool) -> pa.Table:
    shingle_lists = sets["shared"].combine_chunks()
    min_hash = np.minimum.reduceat(
        shingle_lists.flatten().to_numpy(),
        lengths_to_offsets(shingle_lists.value_lengths().to_numpy())[:-1],
    )
    sets = sets.take(
        np.lexsort(
            (sets["node"], sets["size"], min_hash, sets["block"], sets["family"])
        )
    )
    node, component, copies, size, family, block = (
        sets[name].to_numpy()
        for name in ("node", "component", "copies", "size", "family", "block")
    )
    shingles = pc.list_flatten(sets["shared"]).to_numpy()
    set_index = pc.list_parent_indices(sets["shared"]).to_numpy()
    shingles_by_set = np.split(shingles, np.flatnonzero(np.diff(set_index)) + 1)
    bitmaps, n_shared, is_exact = _build_bitmaps(family, set_index, shingles)
    side = component if block.min() == block.max() else block
    slack = n_shared - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    levels = [
        _TreeLevel(bitmaps, family, family, side, side, size, size, n_shared, slack)
    ]
    while len(levels[-1].bits) > 1:
        levels.append(levels[-1].parents())

    def is_similar(x: int, y: int) -> bool:
        overlap = len(
            np.intersect1d(shingles_by_set[x], shingles_by_set[y], assume_unique=True)
        )
        return threshold.denominator * overlap >= threshold.numerator * (
            size[x] + size[y] - overlap
        )

    root = component.copy()
    links = np.zeros(len(node), np.int64)
    tree_root = np.zeros(1, np.int64)
    for pairs in _iter_leaf_pairs(levels, tree_root, tree_root, threshold):
        candidates = (
            pairs if count_links else pairs[:, root[pairs[0]] != root[pairs[1]]]
        )
        for x, y in np.stack(levels[0].prune(*candidates, threshold), axis=1).tolist():
            roots_differ = root[x] != root[y]
            if (roots_differ or count_links) and (is_exact[x] or is_similar(x, y)):
                links[x] += copies[y]
                links[y] += copies[x]
                if roots_differ:
                    root[root == max(root[x], root[y])] = min(root[x], root[y])
    return pa.table(
        {"node": node, "component": component, "root": root, "links": links}
    ).filter(links > 0)
