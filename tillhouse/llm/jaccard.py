"""Exact self-join of documents on the Jaccard similarity of their word shingles.

All similar pairs are found by traversing a signature tree. Bitmaps of unrelated texts saturate within a few levels
and stop pruning, so the tree is kept sparse by three exact steps that each take one pass:

1. Filter out documents that differ from all others in too many hash ranges to have a match.
2. Deduplicate identical shingle sets into a single leaf.
3. Drop shingles unique to one leaf, and group leaves into families by their rarest shingles (prefix filtering).

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    posexplode,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    to_list_array,
    map_text_batches,
    mix64,
    lengths_to_offsets,
    split_words,
)
from tillhouse.llm.columns import unique_column_name
from tillhouse.llm.signature_tree import (
    find_candidate_block_pairs,
    assign_blocks,
    link_blocks,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join, size_aware_lookup_join
from tillhouse.storage.scratch import materialize, materialize_and_clean_up


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return `n_shingles` and `component_id`, the smallest id in its connected component, for each (doc_id, text) row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `similarity`. ASCII letters
    are lowercased, and a text shorter than `shingle_words` forms a single shingle. Null texts and texts with no
    words are never linked. Duplicate rows count as copies of each other, a null id is never the smallest, and other
    columns are ignored.

    `count_links` adds `n_links`. It is the only option that makes the cost quadratic in the size of a near-duplicate
    group, because already connected sets can no longer be skipped. A task holds at most two blocks of sets.
    """
    threshold = Fraction(str(similarity))
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    flagged_texts = size_aware_lookup_join(
        texts, _find_candidates(texts, shingle_words, threshold), "text_hash"
    )
    shingled = materialize(
        _with_shingle_sets(flagged_texts.fillna({"wanted": False}), shingle_words)
    )
    doc_nodes = shingled.drop("shingles")
    by_node = doc_nodes.filter("node IS NOT NULL").groupBy("node")
    leaves = by_node.agg(expr("count(*) AS copies"), expr("min(doc_id) AS first"))
    shingle_sets = (
        shingled.filter("size(shingles) > 0")
        .drop("doc_id")
        .dropDuplicates(["node"])
        .join(leaves.drop("first"), "node")
    )
    matches, roots = _find_components(
        shingle_sets.withColumn("root", expr("bigint(NULL)")),
        threshold,
        count_links,
        block_shingles,
    )

    leaf_roots = materialize(
        leaves.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    components = lookup_join(
        leaf_roots,
        leaf_roots.groupBy("root").agg(F.min("first").alias("component_id")),
        "root",
    )
    columns = ["doc_id", "size AS n_shingles", "component_id"]
    if count_links:
        components = components.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        columns.append("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links")
    singletons = doc_nodes.filter("node IS NULL").withColumn(
        "component_id", col("doc_id")
    )
    return (
        lookup_join(doc_nodes, components, "node", "inner")
        .unionByName(singletons, allowMissingColumns=True)
        .selectExpr(*columns)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group, preserving all columns.

    Rows that share an id count as one document: all are dropped if any is grouped with a smaller id, and otherwise
    one is kept. Rows with a null id cannot be distinguished and are all kept.
    """
    action_col = unique_column_name(docs, "action")
    groups = materialize_and_clean_up(
        docs.sparkSession,
        lambda: find_near_duplicate_groups(docs, shingle_words, similarity),
    )
    actions = (
        groups.groupBy("doc_id")
        .agg(
            expr(
                f"CASE WHEN min(component_id) < doc_id THEN 'drop' WHEN count(*) > 1 THEN 'thin' END AS {action_col}"
            )
        )
        .dropna()
    )
    flagged_docs = size_aware_lookup_join(docs, actions, "doc_id")
    deduplicated = flagged_docs.filter(col(action_col) == "thin").dropDuplicates(
        ["doc_id"]
    )
    return (
        flagged_docs.filter(isnull(action_col))
        .unionByName(deduplicated)
        .drop(action_col)
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of text indices and shingle hashes."""
    text_idx, codes, hashes = split_words(texts)
    lengths = np.bincount(text_idx, minlength=len(texts))
    remaining_words = lengths_to_offsets(lengths)[1:][text_idx] - np.arange(
        len(text_idx)
    )
    shingles = words = hashes[codes]
    for offset in range(1, shingle_words):
        shingles = mix64(shingles) + np.roll(words, -offset) * (
            remaining_words > offset
        )
    is_complete = (remaining_words >= shingle_words) | (
        remaining_words == lengths[text_idx]
    )
    text_idx = text_idx[is_complete]
    shingles = mix64(shingles[is_complete])
    for start, end in pairwise(lengths_to_offsets(np.bincount(text_idx)).tolist()):
        shingles[start:end].sort()
    is_distinct = np.ones(len(text_idx), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[is_distinct], shingles[is_distinct]


def _find_candidates(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the hashes of texts that pass a partition-based filter on matching hash ranges (Deng et al., VLDB 2015).

    The threshold limits a set to at most d shingles of difference from any match. When split into more than d hash
    ranges, a set with a match has at most d ranges whose contents are unique to it. Sets in the same power-of-two
    size class use the same ranges, and each set is also evaluated in the classes of its smaller potential matches.
    """
    p, q = threshold.numerator, threshold.denominator

    def compute_range_digests(batches: Batches) -> Batches:
        for batch in batches:
            text_idx, shingles = _shingle_sets(batch["text"], shingle_words)
            size = np.bincount(text_idx, minlength=len(batch))
            size_class, min_class = (
                np.frexp(count)[1].astype(np.int64)
                for count in (size, -(-p * size // q))
            )
            while (is_active := (size_class >= min_class) & (size > 0)).any():
                max_size = (1 << size_class.clip(0)) - 1
                n_ranges = (((q - p) * max_size // p + 1) * 5 // 4 + 1) * is_active
                text_idx, shingles = (
                    text_idx[is_active[text_idx]],
                    shingles[is_active[text_idx]],
                )
                offsets = lengths_to_offsets(n_ranges)
                range_ids = np.arange(offsets[-1]) + np.repeat(
                    (size_class << 32) - offsets[:-1], n_ranges
                )
                digests = mix64(range_ids.astype(np.uint64))
                np.add.at(
                    digests,
                    offsets[text_idx]
                    + ((shingles >> 32).astype(np.int64) * n_ranges[text_idx] >> 32),
                    shingles,
                )
                packed_params = (q - p) * np.minimum(
                    size, max_size
                ) // p * 64 + size_class
                digest_lists = to_list_array(n_ranges, digests.view(np.int64))
                digest_batch = pa.record_batch(
                    {
                        "text_hash": batch["text_hash"],
                        "terms": packed_params,
                        "digests": digest_lists,
                    }
                )
                yield digest_batch.filter(is_active)
                size_class = size_class - 1

    # `terms` packs the difference bound d and the size class. Each set also gets a sentinel digest with weight 0,
    # so it survives the aggregation even if none of its real digests is unique.
    digests = map_text_batches(
        texts.drop("doc_id"),
        compute_range_digests,
        "text_hash bigint, terms bigint, digests array<bigint>",
    )
    return (
        digests.select(
            "text_hash",
            "terms",
            posexplode(array_prepend("digests", xxhash64("text_hash", "terms"))),
        )
        .groupBy("col")
        .agg(
            expr("count_if(pos > 0) AS holders"),
            *(F.min(name).alias(name) for name in ("text_hash", "terms")),
        )
        .filter("holders <= 1")
        .groupBy("text_hash", "terms")
        .agg(expr("sum(holders) <= terms DIV 64 AS wanted"))
        .filter("wanted")
        .drop("terms")
        .distinct()
    )


def _with_shingle_sets(flagged_texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's shingle set size. For candidates, also emit the set hash as `node` and its shingles once per task."""

    def build_shingle_sets(batches: Batches) -> Batches:
        seen_digests: set[int] = set()
        for batch in batches:
            text_idx, shingles = _shingle_sets(batch["text"], shingle_words)
            size = np.bincount(text_idx, minlength=len(batch))
            digest = np.zeros(len(batch), np.uint64)
            np.add.at(digest, text_idx, shingles)
            is_candidate = batch["wanted"].to_numpy(zero_copy_only=False)
            is_new = np.zeros(len(batch), bool)
            for row in np.flatnonzero(is_candidate):
                is_new[row] = digest[row] not in seen_digests
                seen_digests.add(digest[row])
            node = pa.array(digest.view(np.int64), mask=~is_candidate)
            shingle_lists = to_list_array(
                size * is_new, shingles[is_new[text_idx]].view(np.int64)
            )
            yield pa.record_batch(
                [batch["doc_id"], size, node, shingle_lists],
                ["doc_id", "size", "node", "shingles"],
            )

    id_type = flagged_texts.schema["doc_id"].dataType.simpleString()
    return map_text_batches(
        flagged_texts,
        build_shingle_sets,
        f"doc_id {id_type}, size bigint, node bigint, shingles array<bigint>",
    )


def _find_components(
    shingle_sets: DataFrame, threshold: Fraction, count_links: bool, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the last traversal's matches and a (node, root) row for each set that is not its component's root.

    The first traversal compares only adjacent blocks. This resolves every family spanning at most two blocks and
    connects most of a large near-duplicate group at linear cost. Larger families are then indexed in a separate
    tree, which keeps only the shingles shared across components and is traversed in full.
    """
    previous_roots: list[DataFrame] = []
    for adjacent_only in [False] if count_links else [True, False]:
        overlapping_sets = materialize(_filter_by_min_overlap(shingle_sets, threshold))
        blocks = assign_blocks(
            overlapping_sets,
            _group_by_prefix(overlapping_sets, threshold),
            block_shingles,
        )
        pairs = find_candidate_block_pairs(blocks, threshold, adjacent_only)
        matches = materialize(link_blocks(blocks, pairs, threshold, count_links))
        edges = matches.select("component", "root")
        roots = connected_components(
            (edges.union(*previous_roots) if previous_roots else edges).toDF("a", "b")
        )
        if not adjacent_only:
            break
        blocks_with_roots = blocks.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        is_unresolved = expr(
            "max(block) - min(block) > 1 AND min(root) < max(root) AS is_open"
        )
        unresolved_families = materialize(
            blocks_with_roots.groupBy("family").agg(is_unresolved).filter("is_open")
        )
        if unresolved_families.isEmpty():
            break
        unresolved_sets = lookup_join(
            blocks, unresolved_families, "family", "semi"
        ).join(roots, "node", "left")
        shingle_sets = unresolved_sets.selectExpr(
            "node",
            "coalesce(root, node) AS root",
            "copies",
            "size",
            "shared AS shingles",
        )
        previous_roots = [roots]
    return matches, roots


def _filter_by_min_overlap(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep sets that share enough shingles with other components to reach the threshold.

    Shared shingles are listed rarest first. A set with a null `root` is its own component.
    """
    postings = shingle_sets.select("node", "root", explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), expr("min(root) < max(root) AS apart"))
        .filter("coalesce(apart, holders > 1)")
        .drop("apart")
    )
    return (
        lookup_join(postings.drop("root"), shared_shingles, "shingle", "inner")
        .groupBy("node")
        .agg(
            expr("sort_array(collect_list(struct(holders, shingle))).shingle AS shared")
        )
        .join(
            shingle_sets.selectExpr(
                "node", "coalesce(root, node) AS component", "copies", "size"
            ),
            "node",
        )
        .filter(
            f"{threshold.denominator}L * size(shared) >= {threshold.numerator} * size"
        )
    )


def _group_by_prefix(overlapping_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group sets by shared prefix shingles, returning (node, family) for each set that is not its family's root.

    Prefix filtering relies on similar sets sharing one of their rarest shingles (Chaudhuri et al., ICDE 2006).
    """
    p, q = threshold.numerator, threshold.denominator
    prefix_expr = (
        f"slice(shared, 1, int(size(shared) - ({p} * size + {q - 1}) DIV {q} + 1))"
    )
    postings = overlapping_sets.selectExpr(
        "node AS a", f"explode({prefix_expr}) AS shingle"
    )
    min_nodes = postings.groupBy("shingle").agg(F.min("a").alias("b"))
    edges = materialize(
        lookup_join(postings, min_nodes, "shingle").select("a", "b").distinct()
    )
    return connected_components(edges).toDF("node", "family")
