"""Detect benchmark contamination in training documents using a positional inverted index.

The corpus is tokenized once into stored postings, which can be queried with any number of benchmarks. Each window
of a benchmark item is a phrase query. Its terms' posting lists are shifted by the terms' offsets in the window and
intersected rarest term first, so the long posting lists of common words are read only for the few remaining
candidate documents. Terms are identified by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.columns import ascii_lower, words
from tillhouse.operators.joins import lookup_join, size_aware_lookup_join
from tillhouse.operators.rows import with_column_no_pushdown
from tillhouse.storage.scratch import materialize, materialize_and_clean_up

# A word is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Sentinel term indexed after each document's last word, so document lengths can be read from the index.
_END_TERM = 0


def _hash_terms(text_col: str) -> Column:
    return transform(
        words(text_col, TERM_PATTERN), lambda word: xxhash64(ascii_lower(word))
    )


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Build zero-based (term, doc_id, position) postings from (doc_id, text) rows, for storage as Parquet.

    Each task sorts its own postings into one segment, which avoids a shuffle and skew from frequent terms.
    ASCII letters are lowercased. Null text has no words. Rows with a null id cannot be referenced and are dropped.
    """
    tokens = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", posexplode(array_append(words("text", TERM_PATTERN), ""))
    )
    term = when(col("col") == "", _END_TERM).otherwise(
        xxhash64(ascii_lower(col("col")))
    )
    return tokens.select(
        term.alias("term"), "doc_id", col("pos").alias("position")
    ).sortWithinPartitions("term")


def find_matches(
    index: DataFrame, items: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Match windows of (item_id, text) rows against a stored index, returning (doc_id, item_id, start, length, distance).

    A window is `window_words` consecutive words, or the whole item if it is shorter; an item with no words has no
    windows. An exact phrase match has `distance` 0. In a proximity match, each word is at most `slop` positions
    from its expected position relative to the rarest word, and `distance` is the largest such shift.
    """
    windows = materialize(_sliding_windows(items, window_words))
    terms = materialize(_rank_terms_by_frequency(index, windows))
    shifts = explode(sequence(lit(-slop), lit(slop))).alias("shift")

    def intersect_postings(
        candidates: DataFrame, postings: DataFrame, first_rank: int, last_rank: int
    ) -> DataFrame:
        """Keep candidates whose terms in the rank range all match `postings`. Ranks are capped at the window length."""
        min_rank = least(lit(first_rank), "length")
        max_rank = least(lit(last_rank), "length")
        query_terms = terms.filter(col("rank").between(min_rank, max_rank)).withColumn(
            "needed", max_rank - min_rank + 1
        )
        probes = lookup_join(
            candidates, query_terms.drop("rank", "length"), "window", "inner"
        ).select("*", shifts)
        return materialize(
            probes.withColumn("position", expr("start + offset + shift"))
            .join(
                size_aware_lookup_join(
                    postings, query_terms.select("term"), "term", "semi"
                ),
                ["doc_id", "position", "term"],
            )
            .groupBy(*candidates.columns, "needed")
            .agg(
                expr(
                    "sort_array(collect_set(struct(offset, abs(shift) AS shift))) AS found"
                )
            )
            .withColumn(
                "nearest",
                expr(
                    "filter(found, (one, at) -> NOT one.offset <=> get(found, at - 1).offset)"
                ),
            )
            .filter("size(nearest) = needed")
            .withColumn("distance", greatest("distance", array_max("nearest.shift")))
            .select(*candidates.columns)
        )

    rarest_postings = size_aware_lookup_join(
        index,
        terms.filter("rank = 1").select("term", "window", "offset"),
        "term",
        "inner",
    )
    candidates = rarest_postings.selectExpr(
        "doc_id", "window", "position - offset AS start", "0 AS distance"
    )
    candidates = intersect_postings(candidates, index, 2, 2)
    for ranks in ((3, 4), (5, window_words)):
        candidates = intersect_postings(
            candidates,
            size_aware_lookup_join(
                index, candidates.select("doc_id").distinct(), "doc_id", "semi"
            ),
            *ranks,
        )
    item_windows = windows.select("window", "item_id", size("terms").alias("length"))
    return lookup_join(candidates, item_windows, "window", "inner").select(
        "doc_id", "item_id", "start", "length", "distance"
    )


def _sliding_windows(items: DataFrame, window_words: int) -> DataFrame:
    tokenized = with_column_no_pushdown(
        items.select("item_id", "text"), "terms", _hash_terms("text")
    ).filter("size(terms) > 0")
    last_start = greatest(size("terms") - window_words + 1, lit(1))
    return (
        tokenized.withColumn("first", explode(sequence(lit(1), last_start)))
        .select("item_id", F.slice("terms", col("first"), window_words).alias("terms"))
        .withColumn("window", xxhash64("terms"))
        .distinct()
    )


def _rank_terms_by_frequency(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Rank the terms of each distinct window by the length of their posting lists."""
    terms = windows.select(
        "window",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    term_counts = (
        size_aware_lookup_join(index, terms.select("term"), "term", "semi")
        .groupBy("term")
        .count()
    )
    rank = row_number().over(Window.partitionBy("window").orderBy("count", "offset"))
    return (
        lookup_join(terms.distinct(), term_counts, "term")
        .withColumn("rank", rank)
        .drop("count")
    )


def measure_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return each document's word count (`n_words`), words covered by exact matches (`n_hit`) and matched item ids.

    The `items` column lists items with an exact match, and `near_items` those with only proximity matches. Both are
    sorted string arrays. Duplicate rows do not affect the result, and texts that share an id are treated as one
    document with overlapping positions. Items with a null id count towards `n_hit` but are not listed. An empty
    benchmark produces no matches. Other columns are ignored.
    """
    index = materialize(build_inverted_index(docs))
    matches = materialize(find_matches(index, items, window_words, slop))
    hit_counts = (
        matches.filter("distance = 0")
        .select(
            "doc_id",
            explode(expr("sequence(start, start + length - 1)")).alias("position"),
        )
        .groupBy("doc_id")
        .agg(count_distinct("position").alias("n_hit"))
    )
    matched_items = matches.groupBy("doc_id").agg(
        expr(
            "sort_array(collect_set(string(item_id)) FILTER (WHERE distance = 0)) AS items"
        ),
        expr("sort_array(collect_set(string(item_id))) AS all_items"),
    )
    doc_lengths = (
        index.filter(col("term") == _END_TERM)
        .groupBy("doc_id")
        .agg(expr("bigint(max(position)) AS n_words"))
    )
    return (
        doc_lengths.join(hit_counts, "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(items, array()) AS items",
            "coalesce(array_except(all_items, items), array()) AS near_items",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows of `docs` whose id has a benchmark match, preserving all columns. Rows with a null id are kept."""

    def find_contaminated_ids() -> DataFrame:
        return (
            find_matches(
                materialize(build_inverted_index(docs)), items, window_words, slop
            )
            .select("doc_id")
            .distinct()
        )

    return size_aware_lookup_join(
        docs,
        materialize_and_clean_up(docs.sparkSession, find_contaminated_ids),
        "doc_id",
        "anti",
    )
