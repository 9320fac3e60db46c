"""Test that the Jaccard similarity join finds the same pairs as a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    connect,
    make_df,
    make_docs_df,
    random_text,
)
from tillhouse.llm import queries, signature_tree
from tillhouse.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from tillhouse.operators import joins


def brute_force_groups(texts, shingle_words, similarity):
    tokenized_texts = [
        re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, 1))
        }
        - {()}
        for words in tokenized_texts
    ]
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and len(a & b) >= Fraction(str(similarity)) * len(a | b):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            merged_ids = component_ids[i], component_ids[j]
            component_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in component_ids
            ]
    return list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            component_ids,
            link_counts,
            strict=True,
        )
    )


def generate_near_duplicates(seed):
    """Generate chains and clusters of near-duplicates of varying length, about a third with a common passage."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(45):
        words = random_text(
            seed * 100 + cluster_id,
            rng.choice([1, 3, 6, 11, 17, 33, 64, 130]),
            vocabulary=40,
        ).split()
        words += random_text(seed, 40).split() * (cluster_id % 3 == 0)
        for _ in range(90 if cluster_id == 0 else rng.randrange(1, 8)):
            edited = list(words)
            for _ in range(rng.randrange(3)):
                start = rng.randrange(len(edited) + 1)
                edited[start : start + rng.randrange(3)] = random_text(
                    rng.randrange(99), rng.randrange(3)
                ).split()
            texts.append(" ".join(edited))
            words = edited if rng.random() < 0.3 else words
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "similarity"), [(3, 0.9), (1, 0.45)])
def test_link_counts_match_brute_force(spark, width, similarity):
    texts = generate_near_duplicates(width)
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, texts),
        width,
        similarity,
        count_links=True,
        block_shingles=3000,
    )
    assert rows(groups_df) == brute_force_groups(texts, width, similarity)


def test_finds_groups_across_blocks_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    texts = generate_near_duplicates(7)
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, texts), block_shingles=300
    )
    assert rows(groups_df) == [row[:3] for row in brute_force_groups(texts, 5, 0.8)]


def test_bitmap_collisions_cause_no_false_negatives(monkeypatch):
    monkeypatch.setattr(signature_tree, "_MAX_BITS", 64)
    rng = random.Random(0)
    shingle_sets = [
        set(rng.sample(range(100), rng.randrange(75, 95))) for _ in range(150)
    ]
    leaves = [
        {
            "node": node_id,
            "component": node_id,
            "copies": 1,
            "size": len(shingles),
            "family": 0,
            "block": 0,
            "shared": list(shingles),
        }
        for node_id, shingles in enumerate(shingle_sets)
    ]
    actual = signature_tree._link_sets(
        pa.Table.from_pylist(leaves), Fraction(4, 5), count_links=True
    ).to_pydict()
    expected_counts = {
        node_id: sum(5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets) - 1
        for node_id, a in enumerate(shingle_sets)
    }
    assert dict(zip(actual["node"], actual["links"], strict=True)) == {
        node_id: n for node_id, n in expected_counts.items() if n
    }


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_text(0, 60_000)
    base_words = random_text(1, 12).split()
    texts = [
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "É",
        "é",
        long_text,
        long_text + " end",
    ]
    texts += [
        " ".join(base_words),
        " ".join(base_words[:11]),
        " ".join(base_words[:10]),
    ]
    docs = make_df(
        spark,
        [
            *enumerate(texts),
            (20, "said twice"),
            (20, "said twice"),
            (None, "two words"),
        ],
    )
    expected = [
        (None, 1, 3),
        *(row[:3] for row in brute_force_groups(texts, 3, 0.9)),
        (20, 1, 20),
        (20, 1, 20),
    ]
    assert (
        rows(
            find_near_duplicate_groups(
                add_conflicting_columns(docs, "n_shingles"), 3, 0.9
            )
        )
        == expected
    )
    assert [component for _, _, component in expected[10:13]] == [9, 9, 11]


def test_keeps_one_document_per_group(spark):
    text = random_text(0, 100)
    docs = make_df(
        spark,
        [
            (5, text),
            (2, text + " more"),
            (3, None),
            (4, None),
            (7, "x"),
            (7, "x"),
            (None, "y"),
        ],
    )
    deduplicated_df = drop_near_duplicates(add_conflicting_columns(docs))
    assert rows(deduplicated_df, "doc_id") == [(None,), (2,), (3,), (4,), (7,)]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_matches_sql(
        queries.jaccard_groups(spark, str(data_dir)),
        connect(data_dir),
        "jaccard_groups",
    )
