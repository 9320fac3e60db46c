"""Test that phrase and proximity matching agree with a brute-force scan."""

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
from tillhouse.llm import queries
from tillhouse.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_matches,
    build_inverted_index,
)
from tillhouse.operators import joins
from tillhouse.storage.scratch import materialize

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_phrase_search_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts = [random_text(seed, 80, vocabulary=3) for seed in range(30)]
    items = [random_text(n, n, vocabulary=3) for n in range(12)]
    expected = {
        (doc_id, item_id, start, len(window), 0)
        for item_id, item_words in enumerate(map(str.split, items))
        for window in (
            item_words[offset : offset + 6]
            for offset in range(max(len(item_words) - 5, 1))
            if item_words
        )
        for doc_id, doc_words in enumerate(map(str.split, texts))
        for start in range(len(doc_words))
        if doc_words[start : start + len(window)] == window
    }
    index_df = materialize(build_inverted_index(make_docs_df(spark, texts)))
    assert rows(
        find_matches(
            index_df, make_df(spark, enumerate(items), ITEMS_SCHEMA), window_words=6
        )
    ) == sorted(expected)


def test_proximity_search_tolerates_insertions_and_transpositions(spark):
    texts = [
        "rare b c d e f",
        "x rare b c X d e f",
        "rare b d c e f",
        "rare b x x c d e f",
        "rare b x x x c d e f",
    ]
    index_df = materialize(
        build_inverted_index(
            make_docs_df(spark, [*texts, "rare b c d e", "b c d e f f " * 9])
        )
    )
    matches_df = find_matches(
        index_df, make_df(spark, [(1, "rare b c d e f")], ITEMS_SCHEMA), slop=2
    )
    assert rows(matches_df, "doc_id", "start", "distance") == [
        (0, 0, 0),
        (1, 1, 1),
        (2, 0, 1),
        (3, 0, 2),
    ]


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 100_000) + " one two"
    docs = [
        (1, None),
        (2, ""),
        (3, "ONE, two_three!"),
        (3, "ONE, two_three!"),
        (4, "É"),
        (5, long_text),
        (6, "two x three"),
    ]
    docs = add_conflicting_columns(
        make_df(spark, [*docs, (None, "one two")]), "position", "n_hit"
    )
    items_df = make_df(
        spark,
        [
            (9, "one two"),
            (9, "one two"),
            (10, "Two three"),
            (11, None),
            (12, "é"),
            (None, "x"),
        ],
        ITEMS_SCHEMA,
    )
    assert rows(
        measure_contamination(docs, add_conflicting_columns(items_df, "window"), slop=1)
    ) == [
        (1, 0, 0, [], []),
        (2, 0, 0, [], []),
        (3, 3, 3, ["10", "9"], []),
        (4, 1, 0, [], []),
        (5, 100_002, 2, ["9"], []),
        (6, 3, 1, [], ["10"]),
    ]
    clean_df = drop_contaminated(docs, items_df)
    assert rows(clean_df, "doc_id") == [(None,), (1,), (2,), (4,)]
    assert_conflicting_columns_preserved(clean_df)


def test_handles_empty_tables(spark):
    assert rows(
        measure_contamination(
            make_docs_df(spark, ["a b"]), make_df(spark, [], ITEMS_SCHEMA)
        )
    ) == [(0, 2, 0, [], [])]
    assert (
        rows(
            measure_contamination(
                make_docs_df(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
            )
        )
        == []
    )


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    contamination_df = queries.benchmark_contamination(spark, str(data_dir)).drop(
        "n_near_items"
    )
    assert_matches_sql(contamination_df, connect(data_dir), "exact_contamination")
