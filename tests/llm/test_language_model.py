"""Test that the language model is normalized, learns from context and uses exact counts."""

import random

import pytest

from tests.comparing import assert_matches_sql, records, rows
from tests.llm.corpus import (
    add_conflicting_columns,
    connect,
    make_df,
    make_docs_df,
    random_text,
)
from tillhouse.llm import queries
from tillhouse.llm.language_model import score_texts, train_language_model


def test_learns_word_order_and_skip_grams(spark):
    rng = random.Random(0)

    def generate_text(shift):
        """Generate trigrams in which the first word determines the third and the middle word is random."""
        first_ids = [rng.randrange(20) for _ in range(30)]
        return " ".join(
            f"a{first_id} b{rng.randrange(200)} c{(first_id + shift) % 20}"
            for first_id in first_ids
        )

    model = train_language_model(
        make_docs_df(spark, [generate_text(0) for _ in range(1500)]).repartition(3)
    )
    fluent = generate_text(0)
    mismatched = generate_text(1)
    shuffled = " ".join(rng.sample(fluent.split(), 90))
    scored_rows = rows(
        score_texts(make_docs_df(spark, [fluent, mismatched, shuffled]), model),
        "doc_id",
        "score",
        "base_score",
    )
    gains = [score - base_score for _, score, base_score in scored_rows]
    assert gains[0] > gains[1] + 20 and gains[0] > 50 and gains[2] < 0


def test_text_probabilities_sum_to_one(spark):
    model = train_language_model(
        make_docs_df(spark, ["", "a", "b", "b a", "", "a", ""] * 3000), min_share=0.2
    )
    texts = longest_texts = [""]
    for _ in range(6):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unknown")
        ]
        texts = texts + longest_texts
    total_probability = sum(
        10**score
        for (score,) in rows(score_texts(make_docs_df(spark, texts), model), "score")
    )
    assert 0.998 < total_probability < 1.00001


def test_counts_rare_words_exactly_and_scores_edge_case_rows(spark):
    edge_case_rows = [
        (None, "A b"),
        (1, None),
        (2, ""),
        (3, "a É zz"),
        (3, "a É zz"),
        (4, random_text(0, 500_000)),
    ]
    docs = add_conflicting_columns(
        make_df(spark, edge_case_rows), "word", "row", "score"
    )
    train_df = make_docs_df(spark, ["a a b é", None, random_text(1, 900)])
    exact_columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    small_vocab_rows, full_vocab_rows = (
        rows(
            score_texts(docs, train_language_model(train_df, min_share=share)),
            *exact_columns,
        )
        for share in (0.003, 1e-9)
    )
    assert small_vocab_rows == [pytest.approx(row) for row in full_vocab_rows]
    assert [row[:4] for row in small_vocab_rows[:5]] == [
        (None, 3, 3, 907),
        (1, 1, 1, 907),
        (2, 1, 1, 907),
        *[(3, 4, 2, 907)] * 2,
    ]


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(make_docs_df(spark, []))
    assert rows(score_texts(make_docs_df(spark, ["a b"]), model)) == [
        (0, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_texts(make_docs_df(spark, []), model).collect() == []


def test_matches_reference_sql_and_beats_unigram_baseline(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    scores_df = queries.language_model_scores(spark, str(data_dir))
    connection = connect(data_dir)
    training_ids = [
        doc_id for (doc_id,) in rows(scores_df.filter("NOT held_out"), "doc_id")
    ]
    connection.execute(
        f"CREATE TABLE training_ids AS SELECT unnest({training_ids}) AS doc_id"
    )
    assert_matches_sql(
        scores_df.drop("held_out", "score"), connection, "unigram_scores"
    )
    held_out = records(scores_df.filter("held_out"))
    assert sum(row["score"] > row["base_score"] for row in held_out) > 0.9 * len(
        held_out
    )
