"""The toxicity classifier generalizes to unseen documents."""

import pytest

from tests.comparing import rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_df,
    make_docs_df,
    random_text,
)
from tillhouse.llm import queries
from tillhouse.llm.toxicity import score_toxicity, train_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_recall_and_precision_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    outcomes = rows(
        held_out_df.join(queries.table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.95
    )


def test_scores_unseen_word_variants_and_edge_case_rows(spark):
    # "Zorblak" is a made-up toxic term.
    texts = [
        random_text(doc_id, 40) + " zorblak" * (doc_id % 4 == 0)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (None, 1),
        (400, 0),
        (401, None),
        (999, 1),
    ]
    docs = add_conflicting_columns(
        make_docs_df(spark, [*texts, None, "zorblak"]), "label", "toxic"
    )
    model = train_toxicity(
        docs,
        add_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA), "text"),
        max_examples=350,
    )
    unseen_rows = [
        (1, "You ZORBLAKS!"),
        (1, "You ZORBLAKS!"),
        (2, None),
        (3, ""),
        (4, random_text(0, 600_000)),
        (None, "hello"),
    ]
    scored_df = score_toxicity(
        add_conflicting_columns(make_df(spark, unseen_rows), "toxicity"), model
    )
    predictions = [
        (doc_id, score >= 0.5)
        for doc_id, score in rows(scored_df, "doc_id", "toxicity")
        if 0 < score < 1
    ]
    assert predictions == [
        (None, False),
        (1, True),
        (1, True),
        (2, False),
        (3, False),
        (4, False),
    ]
    assert_conflicting_columns_preserved(scored_df)
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("texts", "labels", "share"),
    [
        (["a", "b"], [], 1 / 3),
        (["a", "b"], [(0, 0), (1, 0)], 1 / 5),
        (["", None], [(0, 0), (1, 1)], 2 / 5),
    ],
)
def test_falls_back_to_class_prior_without_training_signal(spark, texts, labels, share):
    docs = make_docs_df(spark, texts)
    scored_df = score_toxicity(
        docs, train_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))
    )
    assert [score for (score,) in rows(scored_df, "toxicity")] == pytest.approx(
        [share, share]
    )
