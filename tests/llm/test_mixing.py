"""Test that token budgets follow the weights, capped by supply, and each leaf reads the shortest sufficient prefix."""

from collections import Counter

from tests.comparing import executed_plan, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_df,
)
from tillhouse.llm import queries
from tillhouse.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_sources
from tillhouse.operators import joins

DOCS_SCHEMA = "doc_id bigint, text string, source string"
MIXTURE_LEVELS = [
    MixtureLevel("domain", {"web": 1, "books": 1}, others=0),
    MixtureLevel("lang", {"en": 3}),
    MixtureLevel("source"),
]


def compute_budgets(spark, available_tokens, total_tokens, max_epochs=1):
    leaves_df = make_df(
        spark,
        [(leaf.split("/"), supply) for leaf, supply in available_tokens.items()],
        "leaf array<string>, supply bigint",
    )
    budgets = {
        "/".join(leaf): budget
        for leaf, _, budget in allocate_leaf_budgets(
            leaves_df, MIXTURE_LEVELS, total_tokens, max_epochs
        ).collect()
    }
    return [budgets[leaf] for leaf in available_tokens]


def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark):
    available_tokens = {
        "web/en/a": 100,
        "web/en/b": 500,
        "web/de/a": 400,
        "books/en/a": 9000,
        "spam/en/a": 9000,
    }
    assert compute_budgets(spark, available_tokens, 400) == [75, 75, 50, 200, 0]
    assert compute_budgets(spark, available_tokens, 800) == [100, 200, 100, 400, 0]
    assert compute_budgets(spark, available_tokens, 1800) == [100, 500, 300, 900, 0]
    assert compute_budgets(spark, available_tokens, 4000) == [100, 500, 400, 3000, 0]
    assert compute_budgets(spark, available_tokens, 10**12, max_epochs=1.5) == [
        150,
        750,
        600,
        13_500,
        0,
    ]


def test_samples_full_epochs_then_seeded_partial_epoch(spark, monkeypatch):
    token_counts = {doc_id: 1 + doc_id % 7 for doc_id in range(330)}
    docs = make_df(
        spark,
        [
            (doc_id, "w " * count, "small" if doc_id < 30 else "hot")
            for doc_id, count in token_counts.items()
        ],
        DOCS_SCHEMA,
    )
    mixed_df = mix_sources(docs, [MixtureLevel("source")], total_tokens=600, seed=3)
    expected = []
    for source in ("small", "hot"):
        epochs_df = docs.filter(docs.source == source).selectExpr(
            "doc_id", "explode(sequence(0L, 3L)) AS epoch"
        )
        remaining_tokens = 300
        for epoch, _, doc_id in rows(
            epochs_df.selectExpr("epoch", "xxhash64(3, epoch, doc_id)", "doc_id")
        ):
            expected += [(doc_id, epoch)] * (remaining_tokens > 0)
            remaining_tokens -= token_counts[doc_id]
    assert rows(mixed_df, "doc_id", "epoch") == sorted(expected)
    assert "Python" not in executed_plan(mixed_df)
    assert rows(
        mix_sources(docs, [MixtureLevel("source")], 600, seed=4), "doc_id", "epoch"
    ) != sorted(expected)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert rows(
        mix_sources(docs.repartition(5), [MixtureLevel("source")], 600, seed=3),
        "doc_id",
        "epoch",
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    long_text = "w " * 200_000
    docs = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "x", None),
        (4, long_text, "b"),
        (5, "", "c"),
    ]
    mixed_df = mix_sources(
        add_conflicting_columns(make_df(spark, docs, DOCS_SCHEMA), "epoch"),
        [MixtureLevel("source")],
        max_epochs=1,
    )
    assert rows(mixed_df, "doc_id", "epoch") == [
        (doc_id, 0) for doc_id in (None, 1, 2, 3, 3, 4)
    ]
    assert_conflicting_columns_preserved(mixed_df)
    assert (
        mix_sources(make_df(spark, [], DOCS_SCHEMA), [MixtureLevel("source")]).collect()
        == []
    )


def test_sample_mixture_matches_target_domain_weights(spark, sample_data):
    domain_by_source = {
        source: domain
        for domain, sources in queries.DOMAIN_SOURCES.items()
        for source in sources
    }
    token_counts = Counter()
    for source, text in rows(
        queries.source_mixture(spark, str(sample_data / "sf0.1")), "source", "text"
    ):
        token_counts[domain_by_source.get(source, "web")] += len(text.split())
    assert all(
        abs(token_counts[domain] / token_counts.total() - weight) < 0.01
        for domain, weight in queries.DOMAIN_WEIGHTS.items()
    )
