"""Tests for text quality metrics and the rule cascade's ordering and short-circuit evaluation."""

from pyspark.sql.functions import raise_error

from tests.comparing import assert_matches_sql, executed_plan, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    connect,
    make_df,
    make_docs_df,
    random_text,
)
from tillhouse.llm import queries
from tillhouse.llm.quality_rules import (
    RULES,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
)

STEPS_IN_RULE_ORDER = [CascadeStep(name, 1, 0) for name in RULES]


def test_each_rule_rejects_matching_text(spark):
    # The low-quality samples are synthetic.
    clean_text = random_text(0, 80)
    texts_by_rule = {
        None: f"title\n{clean_text}\ntitle",
        "too_short": random_text(0, 49),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "repeated_lines": "\nmenu\n".join(random_text(seed, 12) for seed in range(6)),
        "symbols": clean_text.replace(" ", "# ", 9),
        "word_length": clean_text.replace(" ", "aaaaaaaa "),
        "few_letters": clean_text + "".join(f" {number}" for number in range(100, 130)),
        "shouting": clean_text.upper(),
    }
    docs = make_docs_df(spark, texts_by_rule.values())
    for steps in (STEPS_IN_RULE_ORDER, STEPS_IN_RULE_ORDER[::-1], plan_cascade(docs)):
        result = apply_cascade(docs, steps)
        assert rows(result, "doc_id", "rejected_by", "kept") == [
            (doc_id, rule, not rule) for doc_id, rule in enumerate(texts_by_rule)
        ]
    assert "Exchange" not in executed_plan(result) and "Python" not in executed_plan(
        result
    )


def test_orders_rules_by_conditional_rejection_rate_per_cost():
    outcome_counts = {
        frozenset("ab"): 50,
        frozenset("c"): 10,
        frozenset("d"): 30,
        frozenset(): 10,
    }
    steps = order_rules({"d": 9, "c": 2, "b": 1.5, "a": 1}, outcome_counts)
    assert steps == [
        CascadeStep("a", 1, 0.5),
        CascadeStep("c", 2, 0.2),
        CascadeStep("d", 9, 0.75),
        CascadeStep("b", 1.5, 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = {
        "short": RULES["too_short"],
        "trap": lambda metric: raise_error(metric("n_words").cast("string")).cast(
            "boolean"
        ),
    }
    result = apply_cascade(
        make_docs_df(spark, ["a b"]), [CascadeStep(name, 1, 0) for name in rules], rules
    )
    assert rows(result, "rejected_by") == [("short",)]


def test_metrics_for_edge_case_rows(spark):
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    cases = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "😀\xa0<b>": (1, 5, 2, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c d\nx\na b c d\nx \nA b c": (13, 13, 0, 1, 10),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "w\n" * 200_000: (200_000, 200_000, 0, 199_999, 200_000),
    }
    docs = add_conflicting_columns(
        make_df(spark, [*enumerate(cases), *enumerate(cases)]), "n_words", "kept"
    )
    result = apply_cascade(docs, STEPS_IN_RULE_ORDER, report=metric_columns)
    assert [row[1:] for row in rows(result, "doc_id", *metric_columns, "kept")] == [
        (*row, False) for row in cases.values() for _ in "12"
    ]
    assert_conflicting_columns_preserved(result)
    assert (
        apply_cascade(
            make_docs_df(spark, []), plan_cascade(make_docs_df(spark, []))
        ).collect()
        == []
    )


def test_sample_verdicts_match_reference_sql_and_labels(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    verdicts = queries.quality_verdicts(spark, str(data_dir))
    assert_matches_sql(verdicts.drop("kept"), connect(data_dir), "quality_measures")
    labelled_rows = rows(
        verdicts.join(queries.table(spark, str(data_dir), "labels"), "doc_id"),
        "base_failed",
        "kept",
        "quality",
    )
    assert not any(kept for failed, kept, _ in labelled_rows if failed)
    assert sum(
        kept != quality for failed, kept, quality in labelled_rows if not failed
    ) < 0.01 * len(labelled_rows)
