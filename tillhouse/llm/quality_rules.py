"""Text quality filtering with a rule cascade that short-circuits on the first rejection.

Each rule is profiled on a sample to measure its runtime and which texts it rejects. Rules are then ordered greedily by
rejections per second among the texts that pass the earlier rules (Babu et al., "Adaptive Ordering of Pipelined
Stream Filters", 2004). The order affects cost and the reported rejection reason, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.columns import WORD_PATTERN, let, null_to_empty, words
from tillhouse.operators.rows import with_column_no_pushdown
from tillhouse.storage.scratch import materialize

_SAMPLE_TASKS = 8
_MIN_COST_SECONDS = 1e-3


def _match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


def _count_duplicate_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda line_array: size(line_array) - size(array_distinct(line_array))
    )


def _count_repeated_words(text: Column) -> Column:
    """Count words covered by a trigram that occurs more than once. Sorting by hash makes duplicates adjacent."""

    def build_sorted_trigrams(word_array: Column) -> Column:
        n_trigrams = greatest(size(word_array) - 2, lit(0))
        first_words = F.slice(word_array, 1, n_trigrams)
        hashes = transform(
            first_words,
            lambda word, i: xxhash64(word, word_array[i + 1], word_array[i + 2]),
        )
        return sort_array(
            arrays_zip(hashes, F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams))
        )

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (get(trigrams, i - 1)["0"] == trigram["0"]) | (
                get(trigrams, i + 1)["0"] == trigram["0"]
            )

        return sort_array(F.filter(trigrams, is_duplicate).getField("1"))

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(3))
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    return let(
        let(let(words(text), build_sorted_trigrams), find_duplicate_starts),
        count_covered_words,
    )


METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": _match_counter(WORD_PATTERN),
    "word_chars": lambda text: length(regexp_replace(text, r"[\x20\x09-\x0D]", "")),
    "n_symbols": _match_counter("[#*$%&|<>]"),
    "n_lines": _match_counter(rf"{WORD_PATTERN}[^\n]*"),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
    "n_capitals": _match_counter(r"\p{Lu}"),
    "n_letter_words": _match_counter(r"\p{L}[^\x20\x09-\x0D]*"),
}

# A rule takes a function that resolves a metric name to its column, and returns true if the text is rejected.
Rule = Callable[[Callable[[str], Column]], Column]

# Where applicable, thresholds follow Rae et al., "Scaling Language Models" (2021). The line count has a floor of
# eight so that a short text can repeat its title.
RULES: dict[str, Rule] = {
    "too_short": lambda metric: metric("n_words") < 50,
    "repeated_phrases": lambda metric: 100 * metric("n_repeat_words")
    > 50 * metric("n_words"),
    "repeated_lines": lambda metric: 100 * metric("n_dup_lines")
    > 30 * greatest(metric("n_lines"), lit(8)),
    "symbols": lambda metric: 100 * metric("n_symbols") > 10 * metric("n_words"),
    "word_length": lambda metric: let(
        try_divide(metric("word_chars"), metric("n_words")),
        lambda mean: ~mean.between(3, 10),
    ),
    "few_letters": lambda metric: 100 * metric("n_letter_words")
    < 80 * metric("n_words"),
    "shouting": lambda metric: 100 * metric("n_capitals") > 50 * metric("word_chars"),
}


class CascadeStep(NamedTuple):
    """A rule's runtime on the sample and its rejection rate among the sampled texts that reach it."""

    rule: str
    seconds: float
    rejected: float


def _with_metrics(docs: DataFrame, report: Sequence[str]) -> DataFrame:
    for name in report:
        docs = with_column_no_pushdown(docs, name, _metric_column((), name))
    return docs


def _metric_column(report: Sequence[str], name: str) -> Column:
    return (
        col(name)
        if name in report
        else METRICS[name](null_to_empty("text")).cast("bigint")
    )


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[CascadeStep]:
    """Time each rule on about `sample_rows` texts, and order the rules by rejections per second.

    Metrics in `report` are computed for every text regardless, so they do not count toward a rule's cost.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    n_partitions = min(docs.sparkSession.sparkContext.defaultParallelism, _SAMPLE_TASKS)
    sample = materialize(
        _with_metrics(
            docs.select("text").sample(fraction, seed=0).repartition(n_partitions),
            report,
        )
    )
    predicates = {
        name: rule(partial(_metric_column, report)) for name, rule in rules.items()
    }

    def time_predicate(predicate: Column) -> float:
        start_time = time.perf_counter()
        sample.select("text", predicate).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - start_time

    failed_rules = array_compact(
        array(*(when(predicate, name) for name, predicate in predicates.items()))
    )
    outcome_counts = {
        frozenset(names): count
        for names, count in sample.groupBy(failed_rules).count().collect()
    }
    scan_seconds = min(time_predicate(lit(False)) for _ in range(2))
    costs = {
        name: max(time_predicate(predicate) - scan_seconds, _MIN_COST_SECONDS)
        for name, predicate in predicates.items()
    }
    return order_rules(costs, outcome_counts)


def order_rules(
    costs: Mapping[str, float], outcome_counts: Mapping[frozenset[str], int]
) -> list[CascadeStep]:
    """Order rules by rejections per second, given text counts per set of failed rules. Ties go to the cheaper rule."""
    steps, remaining = [], dict(costs)
    while remaining:
        rejections = {
            name: sum(
                count for failed, count in outcome_counts.items() if name in failed
            )
            for name in remaining
        }
        *_, best = min(
            (-rejections[name] / cost, cost, name) for name, cost in remaining.items()
        )
        steps.append(
            CascadeStep(
                best,
                remaining.pop(best),
                rejections[best] / max(sum(outcome_counts.values()), 1),
            )
        )
        outcome_counts = {
            failed: count
            for failed, count in outcome_counts.items()
            if best not in failed
        }
    return steps


def apply_cascade(
    docs: DataFrame,
    steps: Sequence[CascadeStep],
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
) -> DataFrame:
    """Add `kept` and `rejected_by` (the first rule in `steps` to reject `text`) without a shuffle.

    A metric is computed only for texts that reach a rule that needs it. Metrics in `report` are added as columns
    for all texts and reused by the rules. Null text is treated as empty, and a rule that evaluates to null does
    not reject. No rows are dropped and no text is truncated. Existing columns with the output names are overwritten.
    """
    reasons = [
        when(rules[step.rule](partial(_metric_column, report)), step.rule)
        for step in steps
    ]
    first_reason = coalesce(*reasons, lit(None).cast("string"))
    evaluated_docs = with_column_no_pushdown(
        _with_metrics(docs, report), "rejected_by", first_reason
    )
    return evaluated_docs.withColumn("kept", isnull("rejected_by"))
