"""Classify URLs with allow/block rules, falling back to character language models when no rule matches.

One Markov model is trained on the URLs that the rules allow and one on those they block. Each interpolates its
n-gram orders with Witten-Bell smoothing, so frequent contexts carry more weight. A URL's mean log-likelihood
ratio per character is calibrated to a probability by a logistic curve fitted on held-out, rule-labeled URLs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    left,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    struct,
    var_pop,
    when,
    xxhash64,
)

from tillhouse.llm.columns import ascii_lower, null_to_empty, unique_column_name
from tillhouse.operators.joins import lookup_join, size_aware_lookup_join
from tillhouse.storage.scratch import materialize

VERDICTS = ("allow", "block")

# Control characters used as start-of-URL padding and as the end-of-URL marker.
_BEFORE, _AFTER = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first `://`. Both are empty if `://` is missing."""
    host, path = (
        regexp_extract(null_to_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, `rule`, `log_ratio`, `allow_probability` and `verdict` to rows with a `url`.

    The longest matching rule applies, with ties resolved to block. An unmatched URL is allowed if its probability
    is at least `threshold`. The models use up to `order` characters of context and are trained on deduplicated
    URLs. Null URLs are treated as empty. Unless the rules label examples of both verdicts, every probability is
    0.5. All rows are preserved, including duplicates, and existing columns with these names are overwritten.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"a rule's verdict must be one of {VERDICTS}")
    host, path = col("host"), col("path")
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.host + rule.path), rule)):
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(is_match, rule_struct).otherwise(best_match)
    join_key = unique_column_name(pages, "url_hash")
    labeled_pages = pages.withColumns(
        dict(zip(["host", "path"], parse_host_and_path("url"), strict=True))
    ).withColumns(
        {
            "rule": best_match["rule"],
            "verdict": best_match["verdict"],
            join_key: xxhash64(null_to_empty("url")),
        }
    )
    urls = materialize(
        labeled_pages.select(
            col(join_key).alias("key"), null_to_empty("url").alias("url"), "verdict"
        ).distinct()
    )
    is_holdout = pmod("key", lit(_CALIBRATION_FOLDS)) == 0
    ratios = materialize(
        _compute_log_ratios(
            urls.withColumn("example", when(~is_holdout, col("verdict"))), order
        )
    )
    slope, intercept = _fit_calibration(ratios, is_holdout)
    probability = 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
    scores = ratios.select(
        col("key").alias(join_key), "log_ratio", probability.alias("allow_probability")
    )
    predicted_verdict = when(col("allow_probability") >= threshold, "allow").otherwise(
        "block"
    )
    scored_pages = size_aware_lookup_join(
        labeled_pages.drop("log_ratio", "allow_probability"), scores, join_key
    )
    return scored_pages.withColumn(
        "verdict", coalesce("verdict", predicted_verdict)
    ).drop(join_key)


def _compute_log_ratios(urls: DataFrame, order: int) -> DataFrame:
    """Compute each URL's mean allow/block log-likelihood ratio per character, including the end marker."""
    padded = concat(lit(_BEFORE * order), ascii_lower(col("url")), lit(_AFTER))
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ngrams = urls.select(
        "key", "verdict", "example", explode(ngram_array).alias("gram")
    )
    counts = materialize(
        ngrams.groupBy("gram").agg(
            *(count_if(col("example") == v).alias(v) for v in VERDICTS)
        )
    )

    model = counts.select(
        "gram", *(lit(_UNSEEN_CHARACTER_PROBABILITY).alias(f"p_{v}") for v in VERDICTS)
    )
    for context_length in range(order + 1):
        suffix = right("gram", lit(context_length + 1))
        key_cols = {"ending": suffix, "context": left(suffix, lit(context_length))}
        suffix_counts = (
            counts.withColumns(key_cols)
            .groupBy(*key_cols)
            .agg(*(F.sum(v).alias(f"seen_{v}") for v in VERDICTS))
        )
        context_counts = suffix_counts.groupBy("context").agg(
            *(expr(f"sum(seen_{v}) AS total_{v}") for v in VERDICTS),
            *(expr(f"count_if(seen_{v} > 0) AS kinds_{v}") for v in VERDICTS),
        )
        smoothing_sql = "coalesce(try_divide(seen_{0} + kinds_{0} * p_{0}, total_{0} + kinds_{0}), p_{0}) AS p_{0}"
        stats = lookup_join(suffix_counts, context_counts, "context").drop("context")
        model = lookup_join(model.withColumns(key_cols), stats, "ending").selectExpr(
            "gram", *map(smoothing_sql.format, VERDICTS)
        )
    # Use fixed-point integers (scaled by 1e9) so the sum does not depend on aggregation order.
    ratios = model.selectExpr(
        "gram", "bigint(round(1e9 * ln(p_allow / p_block))) AS ratio"
    )
    return (
        size_aware_lookup_join(ngrams, ratios, "gram")
        .groupBy("key")
        .agg(
            expr("max(verdict = 'allow') AS allowed"),
            expr("sum(ratio) / count(*) / 1e9 AS log_ratio"),
        )
    )


def _fit_calibration(ratios: DataFrame, is_holdout: Column) -> tuple[float, float]:
    """Fit the slope and intercept of the "allow" log-odds, assuming Gaussian ratios per class with pooled variance.

    If the holdout set lacks a class or does not separate the two, fall back to the sign of the log ratio.
    """
    ratio = when(is_holdout, col("log_ratio"))
    moments = (
        ratios.dropna()
        .groupBy("allowed")
        .agg(count(ratio), avg(ratio), var_pop(ratio))
        .collect()
    )
    if len(moments) < 2:
        return 0.0, 0.0
    (_, n_block, block_mean, block_variance), (
        _,
        n_allow,
        allow_mean,
        allow_variance,
    ) = sorted(moments)
    if not (n_block and n_allow and allow_mean > block_mean):
        return 1.0, 0.0
    pooled_variance = (n_block * block_variance + n_allow * allow_variance) / (
        n_block + n_allow
    )
    slope = (allow_mean - block_mean) / max(pooled_variance, _MIN_VARIANCE)
    return slope, math.log(n_allow / n_block) - slope * (allow_mean + block_mean) / 2
