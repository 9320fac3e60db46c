"""URLs are classified by matching rules, falling back to character n-gram models. All URLs here are synthetic."""

from collections import Counter, defaultdict
from math import log
from statistics import mean

import pytest

from tests.comparing import executed_plan, records, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_df,
    random_text,
)
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import Rule, filter_urls

PAGES_SCHEMA = "page_id bigint, url string"


def witten_bell_reference(urls, order):
    """Fit a reference Witten-Bell model and return a function giving a URL's mean log-probability per character."""

    def extract_ngrams(url):
        padded = "\x02" * order + url + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, char in (ngram for url in urls for ngram in extract_ngrams(url)):
        for length in range(order + 1):
            counts_by_context[context[order - length :]][char] += 1

    def probability(context, char):
        lower_order_prob = probability(context[1:], char) if context else 1 / 256
        counts = counts_by_context[context]
        return (
            (counts[char] + len(counts) * lower_order_prob)
            / (counts.total() + len(counts))
            if counts
            else lower_order_prob
        )

    return lambda url: mean(log(probability(*ngram)) for ngram in extract_ngrams(url))


def test_parses_host_and_path_and_matches_rules(spark):
    cases = {
        "https://M.Example.NET/en/a?b#c": (
            "m.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "ftp://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://org/fr/x://y\nz": ("org", "/fr/x://y\nz", "org/fr/", "allow"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, None),
        "http://a.com/" + "x" * 100_000: ("a.com", "/" + "x" * 100_000, None, None),
        "example.net/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = make_df(spark, [*enumerate(cases), *enumerate(cases)], PAGES_SCHEMA)
    result = filter_urls(
        add_conflicting_columns(pages, "host", "verdict", "log_ratio"), URL_RULES
    )
    actual = rows(
        result.selectExpr(
            "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
        )
    )
    assert [row[1:] for row in actual] == [
        case for case in cases.values() for _ in range(2)
    ]
    assert set(rows(result, "verdict")) == {("allow",), ("block",)}
    assert_conflicting_columns_preserved(result)
    assert "Python" not in executed_plan(result)


def test_unmatched_urls_are_classified_by_ngram_models(spark):
    def make_urls(tld, count):
        benign_urls = [
            f"https://fine.{tld}/wiki/{random_text(n, 2).replace(' ', '_')}"
            for n in range(count)
        ]
        return benign_urls, [
            f"http://spam.{tld}/win-{n * 7919}.php?ref={n}" for n in range(count)
        ]

    (allowed, blocked), (unmatched_benign, unmatched_spam) = make_urls(
        "test", 150
    ), make_urls("invalid", 20)
    rules = [Rule("allow", "fine.test"), Rule("block", "spam.test")]
    pages = make_df(
        spark,
        enumerate(allowed + blocked + unmatched_benign + unmatched_spam),
        PAGES_SCHEMA,
    )
    result = filter_urls(pages, rules, order=3).selectExpr(
        "*", "pmod(xxhash64(url), 5) > 0 AS counted"
    )
    rows_by_url = {row["url"]: row for row in records(result)}
    assert [
        rows_by_url[url]["verdict"] for url in unmatched_benign + unmatched_spam
    ] == ["allow"] * 20 + ["block"] * 20
    allow_model, block_model = (
        witten_bell_reference([url for url in urls if rows_by_url[url]["counted"]], 3)
        for urls in (allowed, blocked)
    )
    assert [row["log_ratio"] for row in rows_by_url.values()] == pytest.approx(
        [allow_model(url) - block_model(url) for url in rows_by_url]
    )


def test_handles_insufficient_training_data(spark):
    pages = make_df(spark, enumerate(["http://a.net/", "http://b.com/"]), PAGES_SCHEMA)
    conflicting_rules = [Rule("block", "net"), Rule("allow", "net")]
    assert rows(
        filter_urls(pages, conflicting_rules), "page_id", "allow_probability", "verdict"
    ) == [(0, 0.5, "block"), (1, 0.5, "allow")]
    assert filter_urls(make_df(spark, [], PAGES_SCHEMA), URL_RULES).collect() == []
