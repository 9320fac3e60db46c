"""Pseudonymization is reversible and preserves format, validity and linkability. All PII here is synthetic."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import executed_plan, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_df,
    make_docs_df,
)
from tillhouse.llm import queries
from tillhouse.llm.pseudonyms import feistel, pseudonymize

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "192.0.2.45": "ipv4",
    "1984-02-29": "date",
    "29/02/1984": "date",
    "29.02.1984": "date",
    "Ann.Lee7@mail.example.org": "email",
    "ann.lee7@mail.example.org": "email",
}
NON_PII_TEXT = "4111111111111112, 999.1.2.3, 1.2.3.4.5, 01.2.3.4, 1983-02-29, 666-12-3456, DE00370400440532013000, v4.0 a@b"


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def pseudonymize_texts(spark, texts, secret="test", reverse=False):
    return [
        text
        for _, text in rows(
            pseudonymize(make_docs_df(spark, texts), secret, reverse=reverse),
            "doc_id",
            "text",
        )
    ]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(zip(PII_SAMPLES, pseudonymize_texts(spark, PII_SAMPLES), strict=True))


def test_feistel_is_an_invertible_permutation(spark):
    domain = [list(digits) for digits in product(range(7), range(10), range(3))]
    digits_df = make_df(spark, [(digits,) for digits in domain], "digits array<int>")
    permuted_df = digits_df.withColumn(
        "new", feistel(col("digits"), lit([7, 10, 3]), "key")
    )
    actual = rows(
        permuted_df.withColumn(
            "back", feistel(col("new"), lit([7, 10, 3]), "key", reverse=True)
        )
    )
    assert (
        sorted(permuted for _, permuted, _ in actual)
        == domain
        == [restored for _, _, restored in actual]
    )
    assert sum(original == permuted for original, permuted, _ in actual) < 6


def test_pseudonyms_preserve_format_and_validity(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
        if PII_SAMPLES[value] == "card":
            assert passes_luhn(pseudonym)
        if PII_SAMPLES[value] == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
    ipaddress.ip_address(pseudonyms["192.0.2.45"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202-555-0143"
    ].replace("-", "")
    assert datetime.strptime(
        pseudonyms["29/02/1984"], "%d/%m/%Y"
    ) == datetime.fromisoformat(pseudonyms["1984-02-29"])
    assert (
        pseudonyms["Ann.Lee7@mail.example.org"].lower()
        == pseudonyms["ann.lee7@mail.example.org"]
    )


def test_replaces_pii_in_free_text_and_ignores_near_matches(spark, pseudonyms):
    text = f"😀 {NON_PII_TEXT} ({'), ('.join(PII_SAMPLES)})."
    result = pseudonymize(make_docs_df(spark, [text]), "test")
    (row,) = result.collect()
    assert row.text == f"😀 {NON_PII_TEXT} ({'), ('.join(pseudonyms.values())})."
    assert {
        text[start : start + length]: pii_type
        for pii_type, start, length in row.pii_spans
    } == PII_SAMPLES
    assert pseudonymize_texts(spark, [row.text], reverse=True) == [text]
    assert pseudonymize_texts(spark, [text], "another secret") != [row.text]
    assert not re.search("Python|Exchange", executed_plan(result))


def test_adjacent_values_are_pseudonymized_independently(spark, pseudonyms):
    values = [
        "4111111111111111",
        "+1 (202) 555-0143",
        "192.0.2.45",
        "1984-02-29",
        "ann.lee7@mail.example.org",
    ]
    pairs = [*product(values, repeat=2), ("+44 20 7946 0958", "4111 1111 1111 1111")]
    assert pseudonymize_texts(spark, map(" ".join, pairs)) == [
        f"{pseudonyms[a]} {pseudonyms[b]}" for a, b in pairs
    ]


def test_detects_cards_and_ibans_when_adjacent_token_resembles_extra_group(spark):
    cards = ["4111 1111 1111 1111", "2221-0000-0000-0009"]
    ibans = [
        "BE68 5390 0754 7034",
        "AT61 1904 3002 3457 3201",
        "ES91 2100 0418 4502 0005 1332",
    ]
    values = cards + ibans
    templates = ["{}", "since 2019 {}", "{} 2024", "{} 100 EUR", "{} SEPA"]
    texts = [template.format(value) for template in templates for value in values]
    actual = pseudonymize_texts(spark, texts)
    standalone_pseudonyms = actual[: len(values)]
    assert set(standalone_pseudonyms).isdisjoint(values)
    assert actual == [
        template.format(pseudonym)
        for template in templates
        for pseudonym in standalone_pseudonyms
    ]
    assert pseudonymize_texts(spark, actual, reverse=True) == texts


def test_random_values_round_trip(spark):
    randrange = random.Random(0).randrange
    texts = [
        f"{ipaddress.ip_address(randrange(2**32))} on {date(1900, 1, 1) + timedelta(randrange(73049))}T08:00 "
        f"by {randrange(10**16):016d}, {randrange(1000):03d}-{randrange(100):02d}-{randrange(10000):04d}"
        for _ in range(500)
    ]
    assert (
        pseudonymize_texts(spark, pseudonymize_texts(spark, texts), reverse=True)
        == texts
    )


def test_handles_edge_case_rows(spark, pseudonyms):
    ip = "192.0.2.45"
    pseudonym = pseudonyms["192.0.2.45"]
    docs = make_df(
        spark,
        [
            (None, ip),
            (1, None),
            (2, ""),
            (3, ip),
            (3, ip),
            (4, f"{'x' * 99} {ip} " * 5000),
        ],
    )
    result = pseudonymize(add_conflicting_columns(docs, "pii_spans"), "test")
    expected = [
        (None, pseudonym, 1),
        (1, None, 0),
        (2, "", 0),
        (3, pseudonym, 1),
        (3, pseudonym, 1),
        (4, f"{'x' * 99} {pseudonym} " * 5000, 5000),
    ]
    assert rows(result.selectExpr("doc_id", "text", "size(pii_spans)")) == expected
    assert_conflicting_columns_preserved(result)
    assert pseudonymize_texts(spark, []) == []


def test_replaces_pii_in_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    pii_pattern = r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    before = rows(queries.table(spark, data_dir, "documents"), "doc_id", "text")
    after = rows(queries.pseudonymized_documents(spark, data_dir), "doc_id", "text")
    for (_, original), (_, pseudonymized) in zip(before, after, strict=True):
        pii_values = re.findall(pii_pattern, original) + list(
            filter(passes_luhn, re.findall(r"\b\d{16}\b", original))
        )
        assert not any(value in pseudonymized for value in pii_values) and (
            pii_values or original == pseudonymized
        )
