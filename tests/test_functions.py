"""Tests for parsing timestamps, numbers and JSON from untrusted text. The malformed inputs are synthetic."""

import json
import re
from datetime import UTC, date, datetime
from random import Random

from pyspark.sql.functions import col, isnotnull, timestamp_micros, transform

from tests.comparing import records, rows
from tillhouse.functions import json_text, numbers, times
from tillhouse.operators.rows import create_literal_df


def assert_parses(spark, parse, cases):
    input_df = create_literal_df(
        spark, [{"text": text} for text in cases], "text string"
    )
    actual = records(input_df.withColumn("value", parse(col("text"))))
    assert {record["text"]: record["value"] for record in actual} == cases


def test_parse_time_accepts_all_supported_formats(spark):
    noon = datetime(2026, 6, 1, 12)
    noon_inputs = (
        "2026-06-01T12:00:00Z",
        "2026-06-01 12:00:00",
        "2026-06-01T12:00:00.9999999999Z",
        "2026-06-01T09:00:00-03:00",
        "2026-06-02 01:45:00.5+13:45",
        "  01/06/2026 12:00:00 ",
    )
    other_cases = {
        "2026-06-01": datetime(2026, 6, 1),
        "1969-12-31T23:59:59.9Z": datetime(1969, 12, 31, 23, 59, 59),
    }
    assert_parses(
        spark, times.parse_time, dict.fromkeys(noon_inputs, noon) | other_cases
    )


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_inputs = (
        *(
            None,
            "",
            "now",
            "2026",
            "2026-6-1",
            "2026-02-29",
            "0000-01-01",
            "01/06/2026",
            "31/04/2026 10:00:00",
        ),
        *(
            "2026-06-01T",
            "2026-06-01Z",
            "2026-06-01T12:00",
            "2026-06-01T24:00:00",
            "2026-06-01T12:00:60",
        ),
        *(
            "2026-06-01  12:00:00",
            "2026-06-01T12:00:00+03",
            "2026-06-01\n",
            "\t2026-06-01",
            "٢٠٢٦-06-01",
        ),
    )
    assert_parses(spark, times.parse_time, dict.fromkeys(invalid_inputs))


def test_date_parsers_require_exact_format(spark):
    invalid_compact = dict.fromkeys(
        (
            "20260229",
            "2026061",
            "202606011",
            "2026-06-01",
            " 20260601",
            "00000101",
            None,
        )
    )
    assert_parses(
        spark,
        times.parse_compact_date,
        invalid_compact | {"20240229": date(2024, 2, 29)},
    )
    invalid_iso = dict.fromkeys(
        ("1950-1-1", "1950-01-01T00:00:00", " 1950-01-01", "1950")
    )
    assert_parses(
        spark, times.parse_iso_date, invalid_iso | {"1950-01-01": date(1950, 1, 1)}
    )


def test_timestamps_are_floored_to_seconds_and_days_in_utc(spark):
    def to_micros(text):
        return text.cast("bigint")

    timestamp_cases = {
        "-1": datetime(1969, 12, 31, 23, 59, 59),
        "1999999": datetime(1970, 1, 1, 0, 0, 1),
    }
    assert_parses(
        spark,
        lambda text: times.micros_to_truncated_timestamp(to_micros(text)),
        timestamp_cases,
    )
    date_cases = {
        "-1": date(1969, 12, 31),
        "86399999999": date(1970, 1, 1),
        "86400000000": date(1970, 1, 2),
    }
    assert_parses(
        spark,
        lambda text: times.utc_date(timestamp_micros(to_micros(text))),
        date_cases,
    )


def test_parses_numbers_and_booleans(spark):
    invalid_cases = dict.fromkeys(
        ("12,50", "two", "", "NaN", "Infinity", "1d", "0x10", "true", None)
    )
    assert_parses(
        spark,
        numbers.to_number,
        invalid_cases | {"12.50": 12.5, "-.5": -0.5, "1e2": 100.0},
    )
    assert_parses(
        spark,
        numbers.to_whole_number,
        {"2.9": 2, "-2.9": -2, "1e30": None, "9007199254740993": 2**53 + 1},
    )
    assert_parses(
        spark,
        numbers.to_plain_int,
        {"+7": 7, "-007": -7, " 7": None, "7.0": None, "2147483648": None},
    )
    assert_parses(
        spark, numbers.to_integer, {"20": 20, "-20.00": -20, "2.5": None, ".0": None}
    )
    assert_parses(
        spark, numbers.to_flag, {"true": True, "false": False, "yes": None, "1": None}
    )


def test_rates_round_the_exact_quotient_half_up(spark):
    pairs = [(1, 32), (3, 20000), (57, 800), (2, 3), (5, 0), (10**17, 3 * 10**17)]
    counts_df = create_literal_df(
        spark, [{"a": a, "b": b} for a, b in pairs], "a bigint, b bigint"
    )
    expected = [
        (a, b, (20000 * a + b) // (2 * b) / 10000 if b else None) for a, b in pairs
    ]
    assert rows(counts_df.withColumn("rate", numbers.rounded_rate("a", "b"))) == sorted(
        expected
    )


def test_json_length_is_zero_unless_input_is_a_single_valid_array(spark):
    invalid = (
        None,
        "",
        " ",
        "null",
        "{}",
        '"[1]"',
        "[1",
        "[1,]",
        "[1]]",
        "[1],[2]",
        "[1] x",
        "['a']",
        "[NaN]",
        "[1]]}",
    )
    expected_lengths = dict.fromkeys(invalid, 0) | {" [1, null, [2, 3], {}]\n": 4}
    assert_parses(spark, lambda _: json_text.json_length("text"), expected_lengths)


def test_invalid_json_element_or_field_does_not_affect_others(spark):
    json_text.allow_duplicate_json_keys(spark)
    text = '[{"a": 7, "A": 8}, 3, "{\\"a\\": 1}", {"a": "x", "b": 1, "b": 2}, {"A": 9}, {"a": "\\u00e9"}]'
    field_a = json_text.json_elements("text", "struct<a:string>")["a"]
    assert_parses(spark, lambda _: field_a, {text: ["7", None, None, "x", None, "é"]})


def test_parse_json_rejects_injection_into_wrapper(spark):
    injection_suffixes = [
        '],"items":[{"item_id":"x"}',
        '],"closed":true} junk',
        ',"more":{}',
        '},"members":{"a":{}',
        '},"z":{"a":1',
        "}}",
    ]
    cases = {'{"event_name":"a"}' + suffix: None for suffix in injection_suffixes} | {
        ' {"event_name":"a"}\n': "a"
    }
    json_text.allow_duplicate_json_keys(spark)
    assert_parses(
        spark,
        lambda _: json_text.parse_json("text", "struct<event_name:string>")[
            "event_name"
        ],
        cases,
    )


def test_number_in_string_field_parses_consistently_regardless_of_other_elements(spark):
    number_cases = {
        "12345678.5": "12345678.5",
        "42.0": "42",
        "1.50": "1.5",
        "0.00025": "0.00025",
        "-7": "-7",
    }
    number_cases["0.12345678901234567891"] = "0.12345678901234567891"
    cases = {
        f'[{{"a": {number} }}{suffix}]': text
        for number, text in number_cases.items()
        for suffix in ("", ", 7")
    }
    assert_parses(
        spark,
        lambda _: json_text.json_elements("text", "struct<a:string>")[0]["a"],
        cases,
    )


def mutate_strings(originals, alphabet, count=4000):
    """Return random variants of `originals` with up to three characters deleted, inserted or replaced."""
    rng = Random(11)
    variants = set()
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(("", rng.choice(alphabet)))
                + text[position + rng.randint(0, 1) :]
            )
        variants.add(text)
    return variants


def test_fuzzed_json_parsing_matches_python(spark):
    def expected_has_a(text):
        try:
            value = json.loads(text)
        except ValueError:
            return []
        elements = value if isinstance(value, list) else []
        return [
            element.get("a") is not None if isinstance(element, dict) else False
            for element in elements
        ]

    json_text.allow_duplicate_json_keys(spark)
    inputs = mutate_strings(
        ['[{"a":"x","b":[1,{"a":2}]},{"a":-1.5e3}]', '[1,{"a":true},[],"a"]', "[{}]"],
        '[]{},:"\\ 0a',
    )
    has_a = transform(
        json_text.json_elements("text", "struct<a:string>")["a"], isnotnull
    )
    assert_parses(
        spark, lambda _: has_a, {text: expected_has_a(text) for text in inputs}
    )


def test_fuzzed_timestamp_parsing_matches_python(spark):
    def parse_with_python(text):
        text = re.sub(
            r"^(\d\d)/(\d\d)/(\d{4})( \d\d:\d\d:\d\d)$", r"\3-\2-\1\4", text.strip()
        )
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?", text
        ):
            return None
        try:
            parsed = datetime.fromisoformat(text)
        except ValueError:
            return None
        return (parsed.astimezone(UTC) if parsed.tzinfo else parsed).replace(
            tzinfo=None, microsecond=0
        )

    originals = [
        "2024-02-29T23:59:59.5Z",
        "2026-06-30 00:10:00-03:30",
        "31/12/1999 12:00:00",
        "2026-01-01",
    ]
    inputs = mutate_strings(originals, "0123456789 -:+TZ.")
    assert_parses(
        spark, times.parse_time, {text: parse_with_python(text) for text in inputs}
    )
