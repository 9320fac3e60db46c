"""Format-preserving pseudonymization of PII using a keyed Feistel network.

A value that passes its format's validation is encoded as mixed-radix digits. The network is a permutation of all such
digit strings (Bellare et al., "The FFX Mode of Operation for Format-Preserving Encryption", 2010), so pseudonyms
are deterministic across documents and runs, never collide, and need no lookup table of original values.
Check digits are recomputed, so pseudonyms also pass validation. The same secret reverses the mapping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    floor,
    format_string,
    get,
    left,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.columns import let, unique_column_name
from tillhouse.operators.rows import with_column_no_pushdown

_ROUNDS = 10

# There are 17 * 4297 days from 1900 through 2099.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_DATE_LAYOUTS = {"-": "yyyy-MM-dd", "/": "dd/MM/yyyy", ".": "dd.MM.yyyy"}

Permutation = Callable[[Column, Column], Column]


def feistel(digits: Column, radices: Column, key: str, reverse: bool = False) -> Column:
    """Permute arrays of mixed-radix `digits`. Rounds alternately shift even and odd positions by a hash of the rest."""

    def apply_round(radix_array: Column, state: Column, round_index: Column) -> Column:
        fixed_digits = F.filter(state, lambda _, i: i % 2 != round_index % 2)
        hash_inputs = concat(
            array(round_index, size(state)), radix_array, fixed_digits
        ).cast("array<string>")

        def shift_digit(digest: Column, digit: Column, i: Column) -> Column:
            offset = pmod(xxhash64(digest, i), radix_array[i]).cast("int") * (
                -1 if reverse else 1
            )
            return when(
                i % 2 == round_index % 2, pmod(digit + offset, radix_array[i])
            ).otherwise(digit)

        digest = sha2(concat_ws(",", lit(key), hash_inputs), 256)
        return let(
            digest,
            lambda bound_digest: transform(
                state, lambda digit, i: shift_digit(bound_digest, digit, i)
            ),
        )

    rounds = lit(sorted(range(_ROUNDS), reverse=reverse))
    initial_state = digits.cast("array<int>")
    return let(
        radices,
        lambda radix_array: aggregate(
            rounds, initial_state, lambda state, n: apply_round(radix_array, state, n)
        ),
    )


def _digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace successive matches of `pattern` with `replacements`, preserving the text between them."""
    return _interleave(split(value, pattern), replacements.cast("array<string>"))


def _interleave(gaps: Column, replacements: Column) -> Column:
    return concat_ws(
        "",
        zip_with(
            gaps, replacements, lambda gap, replacement: concat_ws("", gap, replacement)
        ),
    )


def _permute_digits(value: Column, permute: Permutation) -> Column:
    digits = _digits(value)
    return _replace_matches(
        value, r"\d", permute(digits, array_repeat(lit(10), size(digits)))
    )


def _luhn_check_digit(payload: Column) -> Column:
    weighted_digits = transform(
        F.reverse(_digits(payload)), lambda digit, i: digit * (2 - i % 2)
    )
    total = aggregate(
        weighted_digits,
        lit(0),
        lambda acc, term: acc + term - when(term > 9, 9).otherwise(0),
    )
    return pmod(-total, lit(10)).cast("string")


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a card number, preserving the first two digits, which identify the card network."""
    network = left(value, lit(2))
    account = value.substr(lit(3), F.length(value) - 3)
    pseudonym = let(
        concat(network, _permute_digits(account, permute)),
        lambda payload: concat(payload, _luhn_check_digit(payload)),
    )
    return when(value.endswith(_luhn_check_digit(concat(network, account))), pseudonym)


def _iban_check_digits(country: Column, account: Column) -> Column:
    chars = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    numeric_string = concat_ws("", transform(chars, lambda char: conv(char, 36, 10)))
    remainder = aggregate(
        _digits(numeric_string), lit(0), lambda acc, digit: (acc * 10 + digit) % 97
    )
    return format_string("%02d", 98 - remainder)


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    country = left(value, lit(2))
    account = substr(value, lit(5))
    pseudonym = let(
        _permute_digits(account, permute),
        lambda bban: concat(country, _iban_check_digits(country, bban), bban),
    )
    return when(value.substr(3, 2) == _iban_check_digits(country, account), pseudonym)


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a phone number, preserving +1 or a delimited country code so it still matches its national format."""
    country_code = regexp_extract(value, r"^\+(?:\d{1,3}(?!\d)|\d)", 0)
    return concat(
        country_code,
        _permute_digits(substr(value, F.length(country_code) + 1), permute),
    )


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an SSN, excluding numbers that are never issued: all-zero parts, area 666 and areas 900 and above."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(permute(digits, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ipv4(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")
    offsets, radices = (
        transform(octets, lambda octet: element_at(lit(by_width), F.length(octet)))
        for by_width in ([0, 10, 100], [10, 90, 156])
    )
    digits = zip_with(
        octets.cast("array<int>"), offsets, lambda octet, offset: octet - offset
    )
    pseudonym = _replace_matches(
        value,
        r"\d+",
        zip_with(
            permute(digits, radices), offsets, lambda digit, offset: digit + offset
        ),
    )
    return when((array_min(digits) >= 0) & (array_max(digits) < 156), pseudonym)


def _pseudonymize_date(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a date, mapping it to the same replacement date in every supported format."""
    high_radix, low_radix = _DAY_RADICES

    def format_date(permuted: Column) -> Column:
        day = date_add(lit(_FIRST_DAY), permuted[0] * low_radix + permuted[1])
        formatted_dates = (
            when(value.contains(sep), date_format(day, fmt))
            for sep, fmt in _DATE_LAYOUTS.items()
        )
        return coalesce(*formatted_dates)

    def permute_day(day_offset: Column) -> Column:
        permuted = permute(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit([high_radix, low_radix]),
        )
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            let(permuted, format_date),
        )

    iso_date = regexp_replace(value, r"^(\d\d)\D(\d\d)\D(\d{4})$", "$3-$2-$1")
    return let(datediff(iso_date.try_cast("date"), lit(_FIRST_DAY)), permute_day)


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an email address, preserving the top-level domain and each character's class (lower, upper, digit)."""
    pattern = r"[A-Za-z0-9](?=.*\.)"
    codes = transform(
        regexp_extract_all(value, lit(pattern), 0), lambda char: F.ascii(char)
    )
    offsets = transform(
        codes,
        lambda code: coalesce(*(when(code >= offset, offset) for offset in b"aA0")),
    )
    radices = transform(codes, lambda code: when(code < ord("A"), 10).otherwise(26))
    permuted = permute(
        zip_with(codes, offsets, lambda code, offset: code - offset), radices
    )
    return _replace_matches(
        value,
        pattern,
        zip_with(permuted, offsets, lambda digit, offset: F.char(digit + offset)),
    )


class PiiFormat(NamedTuple):
    """A PII type's regex and its pseudonymization function, which returns null for invalid values."""

    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]


# Countries whose IBANs end in a full group of four, keyed by length. Only the length determines where these IBANs end.
_IBAN_COUNTRIES_BY_LENGTH = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_PATTERN = "|".join(
    [
        rf"(?:{countries})\d\d(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    + [r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"]
)
# If five digit groups start with a year, match the last four as the card number.
_CARD_PATTERN = r"\d{13,19}|(?!(?:19|20)\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"

PII_FORMATS = {
    "email": PiiFormat(
        r"[A-Za-z0-9][\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": PiiFormat(rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_PATTERN})", _pseudonymize_iban),
    "card": PiiFormat(_CARD_PATTERN, _pseudonymize_card),
    "ipv4": PiiFormat(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    "ssn": PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": PiiFormat(
        r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}", _pseudonymize_date
    ),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:\)?[ .-]?\(?\d){7,14}",
        _pseudonymize_phone,
    ),
}

# A match must not be part of a longer word or number, except that a time may follow a date.
_ANY_FORMAT_PATTERN = "|".join(
    pii_format.pattern for pii_format in PII_FORMATS.values()
)
_CANDIDATE_PATTERN = rf"(?<![A-Za-z\d])(?<!\d\.)(?:{_ANY_FORMAT_PATTERN})(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"


def pseudonymize(
    docs: DataFrame,
    secret: str,
    text_col: str = "text",
    spans: str = "pii_spans",
    reverse: bool = False,
) -> DataFrame:
    """Pseudonymize valid `PII_FORMATS` matches in `text_col` and record their (kind, start, length) in `spans`.

    Pseudonyms preserve length, and starts are zero-based code point offsets. Matches that fail validation are left
    unchanged. `reverse` restores the originals. No rows are shuffled, added or dropped. Null text stays null and has
    no spans, and an existing `spans` column is overwritten. Keys derived from `secret` appear in query plans and
    event logs, which must be protected like the secret itself.
    """

    def build_replacement(value: Column) -> Column:
        def add_format_case(fallback: Column, kind: str) -> Column:
            key = hashlib.sha256(f"{kind}:{secret}".encode()).hexdigest()
            pseudonym = PII_FORMATS[kind].pseudonym(
                value, partial(feistel, key=key, reverse=reverse)
            )
            replacement = struct(
                lit(kind).alias("kind"), value.alias("old"), pseudonym.alias("new")
            )
            return when(
                value.rlike(f"^(?:{PII_FORMATS[kind].pattern})$"), replacement
            ).otherwise(fallback)

        return reduce(add_format_case, reversed(PII_FORMATS), lit(None))

    original = col(text_col)
    temp_col = unique_column_name(docs, "candidates")
    matches = regexp_extract_all(original, lit(_CANDIDATE_PATTERN), 0)
    gaps = split(original, _CANDIDATE_PATTERN)
    candidates = struct(
        transform(matches, build_replacement).alias("values"), gaps.alias("gaps")
    )
    scan_result = when(original.rlike(r"[\d@]"), candidates)
    matches = col(f"{temp_col}.values")
    gaps = col(f"{temp_col}.gaps")
    replacements = transform(matches, lambda value: coalesce(value.new, value.old))
    new_text = when(gaps.isNotNull(), _interleave(gaps, replacements)).otherwise(
        original
    )
    pii_spans = coalesce(_locate_spans(matches, gaps), array())
    return (
        with_column_no_pushdown(docs, temp_col, scan_result)
        .withColumns({text_col: new_text, spans: pii_spans})
        .drop(temp_col)
    )


def _locate_spans(matches: Column, gaps: Column) -> Column:
    """Return the spans of replaced values. End offsets use a log-step prefix sum to stay cheap for long arrays."""
    lengths = transform(
        matches, lambda value, i: F.length(gaps[i]) + F.length(value.old)
    )
    strides = F.filter(
        lit([1 << power for power in range(30)]), lambda stride: stride < size(matches)
    )

    def prefix_sum_step(sums: Column, stride: Column) -> Column:
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    def build_span(value: Column, end: Column) -> Column:
        length = F.length(value.new)
        span = struct(
            value.kind.alias("kind"),
            (end - length).alias("start"),
            length.alias("length"),
        )
        return when(length > 0, span)

    return array_compact(
        zip_with(matches, aggregate(strides, lengths, prefix_sum_step), build_span)
    )
