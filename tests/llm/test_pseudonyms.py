"""Tests for Feistel-based pseudonymization. All numbers, addresses and secrets are synthetic."""

from __future__ import annotations

import random
import re
from contextlib import suppress
from datetime import datetime
from ipaddress import ip_address

import pytest

from forgelens.llm import queries
from forgelens.llm.feistel import Permutation
from forgelens.llm.pseudonyms import pseudonymize
from tests.comparing import (
    assert_same_rows,
    collect_records_by_key,
    collect_sorted_rows,
)
from tests.llm.corpora import documents, make_edge_case_rows, read_text_rows

SECRET = "made-up test secret"

VALID_IDENTIFIERS = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("phone", "+1 (212) 555-0123"),
    ("phone", "212-555-0123"),
    ("phone", "+49 30 1234567"),
    ("ssn", "078-05-1120"),
    ("ip", "192.0.2.17"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("date", "02/29/1984"),
    ("date", "29 February 1984"),
    ("date", "February 29, 1984"),
    ("email", "Ann.Lee+7@mail.example.com"),
]
ADDITIONAL_IDENTIFIERS = [
    ("iban", "BE68 5390 0754 7034"),
    ("iban", "NO9386011117947"),
    ("phone", "212 555 0123"),
    ("phone", "+12125550123"),
    ("phone", "+33 1 23 45 67 89"),
    ("phone", "+44 (0)20 7946 0958"),
    ("date", "Feb 29, 1984"),
    ("date", "29 Feb 1984"),
    ("date", "29-02-1984"),
    ("ip", "2001:db8::8a2e:370:7334"),
    ("ip", "2001:0DB8:0:0:0:8A2E:0370:7334"),
    ("email", "иван@example.com"),
    ("email", "Zoë.李@example.org"),
]
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 01",
    "666-12-3456",
    "192.0.2.256",
    "192.0.02.1",
    "1.2.3.4.5",
    "1983-02-29",
    "1492-10-12",
    "+49 30",
    "ab4111111111111111cd",
    "0.4111111111111111",
    "version 2.0 of 1999 at @home",
]


def run_pseudonymization(spark, texts, secret=SECRET, undo=False):
    rows = collect_records_by_key(
        pseudonymize(documents(spark, list(enumerate(texts))), secret, undo), "doc_id"
    )
    return [rows[doc_id] for doc_id in range(len(texts))]


def classify_value(value):
    """Return the PII type matching the entire string, or None, without using the library under test."""
    digits = re.sub(r"\D", "", value)
    compact = value.replace(" ", "")
    with suppress(ValueError):
        return ip_address(value) and "ip"
    for date_format in (
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d-%m-%Y",
        "%d %B %Y",
        "%B %d, %Y",
        "%d %b %Y",
        "%b %d, %Y",
    ):
        with suppress(ValueError):
            if (
                5 <= len(digits) <= 8
                and 1900 <= datetime.strptime(value, date_format).year < 2100
            ):
                return "date"
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(digits[::-1])
    )
    rules = {
        "email": re.fullmatch(r"[\w.+]+@[\w.]+", value),
        "ssn": re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value),
        "card": re.fullmatch(r"\d{4}([ -]?\d{4,6}){2,3}", value)
        and len(digits) in (15, 16)
        and luhn_sum % 10 == 0,
        "phone": re.fullmatch(r"(\+1 ?)?\(?([2-9](?!11)\d\d\)?[ -]?){2}\d{4}", value)
        or re.fullmatch(r"\+(33[1-9]\d{8}|44\(0\)[1-9]\d{9}|49[1-9]\d{8})", compact),
        "iban": re.fullmatch(
            r"(BE\d{14}|NO\d{13}|DE\d{20}|GB\d\d[A-Z]{4}\d{14})", compact
        )
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1,
    }
    return next((kind for kind, matched in rules.items() if matched), None)


def find_valid_values(text):
    """Find PII spans by scanning word sequences from left to right, preferring the longest match."""
    words, spans = list(re.finditer(r"\S+", text)), []
    while words:
        candidates = ((words[0].start(), last.end()) for last in words[5::-1])
        start, end = next(
            (span for span in candidates if classify_value(text[slice(*span)])),
            (None, words[0].end()),
        )
        if start is not None:
            spans.append(
                {"kind": classify_value(text[start:end]), "start": start, "end": end}
            )
        words = [word for word in words if word.start() > end]
    return spans


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1013])
def test_permutation_is_bijective_with_no_fixed_points(size):
    outputs = [
        Permutation(b"k").of_number(value, size, "test") for value in range(size)
    ]
    assert sorted(outputs) == list(range(size))
    assert size == 1 or all(output != value for value, output in enumerate(outputs))
    assert [
        Permutation(b"k", -1).of_number(output, size, "test") for output in outputs
    ] == list(range(size))


def test_pseudonymization_preserves_format_and_is_reversible(spark):
    texts = [f"é\nsee {value}, then." for _, value in VALID_IDENTIFIERS]
    rows = run_pseudonymization(spark, texts)
    for (kind, value), text, row in zip(VALID_IDENTIFIERS, texts, rows):
        assert row["pii_spans"] == [{"kind": kind, "start": 6, "end": 6 + len(value)}]
        assert value not in row["text"]
        if "February" not in value:
            assert re.sub("[0-9a-zA-Z]", "x", row["text"]) == re.sub(
                "[0-9a-zA-Z]", "x", text
            )
    assert [
        row["text"]
        for row in run_pseudonymization(spark, [row["text"] for row in rows], undo=True)
    ] == texts


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    pseudonyms = [
        row["text"]
        for row in run_pseudonymization(
            spark, [value for _, value in VALID_IDENTIFIERS]
        )
    ]
    assert pseudonyms[0] == pseudonyms[1].replace(" ", "")
    assert re.sub(r"\D", "", pseudonyms[5]) == "1" + pseudonyms[6].replace("-", "")
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
    assert (
        len(
            {
                datetime.strptime(pseudonym, date_format)
                for pseudonym, date_format in zip(pseudonyms[10:], date_formats)
            }
        )
        == 1
    )
    assert pseudonyms[-1].endswith("@mail.example.com")
    assert (
        run_pseudonymization(spark, [VALID_IDENTIFIERS[0][1]], secret="another")[0][
            "text"
        ]
        != pseudonyms[0]
    )


def test_pseudonyms_are_valid_and_independent_of_context(spark):
    rng = random.Random(2)
    values = [value for _, value in VALID_IDENTIFIERS + ADDITIONAL_IDENTIFIERS]
    pseudonyms = {
        value: row["text"]
        for value, row in zip(values, run_pseudonymization(spark, values))
    }
    assert [classify_value(pseudonym) for pseudonym in pseudonyms.values()] == [
        kind for kind, _ in VALID_IDENTIFIERS + ADDITIONAL_IDENTIFIERS
    ]
    assert not set(pseudonyms.values()) & set(values)
    assert ip_address(pseudonyms[ADDITIONAL_IDENTIFIERS[9][1]]) == ip_address(
        pseudonyms[ADDITIONAL_IDENTIFIERS[10][1]]
    )

    fillers = [
        "100 EUR",
        "24 hours",
        "7 days",
        "2020 was",
        "EURO or",
        "and\n",
        "(see",
        "é",
    ]
    triples = (rng.sample(values, 3) for _ in range(150))
    cases = [
        [part for value in triple for part in (value, rng.choice(fillers))]
        for triple in triples
    ]
    cases += [
        [value, filler]
        for value in ("BE68 5390 0754 7034", "+49 30 1234567")
        for filler in fillers
    ]
    for parts, row in zip(
        cases, run_pseudonymization(spark, [" ".join(parts) for parts in cases])
    ):
        assert row["pii_spans"] == find_valid_values(" ".join(parts))
        assert row["text"] == " ".join(pseudonyms.get(part, part) for part in parts)


def test_north_american_phone_pseudonyms_are_unique_and_valid(spark):
    pseudonyms = {
        row["text"]
        for row in run_pseudonymization(
            spark, [f"212-555-{line:04}" for line in range(1000)]
        )
    }
    assert len(pseudonyms) == 1000 and {
        classify_value(pseudonym) for pseudonym in pseudonyms
    } == {"phone"}


def test_pii_protected_flag_requires_session_secret(spark, tiny_dir):
    def collect_flags():
        return collect_sorted_rows(
            queries.pseudonymized_documents(spark, tiny_dir)
            .select("pii_protected")
            .distinct()
        )

    assert collect_flags() == [(False,)]
    spark.conf.set(queries.SECRET_CONFIG_KEY, SECRET)
    try:
        assert collect_flags() == [(True,)]
    finally:
        spark.conf.unset(queries.SECRET_CONFIG_KEY)


def test_adjacent_values_are_detected_separately(spark):
    (row,) = run_pseudonymization(
        spark,
        [
            "+1 (212) 555-0123 4111111111111111 192.0.2.17 1984-02-29T10:00 a@example.com"
        ],
    )
    assert [span["kind"] for span in row["pii_spans"]] == [
        "phone",
        "card",
        "ip",
        "date",
        "email",
    ]


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    docs = documents(
        spark,
        [
            *enumerate(
                [*INVALID_IDENTIFIERS, "7" * 50_000, "1." * 20_000, "a@" * 20_000]
            ),
            *make_edge_case_rows(),
        ],
    )
    result = pseudonymize(docs, SECRET)
    assert_same_rows(result.drop("pii_spans"), docs)
    assert result.filter("size(pii_spans) = 0").count() == docs.count()
    assert pseudonymize(documents(spark, []), SECRET).count() == 0


def test_replaces_contact_details_and_round_trips_sample_documents(spark, sample_dir):
    result = queries.pseudonymized_documents(spark, sample_dir)
    texts = dict(collect_sorted_rows(result.select("doc_id", "text")))
    contact_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    contacts = [
        (doc_id, value)
        for doc_id, text in read_text_rows(sample_dir)
        for value in contact_pattern.findall(text)
    ]
    assert contacts and not [
        value for doc_id, value in contacts if value in texts[doc_id]
    ]
    restored = pseudonymize(result, queries.DEMO_SECRET, undo=True)
    assert_same_rows(restored.select("doc_id", "text"), read_text_rows(sample_dir))
