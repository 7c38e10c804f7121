"""Tests for column expressions on edge cases, including synthetic malformed values."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql.functions import col, map_from_entries

from forgelens.functions import text, times
from forgelens.functions.cells import split_fields
from forgelens.functions.values import peak_position
from forgelens.sources.scratch import create_small_dataframe
from tests.building import at


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (input, expected) cases."""

    def assert_cases(column_fn, cases, input_type="string"):
        input_df = create_small_dataframe(
            spark, [(value,) for value, _ in cases], f"value {input_type}"
        )
        actual = (
            input_df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()
        )
        assert list(zip((value for value, _ in cases), actual)) == list(cases)

    return assert_cases


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(check):
    valid_cases = [
        ("2012-03-10T22:55:43Z", at("2012-03-10T22:55:43")),
        ("2013-01-01T00:05:00-08:00", at("2013-01-01T08:05:00")),
        ("2012/03/10 22:55:43 -0800", at("2012-03-11T06:55:43")),
        ("2012/02/29 00:00:00 +0530", at("2012-02-28T18:30:00")),
    ]
    invalid_inputs = [
        *(
            "2013-02-30T08:00:00Z",
            "2012-03-10T24:00:00Z",
            "2012-03-10T22:55:60Z",
            "0000-01-01T00:00:00Z",
        ),
        *(
            "2012-03-10T22:55:43",
            "2012-03-10",
            "2012-03-10T22:55:43.5Z",
            "2012-03-10T22:55:43-0800",
        ),
        *("2012-03-10T22:55:43Z\n", " 2012-03-10T22:55:43Z", "unknown", "", None),
    ]
    check(times.parse_time, valid_cases + [(value, None) for value in invalid_inputs])


def test_default_periods_start_on_the_twelfth(check):
    cases = [
        ("2011-02-11T23:59:59.999999", -1),
        ("2011-02-12", 0),
        ("2011-03-11T23:59:59.999999", 0),
    ]
    cases += [
        ("2011-03-12", 1),
        ("2011-12-31", 10),
        ("2012-02-29", 12),
        ("1969-12-31T23:00", -494),
    ]
    check(
        times.Periods().index,
        [(at(timestamp), index) for timestamp, index in cases],
        "timestamp",
    )


def test_periods_handle_month_end_start_date(check):
    cases = [("2011-02-27", 0), ("2011-02-28", 1), ("2011-03-30", 1), ("2011-03-31", 2)]
    check(
        times.Periods("2011-01-31").index,
        [(at(timestamp), index) for timestamp, index in cases],
        "timestamp",
    )


def test_add_months_preserves_time_and_clamps_to_month_end(check):
    cases = [
        (at("2012-01-31T23:30:01"), at("2012-02-29T23:30:01")),
        (at("2012-03-01T01:00"), at("2012-04-01T01:00")),
    ]
    check(lambda timestamp: times.add_months(timestamp, 1), cases, "timestamp")


def test_iso_text(check):
    check(
        times.iso_text,
        [(at("2012-03-01T01:02:03.9"), "2012-03-01T01:02:03Z"), (None, None)],
        "timestamp",
    )


def test_round_duration_rounds_half_away_from_zero(check):
    cases = [
        (450, 0.13),
        (-450, -0.13),
        (449, 0.12),
        (3618, 1.01),
        (18, 0.01),
        (17, 0.0),
        (None, None),
    ]
    check(
        lambda seconds: times.round_duration(seconds * times.SECOND, times.HOUR),
        cases,
        "bigint",
    )


def test_repo_keys(check):
    cases = [
        ("https://api.forge.example/repos/ann/app", "ann/app"),
        ("Ann/ä pp", "Ann/ä pp"),
        ("a/\n", "a/\n"),
    ]
    invalid_inputs = [
        "https://forge.example/ann/app/",
        "https://forge.example//app",
        "app",
        "/",
        "",
        None,
    ]
    check(text.repo_key, cases + [(url, None) for url in invalid_inputs])


def test_url_prefixes_are_removed_in_order(check):
    cases = [(f"{prefix}ann/app", "ann/app") for prefix in text.URL_PREFIXES]
    check(
        text.without_url_prefixes,
        [*cases, ("https://api.forge.example/https://forge.example/repos/a/b", "a/b")],
    )


def test_file_extensions(check):
    cases = [
        ("a/b.py", "py"),
        ("x.tar.gz", "gz"),
        ("a/.b.c", "c"),
        ("READ.ME", "ME"),
        ("a..b", "b"),
    ]
    check(
        text.file_extension,
        cases
        + [
            (name, None)
            for name in (".ignore", "..a", "draft.", "conf.d/run", "", None)
        ],
    )


def test_member_logins(check):
    cases = [
        ("bob", "bob"),
        ("null", "null"),
        ('{"type": "User",\n"login": "b\\u00f6b"}', "böb"),
    ]
    invalid_inputs = [
        '{"login":"bob","type"',
        '{"id":1,"login":""}',
        '{"id":1,"login":null}',
        '{"a":1,"login":"b"} x',
        "a,b",
        "",
    ]
    check(text.member_login, cases + [(member, None) for member in invalid_inputs])


def test_extracts_login_from_stringified_actor(check):
    cases = [
        ("{ id : 1, type : User, login : bob , staff : false }", "bob"),
        ("{ id : 1, type : User }", None),
        (" a:b", " a:b"),
    ]
    check(text.printed_actor_login, cases)


def test_distinct_values_are_concatenated_in_code_point_order(check):
    cases = [
        (["b", "", "b"], "b"),
        (["b", "a", "B"], "Bab"),
        (["nan", None, ""], "nan"),
        ([None, "", None], None),
    ]
    check(
        lambda fields: text.merged(
            text.distinct_non_empty_values([fields[0], fields[1], fields[2]])
        ),
        cases,
        "array<string>",
    )


def test_parse_integer_entries(check):
    cases = [
        (" {} ", []),
        (
            '{"C": 1, "C\\"#": 5000000000,\n"C": -3}',
            [('C"#', 5_000_000_000), ("C", -3)],
        ),
    ]
    invalid_inputs = [
        '{"C": 1',
        '{"C": 1.0}',
        '{"C": "1"}',
        '{"C": null}',
        "{'C': 1}",
        '{"C": 1} x',
        '{"C": 01}',
        "[]",
        "",
        None,
    ]
    check(
        lambda body: map_from_entries(text.parse_integer_entries(body)),
        cases + [(body, None) for body in invalid_inputs],
    )


def test_peak_positions(check):
    cases = [
        ([1, 5, 5], 1),
        ([0, 0], 0),
        ([None, 0], 1),
        ([None], None),
        ([], None),
        (None, None),
    ]
    check(peak_position, cases, "array<bigint>")


def test_split_fields_matches_csv_module(check):
    rng, cases = random.Random(0), []
    for _ in range(3000):
        record = "".join(rng.choices('a ,,""\\', k=rng.randrange(1, 9)))
        try:
            cases.append((record, next(csv.reader([record], strict=True))))
        except csv.Error as error:
            if "end of data" in str(error):
                cases.append((record, None))
    cases += [
        ("", [""]),
        ('"a\n,b",c', ["a\n,b", "c"]),
        ('"' + 'x""' * 50_000 + '"', ['x"' * 50_000]),
    ]
    check(lambda record: split_fields(record, ","), cases)
