"""Test license scanning against brute-force template matching. The copyright holders are fictional."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import regex

from forgelens.llm import licenses, queries
from forgelens.llm.license_templates import (
    MENTION,
    TEMPLATES,
    TEXT,
    PLACEHOLDER_PATTERN,
    Template,
)
from forgelens.llm.licenses import (
    DRIFT_WORDS,
    SHORT_SHINGLES,
    SLACK_RATIO,
    scan_licenses,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, read_text_rows

COPYRIGHT_HOLDER = "the Trustees of the Quillworth Institute of Applied Tinkering"
FULL_LICENSE_TEXTS = {
    template.license: re.sub("<<holders?>>", COPYRIGHT_HOLDER, template.text)
    for template in TEMPLATES
    if template.kind == TEXT
}


def get_shingles(text, word_pattern=r"[\p{L}\p{N}]+"):
    words = regex.findall(word_pattern, (text or "").lower())
    return list(map(" ".join, zip(words, words[1:], words[2:])))


TEMPLATE_SHINGLES = [
    get_shingles(template.text, rf"{PLACEHOLDER_PATTERN}|[\p{{L}}\p{{N}}]+")
    for template in TEMPLATES
]
FIXED_SHINGLE_COUNTS = [
    Counter(shingle for shingle in shingles if "<<" not in shingle)
    for shingles in TEMPLATE_SHINGLES
]
SHINGLE_INDEX = defaultdict(list)
for number, wording in enumerate(TEMPLATE_SHINGLES):
    for place, shingle in enumerate(wording):
        SHINGLE_INDEX[shingle].append((number, place))


def brute_force_matches(text):
    hits_by_template = defaultdict(list)
    candidates = []
    for position, shingle in enumerate(get_shingles(text)):
        for template_id, template_pos in SHINGLE_INDEX.get(shingle, ()):
            hits_by_template[template_id].append(
                (
                    position,
                    template_pos,
                    FIXED_SHINGLE_COUNTS[template_id][shingle] == 1,
                )
            )
    for template_id, hits in hits_by_template.items():
        n_shingles, n_words, (name, _, kind) = (
            FIXED_SHINGLE_COUNTS[template_id].total(),
            len(TEMPLATE_SHINGLES[template_id]) + 2,
            TEMPLATES[template_id],
        )
        tolerance, min_containment = (
            (1, 1)
            if n_shingles < SHORT_SHINGLES
            else (math.ceil(n_words * SLACK_RATIO), 0.8)
        )
        for band_start in {
            ((doc_pos - template_pos) // tolerance - shift) * tolerance
            for doc_pos, template_pos, _ in hits
            for shift in (0, 1)
        }:
            band_hits = [
                hit
                for hit in hits
                if band_start <= hit[0] - hit[1] < band_start + 2 * tolerance
            ]
            if (
                n_matched := len({template_pos for _, template_pos, _ in band_hits})
            ) / n_shingles >= min_containment:
                offset = math.floor(
                    fmean(
                        doc_pos - template_pos
                        for doc_pos, template_pos, is_unique in band_hits
                        if is_unique
                    )
                )
                span = max(band_hits[0][0], offset - DRIFT_WORDS), min(
                    band_hits[-1][0] + 3, offset + n_words + DRIFT_WORDS
                )
                candidates.append(
                    (
                        (2 * n_matched - n_shingles, -template_id, -band_start),
                        (*span, name, kind, n_matched / n_shingles),
                    )
                )
    return sorted(
        match
        for score, match in candidates
        if not any(
            other_score > score and other[0] < (match[0] + match[1]) / 2 < other[1]
            for other_score, other in candidates
        )
    )


def assert_matches_brute_force(result_df, rows):
    actual = [
        (doc_id, [tuple(match.values()) for match in matches])
        for doc_id, matches in collect_sorted_rows(result_df)
    ]
    assert_same_rows(
        actual, [(doc_id, brute_force_matches(text)) for doc_id, text in rows]
    )


def perturb_text(rng, text, edit_rate):
    """Replace each word, with probability ``edit_rate``, by zero to two random words."""
    return " ".join(
        word if rng.random() > edit_rate else prose(rng, rng.randrange(3))
        for word in text.split()
    )


def test_each_template_matches_only_its_own_license(spark):
    rng, rows, expected = random.Random(3), [], []
    for doc_id, (name, text, kind) in enumerate(TEMPLATES):
        license_text = FULL_LICENSE_TEXTS[name] if kind == TEXT else text.upper()
        rows.append(
            (
                doc_id,
                f"{prose(rng, doc_id % 19)} {license_text}\n{prose(rng, doc_id % 3 * 40)}",
            )
        )
        expected.append(
            (doc_id, [], [name]) if kind == MENTION else (doc_id, [name], [])
        )
    assert_same_rows(
        scan_licenses(documents(spark, rows)).select("doc_id", "licenses", "mentions"),
        expected,
    )


def test_multiple_licenses_in_a_document_are_matched_independently(spark):
    license_groups = [
        ["BSD-2-Clause", "BSD-3-Clause"],
        ["BSD-4-Clause", "BSD-2-Clause", "MIT", "BSD-2-Clause"],
        ["GPL-2.0", "LGPL-2.1"],
        ["ISC", "0BSD"],
        ["MPL-2.0", "GFDL-1.3", "GFDL-1.2"],
    ]
    texts = [
        "\n".join(
            [*map(FULL_LICENSE_TEXTS.get, names), "Unlike the Apache License 2.0"]
        )
        for names in license_groups
    ]
    result_df = scan_licenses(documents(spark, list(enumerate(texts))))
    expected = [
        (doc_id, [*names, "Apache-2.0"], sorted(set(names)), ["Apache-2.0"])
        for doc_id, names in enumerate(license_groups)
    ]
    assert (
        collect_sorted_rows(
            result_df.select("doc_id", "matches.license", "licenses", "mentions")
        )
        == expected
    )


def test_recall_on_edited_texts(spark):
    rng = random.Random(5)
    names = sorted(FULL_LICENSE_TEXTS) * 5
    rows = [
        (doc_id, perturb_text(rng, FULL_LICENSE_TEXTS[name], 0.03))
        for doc_id, name in enumerate(names)
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, rows)).select("doc_id", "licenses")
    )
    assert sum(
        detected == [names[doc_id]] for doc_id, detected in actual
    ) >= 0.97 * len(names)


def test_near_threshold_texts_and_edge_cases_match_brute_force(spark, as_if_large):
    rng = random.Random(4)
    rows = make_edge_case_rows()
    for doc_id, full_text in enumerate([*FULL_LICENSE_TEXTS.values()] * 3):
        combined_text = " ".join(
            [
                full_text,
                *(
                    template.text
                    for template in rng.sample(TEMPLATES[len(FULL_LICENSE_TEXTS) :], 6)
                ),
            ]
        )
        rows.append(
            (
                doc_id,
                f"{prose(rng, 30)} {perturb_text(rng, combined_text, 0.07)} {prose(rng, 5)}",
            )
        )
    rows += [
        (None, "All rights reserved"),
        (500, f"{prose(rng, 100_000)} All rights reserved"),
        rows[-1],
    ]
    assert_matches_brute_force(
        scan_licenses(documents(spark, rows)).select("doc_id", "matches"), rows
    )


def test_custom_templates_report_matched_span(spark):
    templates = [
        Template("house", "for the house only, thanks"),
        Template("too short", "no copies"),
    ]
    docs_df = documents(
        spark,
        [(1, "a b c d e f g h i j k l m n o no copies For the house ONLY; thanks")],
    )
    match = {
        "start": 17,
        "end": 22,
        "license": "house",
        "kind": TEXT,
        "containment": 1.0,
    }
    assert collect_sorted_rows(
        scan_licenses(docs_df, templates).select("has_license", "matches")
    ) == [(True, [match])]
    assert scan_licenses(documents(spark, []), templates).count() == 0


def test_sample_data_is_scanned_without_python_udfs(spark, sample_dir, monkeypatch):
    intermediate_dfs = []
    materialize = licenses.materialize
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda df: intermediate_dfs.append(df) or materialize(df),
    )
    result_df = queries.document_licenses(spark, sample_dir)
    assert (
        len(
            {
                match[2]
                for _, text in read_text_rows(sample_dir)
                for match in brute_force_matches(text)
            }
        )
        == 5
    )
    assert_matches_brute_force(
        result_df.select("doc_id", "matches"), read_text_rows(sample_dir)
    )
    for step_df in (*intermediate_dfs, result_df):
        assert not re.search(
            "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop",
            step_df._jdf.queryExecution().toString(),
        )
