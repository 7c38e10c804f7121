"""Test the wavelet matrix and the fill-in-the-middle (FIM) transform against naive reference implementations."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.llm import queries
from forgelens.llm.infilling import Sentinels, fill_in_middle, restore_text
from forgelens.llm.wavelet import WaveletMatrix
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, read_text_rows

UNIT_PATTERNS = {
    "token": r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}
RESULT_COLUMNS = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text"]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fim_transform(doc_id, text, unit="token", rate=50):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"42:{sha256(text) if doc_id is None else doc_id}")
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rate:
        return doc_id, len(units), "plain", None, None, text
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:middle_start])
    middle = "".join(units[middle_start:middle_end])
    suffix = "".join(units[middle_end:])
    if draws[3] % 100 < 80:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 6), max_size=200),
    st.sets(st.integers(0, 6)),
    st.sampled_from([1, 8, 64]),
)
def test_rank_and_select_match_brute_force(symbols, targets, repeats):
    symbols = np.array(symbols * repeats, np.uint8)
    matrix = WaveletMatrix.of(symbols, 7)
    is_target = np.isin(symbols, list(targets))
    assert matrix.rank(targets, np.arange(len(symbols) + 1)).tolist() == [
        0,
        *np.cumsum(is_target),
    ]
    start = len(symbols) // 3
    end = len(symbols) - len(symbols) // 4
    positions = [*(start + np.flatnonzero(is_target[start:end])), end]
    ranks = np.arange(len(positions))
    assert (
        matrix.select(
            targets, ranks, np.full_like(ranks, start), np.full_like(ranks, end)
        ).tolist()
        == positions
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_splits_on_unit_boundaries_and_round_trips(spark, unit):
    rng = random.Random(13)
    fragments = [
        "a",
        "é",
        "漢",
        "👧",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        " ",
        "<",
        "<P",
        "S>",
        "M",
        ">",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(-20, 400)
    ]
    rows += [
        *make_edge_case_rows(),
        (500, "holds <M> already"),
        (501, "lång rad\n" * 300_000),
    ]
    result_df = fill_in_middle(documents(spark, rows), unit, rate_percent=90)
    expected = [
        (*reference_fim_transform(doc_id, text, unit, 90), text or "")
        for doc_id, text in rows
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"} and expected[-1][
        2
    ] != "plain"
    assert_same_rows(result_df.select(*RESULT_COLUMNS, restore_text()), expected)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs_df = documents(spark, [(1, "a b c")]).selectExpr(
        "*", "7 AS form", "8 AS cuts", "9 AS draws", "'' AS n_units"
    )
    result_df = fill_in_middle(docs_df, rate_percent=100)
    assert result_df.columns == [*docs_df.columns, "prefix_chars", "middle_chars"]
    assert collect_sorted_rows(result_df.select(*RESULT_COLUMNS, "cuts", "draws")) == [
        (*reference_fim_transform(1, "a b c", rate=100), 8, 9)
    ]
    assert fill_in_middle(documents(spark, [])).count() == 0


def test_custom_sentinels_must_be_unambiguous(spark):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    docs_df = documents(spark, [(doc_id, "a <P> b <|fim_ c") for doc_id in range(20)])
    result_df = fill_in_middle(docs_df, rate_percent=100, sentinels=sentinels)
    assert (
        collect_sorted_rows(
            result_df.filter("form != 'plain'").select(
                restore_text(sentinels=sentinels)
            )
        )
        == [("a <P> b <|fim_ c",)] * 20
    )
    for invalid_sentinels in (
        Sentinels("##", "<S>", "<M>"),
        Sentinels("<P>", "<P>", "<M>"),
        Sentinels("", "<S>", "<M>"),
    ):
        with pytest.raises(ValueError, match="sentinel"):
            fill_in_middle(docs_df, sentinels=invalid_sentinels)


def test_sample_data_matches_reference_without_a_shuffle(spark, sample_dir, capsys):
    examples_df = queries.infilling_examples(spark, sample_dir)
    reference_rows = [
        (reference_fim_transform(doc_id, text), text or "")
        for doc_id, text in read_text_rows(sample_dir)
    ]
    assert_same_rows(
        examples_df,
        [(*row[:-1], sha256(row[-1]), sha256(text)) for row, text in reference_rows],
    )
    examples_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
