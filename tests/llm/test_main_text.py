"""Tests for HTML tokenization, wrapper induction and article extraction. All pages and hosts are synthetic."""

from __future__ import annotations

import html
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from forgelens.llm import main_text, queries
from forgelens.llm.article_slots import extract_article_blocks
from forgelens.llm.html_tokens import Tokenizer
from forgelens.llm.main_text import describe_wrappers, extract_main_text
from forgelens.llm.wrappers import infer_wrapper
from tests.building import read_rows
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.sites import STYLES, SyntheticSite


def infer_wrapper_from_pages(*pages):
    return infer_wrapper(map(Tokenizer(), pages))


def extract_articles(*pages):
    blocks = extract_article_blocks(infer_wrapper_from_pages(*pages))
    return [
        [block.text for block in blocks if block.page == page]
        for page in range(len(pages))
    ]


def make_pages_df(spark, rows, num_partitions=3):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_cols = dict.fromkeys(
        ["host", "site", "lane", "lanes", "turn", "tokens", "blocks", "count"],
        lit("extra"),
    )
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(conflicting_cols)
    )


def find_match_ends(term, tokens, starts):
    """Match a wrapper term as a regular expression from any of ``starts`` and return all possible end positions."""
    if term.blocks:
        return {pos + 1 for pos in starts if tokens[pos][0] == term.tag}
    if term.tag:
        starts = {
            pos + 1
            for pos in starts
            if {f"<{term.tag}", *term.names} <= set(tokens[pos].split())
        }
    for group in term.groups():
        reached, frontier = set(), starts
        while frontier:
            for part in group:
                frontier = find_match_ends(part, tokens, frontier) | (
                    frontier if part.optional or len(group) > 1 else set()
                )
            frontier, reached = (
                frontier - reached if group[0].repeated or len(group) > 1 else set()
            ), reached | frontier
        starts = reached
    return {pos + 1 for pos in starts if tokens[pos] == ">"} if term.tag else starts


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("", []),
        ("just  text\r\n", ["just text"]),
        (
            "<p>un<b>broken</b> <i>words<br>apart<p>next",
            ["unbroken words apart", "next"],
        ),
        (
            "<p>1 < 2 &amp;lt; &#x33;&nbsp;&euro &#8364; &unknown;",
            ["1 < 2 &lt; 3 &euro € &unknown;"],
        ),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#xD800;", ["A � �"]),
        (
            "<P TITLE='a > b'>shown<!-- <p>not --><SCRIPT>'</p><p>not'</SCRIPT > too</P>",
            ["shown too"],
        ),
        ("<p>kept<style>never closed<p>lost", ["kept"]),
        ("<p>cut off in a <a href='x", ["cut off in a"]),
        (
            "<p>a</div></p></p><p>b <span hidden>c <span>d</span> e</span> f",
            ["a", "b", "f"],
        ),
        ("<p>code:<pre>x <span class=comment># why</span></pre>", ["code:", "x # why"]),
        (
            "<article><p>Table<table><tr><th>a<td>b<tr><td>c</table></article>",
            ["Table", "a", "b", "c"],
        ),
        ("<nav>Menu</nav><div class='ad'>Buy</div><footer>Small print</footer>", []),
        (
            "<form><nav>Menu</nav><h1>Title</h1><p>All is one form</form>",
            ["Title", "All is one form"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1>by Ann</header><div><p>Body text</div>"
            "<article>A reply</article></article>",
            ["Title", "Body text"],
        ),
        ("<div>" * 5000 + "deep<p>down", ["deep", "down"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_blocks_from_single_page(page, blocks):
    assert extract_articles(page) == [blocks]


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    wrapper = infer_wrapper_from_pages(
        "<h2>Books by</h2><h1>Ann</h1><div class=book>One</div><dl><dt>a<dd>b</dl>",
        "<h2>Books by</h2><h1>Bob</h1><div class=new>New!</div><div class=book>Two</div><div class=book>Three</div>"
        "<dl><dt>c<dd>d<dt>e<dd>f</dl>",
    )
    assert wrapper.expression() == (
        "<h2>'Books by'</h2> <h1>#text</h1> (<div.new>#text</div>)? (<div.book>#text</div>)* "
        "<dl>((<dt>#text</dt>)? (<dd>#text</dd>)?)+</dl>"
    )


@pytest.mark.parametrize("seed", range(30))
def test_wrapper_matches_all_pages_and_stores_each_block_once(seed):
    rng = random.Random(seed)
    fragments = [
        "<div>",
        "<div class=a>",
        "<div class='a b'>",
        "</div>",
        "</div>",
        "<p>",
        "<ul><li>",
        "</ul>",
        "<h1>",
    ]
    fragments += ["x", "y", "<a>z</a>"]
    streams = [
        Tokenizer()("".join(rng.choices(fragments, k=rng.randrange(90))))
        for _ in range(8)
    ]
    wrapper, text_blocks = infer_wrapper(streams), []
    for page, stream in enumerate(streams):
        tokens = stream.splitlines()
        assert len(tokens) in find_match_ends(wrapper, [*tokens, "end"], {0})
        text_blocks += [
            (page, pos, token[1:])
            for pos, token in enumerate(tokens)
            if token[0] in "TL"
        ]
    assert (
        sorted(block for term in wrapper.texts() for block in term.blocks)
        == text_blocks
    )
    extracted = extract_article_blocks(wrapper)
    assert len(set(extracted)) == len(extracted) and set(extracted) <= set(text_blocks)


@pytest.mark.parametrize("style", STYLES)
def test_extracts_articles_from_synthetic_sites(style):
    matches = []
    for seed in range(10):
        site = SyntheticSite(style, seed)
        pages, articles = zip(*(site.page() for _ in range(20)))
        matches += [
            extracted == article
            for extracted, article in zip(extract_articles(*pages), articles)
        ]
    assert sum(matches) >= (0.95 if style == "bare" else 1) * len(matches)


def test_removes_boilerplate_without_semantic_markup():
    boilerplate = "The small print is far longer than any article. " * 9
    pages = [
        f"<p>Welcome</p>{f'<p>Story {n}</p>' * n}<p>{boilerplate}</p>"
        for n in range(1, 5)
    ]
    assert extract_articles(*pages) == [[f"Story {n}"] * n for n in range(1, 5)]
    assert extract_articles(
        *(f"<div>{boilerplate}</div><div>Story {n}</div>" for n in range(9))
    ) == [[f"Story {n}"] for n in range(9)]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_duplicate_articles_are_not_treated_as_boilerplate(tag):
    pages = [
        f"<div class=ad>Advert {n}</div><{tag}><h1>Title</h1><p>Same<p>story</{tag}>"
        for n in range(9)
    ]
    assert extract_articles(*pages) == [["Title", "Same", "story"]] * 9


def test_handles_host_with_two_layouts_and_page_without_article():
    sites = [SyntheticSite("opaque", 1), SyntheticSite("opaque", 2)]
    pages, articles = zip(*(sites[n % 2].page() for n in range(20)))
    page_without_article = re.sub(
        r"<h1>.*?(?=</div><div class=\w+><h3>)", "", pages[0], flags=re.DOTALL
    )
    assert extract_articles(*pages, page_without_article) == [*articles, []]


@pytest.mark.parametrize("spread_hosts", [0, 10])
def test_large_host_is_split_into_panels_regardless_of_partitioning(
    spark, monkeypatch, spread_hosts
):
    monkeypatch.setattr(main_text, "SPREAD_HOSTS", spread_hosts)
    sites = {
        "https://big.example": SyntheticSite("opaque", 3),
        "http://user@SMALL.example:80": SyntheticSite("named", 4),
    }
    pages = [
        (n, f"{host}/{n}", *sites[host].page())
        for n, host in enumerate([*sites] * 5 + [[*sites][0]] * 195)
    ]
    rows = [row[:3] for row in pages]
    result = extract_main_text(make_pages_df(spark, rows), panel_pages=32)
    assert_same_rows(
        result.drop("n_aligned"), [(n, url, blocks) for n, url, _, blocks in pages]
    )
    assert_same_rows(
        extract_main_text(make_pages_df(spark, rows[::-1], 7), panel_pages=32), result
    )
    panels = collect_sorted_rows(
        describe_wrappers(make_pages_df(spark, rows), panel_pages=32).select(
            "host", "n_pages"
        )
    )
    assert (
        panels[-1] == ("small.example", 5)
        and len(panels) == 7
        and max(size for _, size in panels) < 64
    )


def test_handles_edge_case_rows(spark):
    url = "https://odd.example/"
    paragraphs = [f"Paragraph {n}" for n in range(50_000)]
    expected = [
        (1, url, None, []),
        (2, url, "", []),
        (None, None, "<p>No address", ["No address"]),
        (None, "no host", "<p>No host", ["No host"]),
        *[(3, url, "<p>Repeated", ["Repeated"])] * 3,
        (3, url, "<p>Same id", ["Same id"]),
        (4, url, "".join(f"<p>{text}" for text in paragraphs), paragraphs),
        (5, url, "x" * 3_000_000, ["x" * 3_000_000]),
    ]
    result = extract_main_text(make_pages_df(spark, [row[:3] for row in expected]))
    assert_same_rows(
        result.drop("n_aligned"),
        [(page_id, url, blocks) for page_id, url, _, blocks in expected],
    )
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_extracted_text_matches_article_element_on_sample_pages(
    spark, sample_dir, tiny_dir
):
    for data_dir in (sample_dir, tiny_dir):
        expected = []
        for page in read_rows(data_dir, "pages"):
            article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
            text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
            expected.append((page["page_id"], page["url"], text, len(text)))
        assert_same_rows(
            queries.page_articles(spark, data_dir).drop("n_aligned"), expected
        )
