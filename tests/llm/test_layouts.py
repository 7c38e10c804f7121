"""Test article extraction on common site layouts. All pages are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpora import prose
from tests.llm.test_main_text import extract_articles

# Uppercase placeholders are article content: HEADING is short text, TEXT is long text, BODY is several paragraphs.
LAYOUTS = {
    "table": "<table><tr><td colspan=2>{constant}<tr><td>{links}<td><h1>{HEADING}</h1>{BODY}<td>{note}</table>",
    "h2 in the article's header": """<header><h1>Site</h1></header>
        <main><article><header><h2>{HEADING}</h2>{note}</header>{BODY}<footer>{note}</footer></article></main>""",
    "h2 above the text": """<div id=top><h1>Site</h1>{links}</div>
        <div class=post><h2 class=title><a href=/>{HEADING}</a></h2><div class=text>{BODY}</div></div>""",
    "linked headline in a box": "<div class=post><div class=t><h1><a href=/>{HEADING}</a></h1></div>{BODY}</div>",
    "subtitle": "<article><header><h1>{HEADING}</h1><h2>{HEADING}</h2><nav><h3>{note}</h3></nav></header>{BODY}",
    "heading named as a header": "<article><h1>{HEADING}</h1>{BODY}<h2 class=section-header>{HEADING}</h2>{BODY}",
    "sections with headers": "<article><h1>{HEADING}</h1>"
    + "<section><header><h2>{HEADING}</h2></header>{BODY}</section>" * 3,
    "article with a state": "<article class='post comments-open'><h1>{HEADING}</h1>{BODY}</article><div>{note}</div>",
    "article with a misleading name": "<article class=share-enabled><h1>{HEADING}</h1>{BODY}</article><div>{note}",
    "one form": """<form><div class=menu>{links}</div><div id=c><h2>{HEADING}</h2>{BODY}</div>
        <div class=footer>{note}</div></form>""",
    "frame named after its sidebar": """<div class=content-sidebar-wrap>
        <div class=entry><h2>{HEADING}</h2>{BODY}</div><div class=sidebar>{links}<p>{note}</div></div>""",
    "lead apart": """<article><header><h1>{HEADING}</h1></header><div class=lead><p>{TEXT}</div>
        <div class=body>{BODY}</div><div class=share>{links}</div></article><div id=comments>{replies}</div>""",
    "wrapped paragraphs": "<div class=n>{links}</div><div class=x><h1>{HEADING}</h1>"
    + "<div class=block><div class=inner><p>{TEXT}</p></div></div>" * 5,
    "headline before the article": "<nav>{links}</nav><main><h1>{HEADING}</h1><article>{BODY}</article></main>",
    "site's name before the article": "<div><h1>Site</h1></div><article>{BODY}</article>",
    "header in main": "<main><header class=page-header><h1>{HEADING}</h1></header><div class=prose>{BODY}</div></main>",
    "nested sections": "<div class=side>{links}</div><section><h1>{HEADING}</h1>{BODY}"
    + "<section><h2>{HEADING}</h2>{BODY}</section>" * 2
    + "<section class=comments><h2>{note}</h2><p>{note}</section>",
    "program text": "<main><h1>{HEADING}</h1>"
    + "{BODY}<div class=highlight><pre>{HEADING}</pre></div>" * 2,
    "adverts between paragraphs": """<div class=c><h1>{HEADING}</h1>{BODY}<div class=ad-slot>{note}</div>{BODY}
        <ins class=adsbygoogle>{note}</ins>{BODY}</div>""",
    "no headline but the comments'": "<div class=b>{BODY}</div><div class=comments><h2>{note}</h2>{replies}</div>",
    "no headline but a subheading": "<div class=a>{links}</div><div class=b>{BODY}<h2>{HEADING}</h2>{BODY}</div>",
    "no headline but the site's": "<header><h2>Site</h2><p>{constant}</header>{BODY}",
}


def render_page(layout, rng):
    """Render a layout template and return its HTML and the expected article text blocks."""
    blocks = []

    def make_text(min_words, max_words, in_article=False):
        text = prose(rng, rng.randint(min_words, max_words), 10**6)
        blocks.extend([text] * in_article)
        return text

    renderers = {
        "HEADING": lambda: make_text(3, 8, in_article=True),
        "TEXT": lambda: make_text(20, 60, in_article=True),
        "BODY": lambda: "".join(
            f"<p>{renderers['TEXT']()}</p>" for _ in range(rng.randint(2, 7))
        ),
        "note": lambda: make_text(2, 9),
        "constant": lambda: "The same small print on every page. " * 5,
        "links": lambda: f"<ul>{''.join(f'<li><a href=/{i}>{make_text(1, 2)}</a>' for i in range(5))}</ul>",
        "replies": lambda: "".join(
            f"<div><b>{make_text(1, 1)}</b><p>{make_text(30, 90)}</p></div>"
            for _ in range(9)
        ),
    }
    return re.sub(r"\{(\w+)\}", lambda match: renderers[match[1]](), layout), blocks


@pytest.mark.parametrize("n_pages", [1, 3, 30])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_complete_article(layout, n_pages):
    rng = random.Random(n_pages)
    for _ in range(60 // n_pages):
        pages, articles = zip(
            *(render_page(LAYOUTS[layout], rng) for _ in range(n_pages))
        )
        assert extract_articles(*pages) == list(articles)
