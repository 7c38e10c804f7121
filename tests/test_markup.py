"""Tests for field extraction from synthetic issue pages, using a real HTML parser as the reference."""

from __future__ import annotations

import random
from dataclasses import dataclass, field
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

from forgelens.operators.captures import filter_latest_captures
from forgelens.operators.pages import (
    CLOSING_FIELDS,
    OPENING_FIELDS,
    extract_page_fields,
)
from forgelens.sources.scratch import create_small_dataframe
from forgelens.sources.tables import SCHEMAS
from tests.building import at
from tests.comparing import collect_sorted_rows

TIMES = {
    "2012-01-01T00:00:00Z": at("2012-01-01"),
    "2012/05/05 00:00:00 -0100": at("2012-05-05T01:00"),
    "soon": None,
}
CLASSES = {
    "div": [
        "discussion-event discussion-event-status-closed",
        "discussion-event-status-closed",
        "icon",
        "labels",
    ],
    "span": ["label", "tag label-name", "hint", "author"],
    "a": ["author", "author", "author-link", "big author", "label"],
    "time": ["js-relative-date", "js-relative-date", "js-relative-date x"],
}
TEXTS = [
    "",
    " ann ",
    "bob",
    "ui &amp; ux",
    "&lt;b&gt;",
    "&amp;lt;",
    "&#x1F600;&#39;&apos;&eacute;",
    "a > b",
    "要確認🙂",
]
DECOYS = [
    '<!-- <a class="author">x</a></div> -->',
    "<br>",
    "<divider></divider>",
    '<abbr class="author">y</abbr>',
]


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def find(self, tag, class_predicate):
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag and class_predicate(
                    child.attributes.get("class", "")
                ):
                    yield child
                yield from child.find(tag, class_predicate)

    def time_and_author(self):
        time = next(self.find("time", "js-relative-date".__eq__), None)
        author = next(self.find("a", "author".__eq__), None)
        return (
            time and TIMES.get(time.attributes.get("datetime")),
            (author and author.text()) or None,
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("page", {})]

    def handle_starttag(self, tag, attrs):
        if tag != "br":
            self.open.append(Element(tag, dict(attrs)))
            self.open[-2].children.append(self.open[-1])

    def handle_endtag(self, tag):
        self.open.pop()

    def handle_data(self, data):
        self.open[-1].children.append(data)


def reference_page_facts(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    page = builder.open[0]
    closing_blocks = list(
        page.find(
            "div", lambda class_name: "discussion-event-status-closed" in class_name
        )
    )
    closing_fields = (
        closing_blocks[-1].time_and_author() if closing_blocks else (None, None)
    )
    labels = [
        span.text()
        for span in page.find("span", lambda class_name: "label" in class_name)
    ]
    return (
        *page.time_and_author(),
        *(closing_fields if all(closing_fields) else (None, None)),
        [label for label in labels if label],
    )


def generate_markup(rng, depth, tags=tuple(CLASSES)):
    parts = []
    for _ in range(rng.randrange(1, 5) if depth else 0):
        tag = rng.choice(tags)
        class_name = rng.choice(CLASSES[tag])
        quote = rng.choice("\"'")
        attributes = [
            (
                f"class={class_name}"
                if " " not in class_name and rng.random() < 0.2
                else f"class = {quote}{class_name}{quote}"
            )
        ]
        attributes += rng.sample(
            ["title=\"a > class='author'\"", 'data-class="label"', "hidden", "href=/x"],
            2,
        )
        attributes += [f"datetime={quote}{rng.choice(list(TIMES))}{quote}"] * (
            rng.random() < 0.9
        )
        rng.shuffle(attributes)
        inner_html = generate_markup(
            rng,
            depth - 1,
            tuple(child_tag for child_tag in tags if (child_tag, tag) != ("a", "a")),
        )
        tag, whitespace = rng.choice([tag, tag, tag.upper()]), rng.choice([" ", "\n  "])
        parts.append(
            f"<{tag}{whitespace}{whitespace.join(attributes)}>{inner_html}</{tag}>{rng.choice(DECOYS + TEXTS)}"
        )
    return rng.choice(TEXTS) + "".join(parts)


def extract_page_facts(spark, pages):
    captures_df = create_small_dataframe(
        spark,
        [(i, f"{i:05}", 200, html) for i, html in enumerate(pages)],
        SCHEMAS["issue_pages"],
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            extract_page_fields(
                captures_df.repartition(2), *OPENING_FIELDS, *CLOSING_FIELDS, "labels"
            )
        )
    ]


def test_extraction_matches_html_parser_on_random_pages(spark):
    rng = random.Random(3)
    pages = [generate_markup(rng, rng.randrange(1, 4)) for _ in range(600)]
    block_template = '<div class="discussion-event-status-closed">{}</div>'
    pages += [
        block_template.format(generate_markup(rng, 2, ("a", "time", "span"))) + page
        for page in pages[:300]
    ]
    expected = [reference_page_facts(page) for page in pages]
    assert sum(fields[2] is not None for fields in expected) > 10
    assert extract_page_facts(spark, pages) == expected


def test_uses_only_last_closing_block(spark):
    author_template = '<a class="author">{}</a>'
    time_html = '<time class="js-relative-date" datetime="2012-01-01T00:00:00Z"></time>'
    block_template = '<div class="discussion-event-status-closed"><div></div>{}</div>'
    complete_block = block_template.format(author_template.format("bob") + time_html)
    pages = [
        block_template.format(author_template.format("ann") + time_html)
        + complete_block,
        complete_block
        + block_template.format(time_html)
        + author_template.format("commenter"),
        complete_block.removesuffix("</div>"),
        f"<script>'{complete_block}'</script>",
        None,
    ]
    assert [fields[3] for fields in extract_page_facts(spark, pages)] == [
        "bob",
        None,
        "bob",
        None,
        None,
    ]


def test_extracts_fields_at_end_of_long_page(spark):
    filler = (
        '<div class="comment"><span class="hint">so</span> <a href="/x">long</a></div>'
        * 30_000
    )
    page = f'<div class="discussion-event-status-closed">{filler}<span class="label">bug</span>'
    page += '<a class="author">zed</a><time class="js-relative-date" datetime="2012-01-01T00:00:00Z"></time></div>'
    assert extract_page_facts(spark, [page]) == [
        (at("2012-01-01"), "zed", at("2012-01-01"), "zed", ["bug"])
    ]


def test_decodes_each_html_entity_independently(spark):
    texts = [f"a&{name}b" for name in html5]
    texts += [
        f"&#{code_point};&amp;"
        for code_point in (
            0,
            65,
            128,
            129,
            159,
            0xD800,
            0xFEFF,
            0x10FFFD,
            0x110000,
            10**30,
        )
    ]
    texts += [
        "a&amp;b&#x110000;",
        "&#x00041x",
        "&#X41;",
        "&notit;",
        "&nosuch;",
        "&&amp;&",
        "&#;",
        "&#x;",
        "&amp;amp;",
    ]
    page = "".join(f'<span class="label">{text}</span>' for text in texts)
    (fields,) = extract_page_facts(
        spark, ['<a class="author">a&lowbar;b&#x110000;</a>' + page]
    )
    assert (fields[1], fields[4]) == ("a_b\ufffd", [unescape(text) for text in texts])


def test_handles_many_nested_and_unbalanced_label_spans(spark):
    label_tag, count = '<span class="label">', 20_000
    pages = [
        f"{label_tag}<span>a</span>b</span>" * count,
        f"{label_tag * count}c{'</span>' * count}",
        f"</span>{label_tag}1 < 2</span></span>{label_tag}d{label_tag}e</span><span>f",
    ]
    assert [fields[4] for fields in extract_page_facts(spark, pages)] == [
        ["ab"] * count,
        ["c"] * count,
        ["1 < 2", "def", "e"],
    ]


def test_keeps_latest_successful_capture_per_requested_url(spark):
    rows = [
        (1, "a", 200, "old"),
        (2, "a", 200, "new"),
        (3, "a", 500, "failed"),
        (4, "b", 200, "unwanted"),
    ]
    requested_urls_df = create_small_dataframe(
        spark, [("a",), ("a",), ("c",), (None,)], "url string"
    )
    assert collect_sorted_rows(
        filter_latest_captures(
            create_small_dataframe(spark, rows, SCHEMAS["issue_pages"]),
            requested_urls_df,
            "url",
        )
    ) == [rows[1]]
