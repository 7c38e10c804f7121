"""Synthetic websites with ground-truth article text and varying levels of semantic markup."""

from __future__ import annotations

import random
from html import escape

from tests.llm.corpora import prose

STYLES = ("semantic", "named", "opaque", "bare")

# Maps each page section to its HTML5 tag and a descriptive class name.
_PAGE_SECTIONS = {
    "top": ("header", "site-header"),
    "menu": ("nav", "mainMenu"),
    "notice": ("dialog", "cookie_notice"),
    "columns": ("div", "row has-sidebar"),
    "article": ("article", "post"),
    "advert": ("aside", "ad-slot"),
    "comments": ("aside", "comments"),
    "comment": ("div", "comment"),
    "side": ("aside", "sidebar"),
    "bottom": ("footer", "footer"),
}


class SyntheticSite:
    """Page generator for one site layout. Boilerplate, sidebar and comments are often longer than the article."""

    def __init__(self, style: str, seed: int):
        self._style = style
        self._chance = random.Random(seed)
        self._opaque = {
            section: f"x{self._chance.randrange(16**5):05x}"
            for section in _PAGE_SECTIONS
        }
        self._constants = {section: self._words(20, 90) for section in _PAGE_SECTIONS}

    def page(self) -> tuple[str, list[str]]:
        """Generate a page and return its HTML and the expected article text blocks."""
        rng = self._chance
        render = self._part
        boilerplate = self._constants
        body, blocks = self._article()
        links = "".join(
            f"<li><a href='/{i}'>{self._words(1, 3)}</a>"
            for i in range(rng.randint(3, 7))
        )
        comments = [
            render(
                "comment", f"<div>{self._words(1, 2)}</div><p>{self._words(5, 60)}</p>"
            )
            for _ in range(rng.randrange(7))
        ]
        sidebar = render(
            "side", f"<h3>More</h3><ul>{links}</ul><p>{self._words(10, 50)}</p>"
        )
        columns = render("article", body) + (
            render("comments", "<h3>Replies</h3>" + "".join(comments)) * bool(comments)
        )
        layout = [
            "<!DOCTYPE html><html><head><title>A title</title><script>if (a<b) write('</p>')</script></head><body>",
            render("top", f"<h2>The site</h2><p>{boilerplate['top']}</p>"),
            render("menu", f"<ul>{links}</ul>"),
            render("notice", boilerplate["notice"] + "<button>Agree</button>")
            * (rng.random() < 0.6),
            render("columns", columns + sidebar),
            f"<form><label>{self._words(3, 9)}</label><input name=q></form>",
            render(
                "bottom",
                f"<p>{boilerplate['bottom']}</p><p>Page {rng.randrange(999)}</p>",
            ),
        ]
        return "\n".join(layout), blocks

    def _article(self) -> tuple[str, list[str]]:
        blocks = [self._words(3, 9)]
        html = f"<h1>{blocks[0]}</h1>"
        block_types = self._chance.choices(
            ["p", "p", "p", "h2", "ul", "blockquote", "advert"],
            k=self._chance.randrange(12),
        )
        for block_type in ["p", *block_types]:
            first = self._words(2, 50)
            second = f"{self._words(1, 2)} <&>"
            if block_type == "advert":
                html += self._part("advert", f"<p>Advertisement</p><p>{first}</p>")
            elif block_type == "ul":
                html += f"<ul><li>{first}<li>{escape(second)}</ul>"
                blocks += [first, second]
            else:
                html += f"<{block_type}>\n {first} and so on, <a href='/x?a>b'><b>{escape(second)}</b></a>.</{block_type}>"
                blocks.append(f"{first} and so on, {second}.")
        return html, blocks

    def _part(self, section: str, content: str) -> str:
        tag, class_name = _PAGE_SECTIONS[section]
        if self._style == "semantic":
            return f"<{tag}>{content}</{tag}>"
        attrs_by_style = {
            "named": f' class="{class_name}"',
            "opaque": f" class={self._opaque[section]}",
            "bare": "",
        }
        return f"<div{attrs_by_style[self._style]}>{content}</div>"

    def _words(self, min_words: int, max_words: int) -> str:
        return prose(self._chance, self._chance.randint(min_words, max_words), 10**6)
