"""Fault-tolerant HTML tokenizer that produces a balanced stream of block tags and text blocks.

Inline markup is merged into the surrounding text, missing end tags are inserted, and scripts, styles and
comments are removed. The stream is a string with one token per line; the first character is the token type::

    <div main post wide     start tag: tag name, role and class names
    TSome words             text block; ``L`` instead of ``T`` if it is mostly link text
    >                       end tag
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

OPEN, CLOSE, TEXT, LINK = "<", ">", "T", "L"

# Roles inferred from an element's own markup. FURNITURE is the boilerplate around an article.
UNKNOWN = "-"
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"

# Nesting is capped, as in browsers. Deeper elements only act as text block separators.
MAX_DEPTH = 120

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("body head html tbody tfoot thead".split())
_UNRENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in ("iframe", "noembed", "noframes", "script", "style", "textarea", "title")
}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles and class or id keywords that indicate each role. The first matching role takes precedence.
_ROLE_TAGS = {
    FURNITURE: "aside audio button canvas dialog footer form menu nav noscript object search select svg template video",
    HEADER: "header",
    ARTICLE: "article",
    MAIN: "main",
}
_ROLE_WORDS = {
    FURNITURE: """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb
        breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright disqus foot
        footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
        related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar""",
    HEADER: "header",
    ARTICLE: "articlebody",
    MAIN: "article content entry main post story",
}
_ROLES = [
    (role, frozenset(_ROLE_TAGS[role].split()), frozenset(words.split()))
    for role, words in _ROLE_WORDS.items()
]

_MARKUP = re.compile(
    r"""<(?: (/?)([A-Za-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")

# Class names that describe an element's state, topic or numeric id rather than its layout role.
_INCIDENTAL_NAME = re.compile(
    r"(?:category|has|is|no|tag|with)[-_]|.*[-_]\d{3}|(?:active|current|even|odd|comments[-_](?:open|closed))\Z"
)
_PADDED_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")
_TAG_CACHE_SIZE = 1 << 14


class Tokenizer:
    """Convert HTML pages to token streams, using a bounded cache of parsed start tags."""

    def __init__(self) -> None:
        self._labels: dict[tuple[str, str], tuple[str, str]] = {}

    def __call__(self, html: str) -> str:
        page, pos = _PageState(), 0
        while match := _MARKUP.search(html, pos):
            if match.start() > pos:
                page.write(html[pos : match.start()])
            pos, (slash, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if tag in ("br", "hr") or tag in _IMPLIED_TAGS:
                page.write(" ")
            elif slash:
                page.end(tag)
            elif (
                not tag
                or tag in _VOID_TAGS
                or (attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a")
            ):
                continue
            elif tag in _UNRENDERED_END_PATTERNS:
                pos = _UNRENDERED_END_PATTERNS[tag].search(html, pos).end()
            else:
                page.start(tag, *self._label(tag, attributes))
        page.write(html[pos:])
        return page.finish()

    def _label(self, tag: str, attributes: str) -> tuple[str, str]:
        if (label := self._labels.get((tag, attributes))) is None:
            if len(self._labels) >= _TAG_CACHE_SIZE:
                self._labels.clear()
            label = _role_and_token(tag, attributes)
            if len(attributes) < 200:
                self._labels[tag, attributes] = label
        return label


def _role_and_token(tag: str, raw_attributes: str) -> tuple[str, str]:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(raw_attributes))
    }
    classes, ids = (attributes.get(name, "").split() for name in ("class", "id"))
    names = [name for name in classes if not _INCIDENTAL_NAME.match(name)]
    # Ignore heading ids: they are link anchors that repeat the heading text.
    ids = [] if tag in HEADINGS else ids
    words = {
        word.lower()
        for word in _NAME_WORD.findall(
            " ".join([*names, *ids, attributes.get("role", "")])
        )
    }
    words.add(attributes.get("itemprop", "").lower())
    role = next(
        (role for role, tags, keywords in _ROLES if tag in tags or words & keywords),
        UNKNOWN,
    )
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE.search(attributes.get("style", "")):
        role = FURNITURE
    names = names or [name for name in ids if not name[-1].isdigit()]
    return role, " ".join([OPEN + tag, role, *sorted(set(names))])


class _PageState:
    """Parser state for one page: emitted tokens, the stack of open elements and the current text block."""

    def __init__(self) -> None:
        self._tokens: list[str] = []
        self._open: list[str] = []
        self._times_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_length = False, 0

    def write(self, text: str) -> None:
        if "&" in text:
            text = unescape(_PADDED_NUMBER.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._in_link:
            self._link_length += len(text.strip())

    def start(self, tag: str, role: str, token: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
        is_boilerplate = role == FURNITURE and not self._times_open["pre"]
        if tag in _BLOCK_TAGS or "-" in tag or is_boilerplate or self._times_open[tag]:
            self._end_block()
            self._open.append(tag)
            self._times_open[tag] += 1
            if len(self._open) <= MAX_DEPTH:
                self._tokens.append(token)
        if tag == "a":
            self._in_link = True

    def end(self, tag: str) -> None:
        if self._times_open[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()
        if tag == "a":
            self._in_link = False

    def finish(self) -> str:
        self._end_block()
        while self._open:
            self._pop()
        return "\n".join(self._tokens)

    def _end_implied(self, tag: str) -> None:
        if self._times_open["p"]:
            self.end("p")
        if (
            self._open
            and self._open[-1] in HEADINGS
            and (tag in HEADINGS or tag == "p")
        ):
            self._pop()
        if tag in _IMPLICIT_CLOSE_RULES:
            targets, scopes = _IMPLICIT_CLOSE_RULES[tag]
            nearest = next(
                (
                    name
                    for name in self._open[:-MAX_DEPTH:-1]
                    if name in targets or name in scopes
                ),
                None,
            )
            if nearest in targets:
                self.end(nearest)

    def _pop(self) -> str:
        self._end_block()
        if len(self._open) <= MAX_DEPTH:
            # Drop elements that contain no text.
            if self._tokens[-1][0] == OPEN:
                self._tokens.pop()
            else:
                self._tokens.append(CLOSE)
        tag, self._in_link = self._open.pop(), False
        self._times_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._tokens.append(
                    (LINK if 2 * self._link_length > len(text) else TEXT) + text
                )
            self._pieces, self._link_length = [], 0
