"""Select the slots of a wrapper (an induced page template) that contain the article content.

Slots are selected once per wrapper, using statistics from all of its pages. A page whose article is shorter
than its comments, sidebar or legal notices is therefore extracted the same way as the other pages.

1. The *core* is the element with the most body text that varies across pages.
2. The article is the core, expanded to the enclosing ``<article>`` or, failing that, up to its headline. The
   headline is the ``<h1>``, or a non-repeating ``<h2>`` if the site has no ``<h1>`` other than its own name.
   An ``<article>`` without its own heading uses the headline immediately before it.
3. Boilerplate is then removed: elements marked as page furniture, link lists, constant template text,
   containers that start with such text, and content that only appears after the body, such as reader comments.

A host with multiple layouts has multiple cores, which occur on different pages.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from forgelens.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADINGS,
    LINK,
    MAIN,
    TEXT,
)
from forgelens.llm.wrappers import PROSE_TAGS, TextBlock, Term

# A text is boilerplate if it appears on at least this fraction of its term's pages.
BOILERPLATE_RATIO = 0.75

# A sibling of the core continues the article if it has at least this fraction of the core's body text length.
CONTINUATION_RATIO = 1 / 3

# Score multipliers for core candidates with semantic markup or a nearby headline.
_ROLE_WEIGHTS = {ARTICLE: 8, MAIN: 3}
_HEADLINE_WEIGHT = 4

# Minimum number of identically structured, text-only sibling containers to treat as paragraphs of one article.
_PARAGRAPH_CONTAINERS = 3

_CONTAINER_TAGS = ("article", "div", "form", "section")

Path = tuple[Term, ...]


class _TextStats(NamedTuple):
    """Statistics for a text term: the length of its page-specific prose and its constant template texts."""

    prose: float
    constants: frozenset[str]
    is_constant: bool

    @classmethod
    def of(cls, term: Term) -> _TextStats:
        page_counts = Counter(
            text for _, text in {(block.page, block.text) for block in term.blocks}
        )
        prose_length = sum(
            len(block.text) / page_counts[block.text] ** 2 for block in term.blocks
        )
        # If the text varies, require at least three pages, since two can match by chance.
        min_pages = max(
            BOILERPLATE_RATIO * term.pages.bit_count(),
            2 if len(page_counts) == 1 else 3,
        )
        constants = frozenset(
            text for text, n_pages in page_counts.items() if n_pages >= min_pages
        )
        return cls(
            prose_length * (term.tag == TEXT),
            constants,
            len(constants) == len(page_counts),
        )


def extract_article_blocks(wrapper: Term) -> list[TextBlock]:
    """Return the article text blocks for all of the wrapper's pages, sorted by page and position."""
    layout = _Layout.of(wrapper)
    blocks = []
    covered_pages = 0
    candidates = [(layout.score(path), path) for path in layout.containers((wrapper,))]
    for score, path in sorted(candidates, key=lambda candidate: -candidate[0]):
        pages = path[-1].pages
        if score and 2 * (pages & covered_pages).bit_count() < pages.bit_count():
            article = _Article(layout, path)
            new_pages = article.pages() & ~covered_pages
            blocks += [
                block for block in article.blocks() if new_pages >> block.page & 1
            ]
            covered_pages |= new_pages
    return sorted(blocks)


class _Layout:
    """Layout analysis for a wrapper, based on its text term statistics and headline tag."""

    def __init__(self, wrapper: Term, usage: dict[Term, _TextStats], headline_tag: str):
        self.usage, self._rank = usage, headline_tag
        self._prose_per_page = self._prose(wrapper) / wrapper.count
        self._in_main = {
            node
            for main in _iter_descendants(wrapper)
            if main.tag == "main"
            for node in _iter_descendants(main)
        }

    @classmethod
    def of(cls, wrapper: Term) -> _Layout:
        text_stats = {term: _TextStats.of(term) for term in wrapper.texts()}
        layouts = [
            cls(wrapper, text_stats, headline_tag) for headline_tag in ("h1", "h2")
        ]
        return next(
            (layout for layout in layouts if layout._has_headline(wrapper)), layouts[0]
        )

    def containers(self, path: Path) -> Iterator[Path]:
        """Yield the path to each candidate core element."""
        yield path
        for child in path[-1].body:
            if child.body and (
                child.role not in (FURNITURE, HEADER) or self._is_frame(child)
            ):
                yield from self.containers((*path, child))

    def running_text(self, term: Term) -> float:
        """Return the length of the prose directly inside an element or in its paragraphs and lists."""
        if term.blocks:
            return self.usage[term].prose
        return sum(
            self.running_text(child) for child in term.body if _is_body_text(child)
        )

    def score(self, path: Path) -> float:
        """Score by the geometric mean of body text per page and per occurrence, to penalize many short records."""
        element = path[-1]
        weight = max(_ROLE_WEIGHTS.get(term.role, 1) for term in path)
        if any(self.headline(child, depth=1) for child in element.body):
            weight *= _HEADLINE_WEIGHT
        elif len(path) > 1:
            preceding = path[-2].body[: path[-2].body.index(element)]
            weight *= _HEADLINE_WEIGHT if any(map(self.is_title, preceding)) else 1
        return (
            weight
            * self.running_text(element)
            / math.sqrt(element.count * element.pages.bit_count())
        )

    def headline(
        self, term: Term, depth: int = 3, in_article: bool = False
    ) -> Term | None:
        """Find the headline within ``depth`` levels, ignoring the site name.

        A heading is treated as the site name if it is constant, or if it is in a header outside the article
        and ``<main>`` and is not observed to vary.
        """
        if self._rank != "h1" and (
            term.repeated or term.joined or term.role == FURNITURE
        ):
            return None
        if term.tag == self._rank:
            return term if in_article or self._changes(term) else None
        if (
            not depth
            or term.role == FURNITURE
            or (term.role == HEADER and not in_article and self.may_name_site(term))
        ):
            return None
        return next(
            filter(
                None,
                (self.headline(child, depth - 1, in_article) for child in term.body),
            ),
            None,
        )

    def headings(self, term: Term, in_article: bool) -> Iterator[Term]:
        """Yield the headings of any level in a header, including the term itself but excluding the site name."""
        if term.tag in HEADINGS:
            if in_article or self._changes(term):
                yield term
        elif in_article or not self.may_name_site(term):
            for child in term.body:
                if child.role != FURNITURE or child.tag == "h1":
                    yield from self.headings(child, in_article)

    def is_title(self, term: Term) -> bool:
        """Return whether a term consists of a headline and little other text."""
        headline = self.headline(term)
        return headline is not None and 4 * headline.size >= term.size

    def may_name_site(self, term: Term) -> bool:
        """Return whether a term's headings could be the site name: it occurs only once and is outside ``<main>``."""
        return term.count == 1 and term not in self._in_main

    def _changes(self, term: Term) -> bool:
        return not all(self.usage[text].is_constant for text in term.texts())

    def _has_headline(self, wrapper: Term) -> bool:
        """Return whether the wrapper has a headline. A heading among menu links is treated as the site name."""
        for path in self.containers((wrapper,)):
            element, in_article = path[-1], any(term.role == ARTICLE for term in path)
            candidates = (
                child
                for child in element.body
                if child.role == HEADER or child.tag == self._rank
            )
            has_headline = any(
                self.headline(child, in_article=in_article) for child in candidates
            )
            if has_headline and (not _is_link_list(element) or self.is_title(element)):
                return True
        return False

    def _is_frame(self, element: Term) -> bool:
        """Whether a form, or an element with a misleading name, is really wrapped around the whole page."""
        if 2 * self._prose(element) / element.pages.bit_count() <= self._prose_per_page:
            return False
        if any(node.tag == "main" for node in _iter_descendants(element)):
            return True
        if self._rank == "h1":
            headlines = [
                node for node in _iter_descendants(element) if node.tag == "h1"
            ]
        else:
            # An <h2> that is a direct child only labels its container.
            candidates = (
                child
                for child in element.body
                if child.tag != "h2" and 2 * child.size > element.size
            )
            headlines = list(filter(None, map(self.headline, candidates)))
        return element.tag in _CONTAINER_TAGS and any(
            2 * headline.size < element.size for headline in headlines
        )

    def _prose(self, element: Term) -> float:
        return sum(self.usage[text].prose for text in element.texts())


class _Article:
    """The article region of a layout, built around one core element."""

    def __init__(self, layout: _Layout, path: Path):
        self._layout, self._core = layout, path[-1]
        self._is_marked = any(term.role == ARTICLE for term in path)
        top = self._top(path)
        self._path, self._title = path[top:], (
            self._title_before(*path[top - 1 : top + 1]) if top else None
        )
        self._continuations = (
            [node for node in self._path[-2].body if self._continues(node)]
            if self._path[1:]
            else []
        )
        self._continuations += self._paragraph_boxes()
        # If all pages are duplicates of one article, constant text does not indicate boilerplate.
        self._varies = not all(
            layout.usage[text].is_constant for text in _iter_body_text(self._core)
        )

    def pages(self) -> int:
        """Return a bitmask of the pages that use this article region."""
        pages = self._path[0].pages if self._is_marked else self._core.pages
        for continuation in self._continuations:
            pages |= continuation.pages
        return pages

    def blocks(self) -> Iterator[TextBlock]:
        """Yield the article's text blocks from all of its pages, in no particular order."""
        if self._title:
            yield from self._heading_blocks(self._title)
        for depth, element in enumerate(self._path):
            next_on_path = self._path[depth + 1 : depth + 2]
            for child in self._span(element, next_on_path, is_top=not depth):
                if child not in next_on_path:
                    yield from self._content(child, is_plain=self._is_marked)

    def _top(self, path: Path) -> int:
        """Return the depth of the enclosing ``<article>``, else the nearest element with a headline before the core."""
        if article_depths := [
            depth for depth, term in enumerate(path) if term.tag == "article"
        ]:
            return article_depths[-1]
        is_split = (
            bool(self._core.names)
            and sum(child.shape == self._core.shape for child in path[-2].body) > 1
        )
        max_depth = len(path) - 1 - is_split
        for depth in range(max_depth, -1, -1):
            children = path[depth].body
            preceding = (
                children[: children.index(path[depth + 1])]
                if path[depth + 1 :]
                else children
            )
            if any(self._layout.headline(child) for child in preceding):
                return depth
        return max_depth

    def _title_before(self, parent: Term, top: Term) -> Term | None:
        """Find the headline preceding an ``<article>`` that has no headline and does not start with a heading."""
        preceding = [
            sibling
            for sibling in parent.body[: parent.body.index(top)]
            if sibling.role != FURNITURE
        ]
        if (
            top.tag != "article"
            or not preceding
            or _starts_with_heading(top)
            or self._layout.headline(top, in_article=True)
        ):
            return None
        is_title = self._layout.is_title(
            preceding[-1]
        ) and not self._layout.may_name_site(preceding[-1])
        return self._layout.headline(preceding[-1]) if is_title else None

    def _paragraph_boxes(self) -> Iterator[Term]:
        """Yield the sibling containers with the same nesting structure as the core's container."""
        for element, next_on_path in pairwise(self._path):
            if self._core in _single_child_chain(next_on_path):
                shapes = [term.shape for term in _single_child_chain(next_on_path)]
                matches = [
                    child
                    for child in element.body
                    if [term.shape for term in _single_child_chain(child)] == shapes
                ]
                yield from matches if len(matches) >= _PARAGRAPH_CONTAINERS else ()

    def _continues(self, sibling: Term) -> bool:
        sibling_len, core_len = (
            self._layout.running_text(term) / term.count
            for term in (sibling, self._core)
        )
        is_excluded = sibling.role == FURNITURE or (
            sibling.repeated and not self._core.repeated
        )
        return sibling.shape == self._core.shape or (
            not is_excluded and sibling_len >= CONTINUATION_RATIO * core_len
        )

    def _span(self, element: Term, next_on_path: Path, is_top: bool) -> list[Term]:
        """Return the children from the headline to the end of the body text, keeping repeated groups intact."""

        def is_body(child: Term) -> bool:
            if child in next_on_path or child in self._continuations:
                return True
            if self._is_marked:
                return not _contains_records(child)
            if element.tag == "section" and _is_subsection(child):
                return True
            return element is self._core and (
                _is_body_text(child) or child.tag == "table" or _is_code_block(child)
            )

        groups = element.groups()
        last = max(
            (i for i, group in enumerate(groups) if any(map(is_body, group))),
            default=len(groups),
        )
        headline_indices = (
            i
            for i, group in enumerate(groups[:last])
            if any(map(self._layout.headline, group))
        )
        first = next(headline_indices, 0) if is_top and not self._is_marked else 0
        return [child for group in groups[first : last + 1] for child in group]

    def _content(self, term: Term, is_plain: bool) -> Iterator[TextBlock]:
        """Yield a term's article content blocks. Plain paragraphs inside an ``<article>`` are always included."""
        text_stats = self._layout.usage
        is_plain = (
            is_plain and term.tag in PROSE_TAGS and (not term.names or term.tag == "h1")
        )
        drop_constants = self._varies and not is_plain
        if term.blocks:
            constants = text_stats[term].constants if drop_constants else ()
            yield from (block for block in term.blocks if block.text not in constants)
        elif term.role == HEADER or term.tag == "h1":
            yield from self._heading_blocks(term)
        elif term.role != FURNITURE and term.tag != "article":
            if _is_link_list(term) and (term.names or not _is_paragraph(term)):
                if self._layout.is_title(term):
                    yield from self._heading_blocks(self._layout.headline(term))
            elif not (
                drop_constants
                and term.tag in ("div", "section")
                and self._is_labelled(term)
            ):
                for child in term.body:
                    yield from self._content(child, is_plain)

    def _heading_blocks(self, term: Term) -> Iterator[TextBlock]:
        for heading in self._layout.headings(
            term, in_article=self._is_marked or not self._varies
        ):
            yield from (block for text in heading.texts() for block in text.blocks)

    def _is_labelled(self, element: Term) -> bool:
        """Return whether an element starts with constant text or with the only text common to all its occurrences."""
        texts = list(element.texts())
        counts = Counter(block.text for text in texts for block in text.blocks)
        recurring = [text for text, n in counts.items() if n >= element.count > 1]
        is_constant = any(
            element.first_text in self._layout.usage[text].constants for text in texts
        )
        return is_constant or (
            recurring == [element.first_text]
            and len(counts) > 1
            and element not in self._continuations
        )


def _is_link_list(term: Term) -> bool:
    return 2 * sum(text.size for text in term.texts() if text.tag == LINK) > term.size


def _is_paragraph(term: Term) -> bool:
    return term.tag in PROSE_TAGS and all(child.blocks for child in term.body)


def _is_body_text(term: Term) -> bool:
    """Return whether a term is a paragraph, a list, or a repeated element used as a paragraph."""
    if term.role in (FURNITURE, HEADER):
        return False
    if term.tag in PROSE_TAGS:
        return not _contains_records(term)
    return term.repeated and all(child.blocks for child in term.body)


def _is_subsection(term: Term) -> bool:
    """Return whether a term is a ``<section>`` with a heading followed only by body text, code or subsections."""
    if (
        term.tag != "section"
        or term.role == FURNITURE
        or not _starts_with_heading(term)
    ):
        return False
    return all(
        _is_body_text(child) or _is_code_block(child) or _is_subsection(child)
        for child in term.body[1:]
    )


def _starts_with_heading(term: Term) -> bool:
    return term.tag in HEADINGS or (
        bool(term.body) and _starts_with_heading(term.body[0])
    )


def _is_code_block(term: Term) -> bool:
    """Return whether a term is a ``<pre>`` block, possibly nested in containers added by a syntax highlighter."""
    return any(node.tag == "pre" for node in _single_child_chain(term))


def _single_child_chain(term: Term) -> list[Term]:
    """Return a term and its chain of only children, stopping before any page furniture."""
    if term.role == FURNITURE:
        return []
    return [term, *_single_child_chain(term.body[0])] if len(term.body) == 1 else [term]


def _iter_body_text(term: Term) -> Iterator[Term]:
    for child in filter(_is_body_text, term.body):
        yield from [child] if child.blocks else _iter_body_text(child)


def _contains_records(term: Term) -> bool:
    """Return whether a term is or contains a list of multi-field records, such as reader comments."""
    return any(
        node.repeated
        and node.tag in ("div", "li")
        and len(node.body) > 1
        and (node.tag == "div" or any(field.tag == "div" for field in node.body))
        for node in (term, *_iter_descendants(term))
    )


def _iter_descendants(element: Term) -> Iterator[Term]:
    for child in element.body:
        yield child
        yield from _iter_descendants(child)
