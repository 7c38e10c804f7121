"""Wrapper induction: infer a union-free regular expression for a site's pages (Crescenzi, Mecca and Merialdo, 2001).

The wrapper is initialized from the first page. Each subsequent token stream is aligned with it, and
every mismatch generalizes the wrapper:

- differing texts become a slot;
- a span missing from one side becomes a repeated group if it matches an existing span;
- any other missing span becomes optional.

Token streams are balanced, so mismatches are resolved between whole elements, level by level, without
backtracking. The wrapper matches every page seen so far, and each slot stores the texts it matched.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

from forgelens.llm.html_tokens import CLOSE, HEADINGS, LINK, OPEN, TEXT, UNKNOWN

# Elements that make up body text. A layout never fixes their count, so repeats are collapsed from the first page on.
PARAGRAPH_TAGS = HEADINGS | {"p", "pre", TEXT, LINK}
PROSE_TAGS = PARAGRAPH_TAGS | {
    "blockquote",
    "dd",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "li",
    "ol",
    "ul",
}

# Above this count, siblings with the same signature are treated as a list even if no page has a different count.
MAX_FIXED_RUN_LENGTH = 8

# Align siblings in windows of this size to keep the cost linear. Unmatched terms become optional.
_ALIGNMENT_WINDOW_SIZE = 64


class TextBlock(NamedTuple):
    """A block of text with its page index and its position in that page's token stream."""

    page: int
    place: int
    text: str


class Term:
    """A wrapper node: either an element with a ``body``, or a text node (tag TEXT or LINK) with ``blocks``.

    ``joined`` marks a term in the same repeated group as its previous sibling. ``pages`` is a bitmask of the
    pages containing the term, ``count`` is the number of occurrences, and ``size`` is their total text length.
    """

    def __init__(
        self, tag: str, page: int, role: str = UNKNOWN, names: Iterable[str] = ()
    ):
        self.tag = tag
        self.role = role
        self.names = frozenset(names)
        self.body: list[Term] = []
        self.blocks: list[TextBlock] = []
        self.optional = self.repeated = self.joined = False
        self.pages = 1 << page
        self.count = 1
        self.size = 0
        self.first_text = ""
        self.shape: tuple = (tag,)

    def texts(self) -> Iterator[Term]:
        """Yield the text terms in this subtree in document order."""
        if self.blocks:
            yield self
        for child in self.body:
            yield from child.texts()

    def groups(self) -> list[list[Term]]:
        """Split the body into groups, starting a new group at each term that is not ``joined``."""
        starts = [index for index, child in enumerate(self.body) if not child.joined]
        return [
            self.body[start:end] for start, end in pairwise([*starts, len(self.body)])
        ]

    def expression(self) -> str:
        """Format the term as a regular expression, with ``#text`` and ``#link`` for slots and constant text quoted."""
        if self.blocks:
            is_constant = self.pages.bit_count() > 1 and all(
                block.text == self.first_text for block in self.blocks
            )
            return (
                repr(self.first_text)
                if is_constant
                else "#link" if self.tag == LINK else "#text"
            )
        body_expr = " ".join(map(_format_group_expression, self.groups()))
        return (
            f"<{'.'.join([self.tag, *sorted(self.names)])}>{body_expr}</{self.tag}>"
            if self.tag
            else body_expr
        )


def _format_group_expression(group: list[Term]) -> str:
    if len(group) > 1:
        return f"({' '.join(f'({member.expression()})?' for member in group)})+"
    (term,) = group
    quantifier = (
        ("*" if term.optional else "+") if term.repeated else "?" * term.optional
    )
    return f"({term.expression()}){quantifier}" if quantifier else term.expression()


def infer_wrapper(streams: Iterable[str]) -> Term:
    """Infer a wrapper from one or more token streams. Pages are numbered in input order."""
    pages = (_parse_page(stream, page) for page, stream in enumerate(streams))
    wrapper = next(pages)
    for page in pages:
        _generalize(wrapper, page)
    return wrapper


def _parse_page(stream: str, page: int) -> Term:
    """Parse a single page's token stream into a wrapper."""
    stack = [Term("", page)]
    for position, token in enumerate(stream.split("\n") if stream else ()):
        kind, content = token[0], token[1:]
        if kind == OPEN:
            tag, role, *names = content.split(" ")
            stack.append(Term(tag, page, role, names))
        elif kind == CLOSE:
            element = _finalize_element(stack.pop())
            stack[-1].body.append(element)
        else:
            text_term = Term(kind, page)
            text_term.blocks, text_term.size, text_term.first_text = (
                [TextBlock(page, position, content)],
                len(content),
                content,
            )
            stack[-1].body.append(text_term)
    return _finalize_element(stack.pop())


def _finalize_element(element: Term) -> Term:
    body = element.body
    element.size, element.first_text = sum([child.size for child in body]), (
        body[0].first_text if body else ""
    )
    if len(body) > 1:
        signature_counts = Counter([child.shape for child in body])
        repeated_signatures = {
            signature
            for signature, n in signature_counts.items()
            if n > (1 if signature[0] in PROSE_TAGS else MAX_FIXED_RUN_LENGTH)
        }
        element.body = _collapse_repeats(body, repeated_signatures)
    element.shape = _get_signature(element)
    return element


def _get_signature(element: Term) -> tuple:
    """Return the key used to detect repeated siblings.

    Non-paragraph elements without class names are distinguished by their children's signatures.
    """
    if element.names or element.tag in PARAGRAPH_TAGS:
        return element.tag, element.role, element.names
    return element.tag, element.role, frozenset([child.shape for child in element.body])


def _generalize(term: Term, other: Term) -> None:
    """Generalize ``term`` in place to also match everything ``other`` matches, and merge in its text blocks."""
    if term.body or other.body:
        term.body = _merge_sequences(term.body, other.body)
        term.names &= other.names
        term.shape = _get_signature(term)
    term.blocks += other.blocks
    term.optional |= other.optional
    term.repeated |= other.repeated
    term.pages |= other.pages
    term.count += other.count
    term.size += other.size


def _merge_sequences(left: list[Term], right: list[Term]) -> list[Term]:
    """Merge two term sequences. An unmatched term becomes optional unless it repeats a sibling."""
    merged = []
    unmatched_signatures = set()
    left_index = 0
    right_index = 0
    for left_term, right_term in _align_sequences(left, right):
        next_terms = (
            left[left_index : left_index + 1] + right[right_index : right_index + 1]
        )
        left_index = left_index + bool(left_term)
        right_index = right_index + bool(right_term)
        term = left_term or right_term
        term.joined = next_terms[0].joined or next_terms[-1].joined
        if left_term and right_term:
            _generalize(left_term, right_term)
        else:
            term.optional = True
            unmatched_signatures.add(term.shape)
        merged.append(term)
    return _collapse_repeats(merged, unmatched_signatures)


def _collapse_repeats(terms: list[Term], signatures: set[tuple]) -> list[Term]:
    """Merge terms with the given signatures into their first occurrence. Terms in between join the repeated group."""
    if not signatures:
        return terms
    collapsed, first_indices, group_ends = [], {}, {}
    for term in terms:
        index = (
            first_indices.setdefault(term.shape, len(collapsed))
            if term.shape in signatures
            else len(collapsed)
        )
        if index == len(collapsed):
            collapsed.append(term)
        else:
            _generalize(collapsed[index], term)
            collapsed[index].repeated, group_ends[index] = True, len(collapsed)
    end = 0
    for index, term in enumerate(collapsed):
        term.joined |= index < end
        end = max(end, group_ends.get(index, 0))
    return collapsed


def _align_sequences(
    left: list[Term], right: list[Term]
) -> Iterable[tuple[Term | None, Term | None]]:
    """Align two sequences into pairs, preserving order and using None for gaps."""
    if [term.shape for term in left] == [term.shape for term in right]:
        return zip(left, right)
    windows = (
        slice(start, start + _ALIGNMENT_WINDOW_SIZE)
        for start in range(0, max(len(left), len(right)), _ALIGNMENT_WINDOW_SIZE)
    )
    return [
        pair
        for window in windows
        for pair in _find_best_alignment(left[window], right[window])
    ]


def _find_best_alignment(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Find the alignment with the highest total similarity, using dynamic programming over suffixes."""
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            scores[i][j] = max(
                scores[i + 1][j],
                scores[i][j + 1],
                scores[i + 1][j + 1] + _score_similarity(left[i], right[j]),
            )
    i = j = 0
    while i < len(left) or j < len(right):
        skip_left = i < len(left) and scores[i][j] == scores[i + 1][j]
        skip_right = not skip_left and scores[i][j] == scores[i][j + 1]
        yield None if skip_right else left[i], None if skip_left else right[j]
        i, j = i + (not skip_right), j + (not skip_left)


def _score_similarity(left: Term, right: Term) -> float:
    """Score the similarity of two terms, returning 0 if they are incompatible.

    Equal text is the strongest alignment signal, and similar size breaks ties.
    """
    if left.tag != right.tag or left.role != right.role:
        return 0
    if (
        left.names != right.names
        and left.names.isdisjoint(right.names)
        and left.tag not in ("article", "main")
    ):
        return 0
    mean_sizes = left.size / left.count, right.size / right.count
    return (
        1
        + 2 * (left.shape == right.shape)
        + 4 * (left.first_text == right.first_text)
        + min(mean_sizes) / max(mean_sizes)
    )
