"""Extract fields from the HTML of issue pages.

The patterns accept any attribute order, quoting style and tag case, and use possessive
quantifiers to keep matching time linear on very long pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat,
    element_at,
    get,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from forgelens.functions.entities import decoded
from forgelens.functions.text import non_empty
from forgelens.functions.times import parse_time
from forgelens.functions.values import let, named

# CSS classes of the elements to extract from an issue page.
TIME_CLASS = "js-relative-date"
AUTHOR_CLASS = "author"
CLOSING_CLASS = "discussion-event-status-closed"
LABEL_CLASS = "label"

_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_TAG = rf"</?[a-zA-Z]{_REST_OF_TAG}"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_UNRENDERED = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s>]).*?(?:</\1\s*>|\z))"


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a regex matching from the end of a tag name to the start of the given attribute's value."""
    attribute_pattern = rf"(?i:{attribute})\s*+=\s*+"
    return rf"(?:[\s/]*+(?!{attribute_pattern})[^\s=/>]++(?:\s*+=\s*+{_VALUE})?+)*+[\s/]*+{attribute_pattern}"


def _class_equals_pattern(tag: str, name: str) -> str:
    """Build a regex matching ``<tag`` where the class attribute is exactly ``name``."""
    return rf"""<(?i:{tag})(?=\s)(?={_attribute_prefix_pattern("class")}(?:"{name}"|'{name}'|{name}[\s>]))"""


def _class_contains_pattern(tag: str, substring: str) -> str:
    """Build a regex matching ``<tag`` where the class attribute contains ``substring``."""
    return rf"""<(?i:{tag})(?=\s)(?={_attribute_prefix_pattern("class")}(?:"[^"]*?|'[^']*?|[^\s"'>]*?){substring})"""


def _element_content(after_start_tag: Column, tag: str) -> Column:
    """Extract an element's inner HTML from all text after its start tag, handling nested tags of the same name."""
    segments = split(concat(lit(" "), after_start_tag), rf"(?i)<(?=/?{tag}[\s/>])")

    def consume_segment(acc: Column, segment: Column) -> Column:
        depth = acc.depth + when(segment.startswith("/"), -1).when(
            segment.startswith(" "), 0
        ).otherwise(1)
        length = acc.length + when(depth > 0, F.length(segment) + 1).otherwise(0)
        return when(acc.depth == 0, acc).otherwise(
            struct(depth.alias("depth"), length.alias("length"))
        )

    # Each segment adds 1 for the "<" removed by the split. Start at -2: the first has no "<" and is padded by a space.
    initial_state = struct(lit(1).alias("depth"), lit(-2).alias("length"))
    return left(
        after_start_tag, aggregate(segments, initial_state, consume_segment).length
    )


def _visible_text(content: Column) -> Column:
    """Strip HTML tags and decode entities."""
    return let(regexp_replace(content, _TAG, ""), decoded)


def strip_unrendered(html: Column | str) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for markup."""
    return regexp_replace(html, _UNRENDERED, "")


def extract_first_timestamp(markup: Column) -> Column:
    """Return the timestamp of the first relative-date ``time`` element, or null if missing or unparseable."""
    datetime_pattern = rf"""(?:{_attribute_prefix_pattern("datetime")}["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
    return let(
        regexp_extract(
            markup, _class_equals_pattern("time", TIME_CLASS) + datetime_pattern, 1
        ),
        parse_time,
    )


def extract_first_author(markup: Column) -> Column:
    """Return the untrimmed text of the first author link, or null if missing or empty."""
    link_pattern = rf"(?s){_class_equals_pattern('a', AUTHOR_CLASS)}{_REST_OF_TAG}(.*?)(?:</[aA]\s*>|\z)"
    return non_empty(let(regexp_extract(markup, link_pattern, 1), _visible_text))


def extract_closing_block(markup: Column) -> Column:
    """Return the inner HTML of the last "closed this" block, or null if there is none."""
    segments = split(
        markup, _class_contains_pattern("div", CLOSING_CLASS) + _REST_OF_TAG
    )
    return let(
        segments,
        lambda parts: when(
            size(parts) > 1, _element_content(element_at(parts, -1), "div")
        ),
    )


def extract_label_texts(markup: Column) -> Column:
    """Return the non-empty, untrimmed texts of all label spans in document order, or an empty array for null input.

    The page is tokenized once, so the cost is linear in the size of the page and its labels, regardless of nesting.
    """
    all_tokens = regexp_extract_all(
        coalesce(markup, lit("")), lit(rf"{_TAG}|[^<]++|<"), 0
    )
    span_and_text_tokens = F.filter(
        all_tokens, lambda token: ~_is_tag(token) | token.rlike(r"^</?(?i:span)[\s/>]")
    )

    def extract_labels(tokens: Column) -> Column:
        indexed = transform(
            tokens,
            lambda token, index: struct(token.alias("token"), index.alias("place")),
        )
        tags = transform(
            F.filter(indexed, lambda tag: _is_tag(tag.token)),
            lambda tag, i: tag.withField("number", i),
        )

        def extract_span_texts(texts: Column) -> Column:
            spans = let(
                let(tags, _sort_tags_by_depth),
                lambda sorted_tags: _label_spans(sorted_tags, size(texts)),
            )
            raw_labels = transform(
                spans,
                lambda span: array_join(
                    F.slice(texts, span.start + 1, span.length), ""
                ),
            )
            return transform(raw_labels, decoded)

        return let(F.filter(tokens, lambda token: ~_is_tag(token)), extract_span_texts)

    return array_remove(let(span_and_text_tokens, extract_labels), "")


def _is_tag(token: Column) -> Column:
    return token.startswith("<") & (token != "<")


def _sort_tags_by_depth(tags: Column) -> Column:
    """Sort span tags by nesting depth, then position, so each end tag directly follows its start tag."""

    def build_sort_struct(tag: Column, depth: Column) -> Column:
        fields = {
            "depth": depth,
            "number": tag.number,
            "texts": tag.place - tag.number,
            "token": tag.token,
        }
        return struct(*named(fields))

    start_tags = F.filter(tags, lambda tag: ~tag.token.startswith("</"))
    end_tags = F.filter(tags, lambda tag: tag.token.startswith("</"))
    return sort_array(
        concat(
            transform(
                start_tags,
                lambda tag, index: build_sort_struct(tag, 2 * index - tag.number + 1),
            ),
            transform(
                end_tags,
                lambda tag, index: build_sort_struct(tag, tag.number - 2 * index),
            ),
        )
    )


def _label_spans(sorted_tags: Column, text_token_count: Column) -> Column:
    """Return each label span's text token range, in document order. An unclosed span extends to the end of the page."""

    def get_label_range(tag: Column, index: Column) -> Column:
        next_tag = get(sorted_tags, index + 1)
        end = when(next_tag.depth == tag.depth, next_tag.texts).otherwise(
            text_token_count
        )
        fields = struct(
            tag.number.alias("number"),
            tag.texts.alias("start"),
            (end - tag.texts).alias("length"),
        )
        return when(
            tag.token.rlike(f"^{_class_contains_pattern('span', LABEL_CLASS)}"), fields
        )

    return sort_array(array_compact(transform(sorted_tags, get_label_range)))
