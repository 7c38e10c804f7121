"""Compute the parser state at the start of each file part with a parallel prefix scan.

The meaning of a character depends on every preceding quote, but a part can only start outside or inside quotes.
For both cases, each part computes a state transition: its final quote state and its change to a counter, such as
the record count. Transitions are composed in an up-sweep and propagated in a down-sweep, giving each part its
*scan state*: the quote state and count at its start (Blelloch, 1990). Only the transitions are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from forgelens.sources.scratch import materialize
from forgelens.sources.text_parts import TextParts

FAN_OUT = 32

PART_KEY = ["file_name", "position"]
_TRANSITION_START_STATES = {"from_outside": False, "from_inside": True}


def standing(quoted: Column, total: Column) -> Column:
    """Build a scan state struct from a quote state and a count."""
    return struct(quoted.alias("quoted"), total.cast("bigint").alias("total"))


def reopened(quoted: Column) -> Column:
    """Return a part's text, prepending an opening quote if it starts inside quotes."""
    return concat(when(quoted, '"').otherwise(""), "text")


def with_scan_states(
    parts: TextParts, transition_fn: Callable[[bool], Column]
) -> DataFrame:
    """Add the scan state at the start of each part as the ``standing`` column.

    ``transition_fn`` takes a part's initial quote state and returns its end state, counting from 0.
    """
    if not parts.last_position:
        return parts.rows.withColumn("standing", _initial_state(quoted=False))
    transitions = materialize(
        parts.rows.select(
            *PART_KEY,
            *(
                transition_fn(quoted).alias(name)
                for name, quoted in _TRANSITION_START_STATES.items()
            ),
        )
    )
    return parts.rows.join(
        materialize(
            _compute_start_states(
                transitions, FAN_OUT * parts.size, parts.last_position
            )
        ),
        PART_KEY,
    )


def _initial_state(quoted: bool) -> Column:
    return standing(lit(quoted), lit(0))


def _apply_transitions(members: Column | str, start: Column) -> Column:
    """Return the scan state after applying the transitions of consecutive parts, or groups of parts, to ``start``."""

    def update_state(acc: Column, member: Column) -> Column:
        transition = when(acc.quoted, member.from_inside).otherwise(member.from_outside)
        return standing(transition.quoted, acc.total + transition.total)

    return aggregate(members, start, update_state)


def _compute_start_states(
    transitions: DataFrame, span: int, last_position: int
) -> DataFrame:
    """Compute each part's start state recursively, treating every ``span`` bytes as one part at the next level."""
    position = col("position")
    members = sort_array(collect_list(struct("position", *_TRANSITION_START_STATES)))
    groups = transitions.groupBy(
        "file_name", (position - position % span).alias("position")
    ).agg(members.alias("members"))
    if span > last_position:
        group_states = groups.withColumn("standing", _initial_state(quoted=False))
    else:
        composed = {
            name: _apply_transitions("members", _initial_state(quoted))
            for name, quoted in _TRANSITION_START_STATES.items()
        }
        group_states = groups.join(
            _compute_start_states(
                groups.withColumns(composed), FAN_OUT * span, last_position
            ),
            PART_KEY,
        )

    def with_start_state(member: Column, index: Column) -> Column:
        return struct(
            member.position,
            _apply_transitions(F.slice("members", 1, index), col("standing")),
        )

    return group_states.select(
        "file_name",
        inline(transform("members", with_start_state)).alias("position", "standing"),
    )
