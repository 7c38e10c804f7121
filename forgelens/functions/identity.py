"""Extract an event's actor, repository and target, whose source fields vary across archive schema versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, when

from forgelens.functions.text import first_non_empty, repo_key

# Candidate source fields for each attribute of a stored event, in priority order.
LOGIN_FIELDS = ("actor.login", "payload.actor", "actor_attributes.login", "actor_text")
REPO_FIELDS = ("repo.url", "repository.url", "head.repo.url", "payload.repo")
CREATED_REPO_FIELDS = ("repository.url", "repo.url", "head.repo.url", "payload.repo")
TARGET_FIELDS = ("payload.target", "target")


def login() -> Column:
    """Return the login of the actor who triggered a stored event."""
    return first_non_empty(*LOGIN_FIELDS)


def repo(fields: Sequence[str] = REPO_FIELDS) -> Column:
    """Extract ``owner/name`` from a stored event's first non-empty URL, with no fallback if that URL is invalid."""
    return repo_key(first_non_empty(*fields))


def target(field: str) -> Column:
    """Return a field of the followed user from the first target struct with a non-empty login."""
    preferred, fallback = TARGET_FIELDS
    preferred_value = when(col(f"{preferred}.login") != "", col(f"{preferred}.{field}"))
    return preferred_value.when(
        col(f"{fallback}.login") != "", col(f"{fallback}.{field}")
    )


def event_order_struct(*columns: Column | str) -> Column:
    """Build a struct that sorts by timestamp, then event id, with ``columns`` as additional fields.

    Its ``min`` and ``max`` select a group's first and last event using map-side aggregation, whereas
    a window function would sort the whole group in a single task.
    """
    return struct("created_at", "event_id", *columns)
