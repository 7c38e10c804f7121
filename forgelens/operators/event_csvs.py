"""Parse and normalize the seven kinds of event CSV, where one field can have a separate column per archive format."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    inline,
    isnull,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)

from forgelens.functions import text
from forgelens.functions.cells import split_fields
from forgelens.functions.times import parse_time
from forgelens.functions.values import (
    any_of,
    with_optimizer_barrier,
    first_matching_reason,
    named,
    all_not_null,
    sum_or_zero,
)
from forgelens.operators.skew import skew_join
from forgelens.operators.tracking import LIST_KIND

# Columns for each kind, all read as strings. Stages run in this order.
COLUMNS_BY_KIND = {
    "team-adds": (
        "created_at",
        "actor",
        "actor.login",
        "actor_attributes.login",
        "repository.url",
        "repo.url",
        "payload.repository.url",
    ),
    "member-adds": (
        "created_at",
        "payload.member",
        "payload.member.login",
        "repository.url",
        "payload.repository.url",
        "repo.url",
    ),
    "created": (
        "type",
        "payload.object",
        "payload.ref_type",
        "repository.url",
        "repo.url",
        "created_at",
    ),
    "pulls": (
        "actor.login",
        "created_at",
        "payload.actor",
        "head.repo.url",
        "repo.url",
    ),
    "follows": (
        "actor",
        "created_at",
        "actor.login",
        "actor_attributes.login",
        "payload.target.login",
        "target.login",
        "payload.target.followers",
        "target.followers",
        "payload.target.repos",
        "target.repos",
    ),
    "issues": (
        "actor",
        "created_at",
        "actor.login",
        "payload.actor",
        "actor_attributes.login",
        "repo.url",
        "repository.url",
    ),
    "pushes": (
        "created_at",
        "actor.login",
        "payload.actor",
        "actor_attributes.login",
        "repository.url",
        "repo.url",
    ),
}

# Source columns merged into each normalized field. Not every kind has all of them.
COLUMN_ALIASES = {
    "username": (
        "actor",
        "actor.login",
        "payload.actor",
        "actor_attributes.login",
        "payload.member.login",
        "payload.member",
    ),
    "repository": (
        "repository.url",
        "repo.url",
        "payload.repository.url",
        "head.repo.url",
    ),
    "object": ("payload.object", "payload.ref_type"),
    "target": ("payload.target.login", "target.login"),
    "target_followers": ("payload.target.followers", "target.followers"),
    "target_repos": ("payload.target.repos", "target.repos"),
}

ACTIVITY_KINDS = ("member-adds", "pulls", "issues", "pushes")
JOIN_MODES = ("inner", "left")
VALIDATED_FIELDS = ("username", "repository", "object", "target")
STAGE_SCHEMA = "record_id bigint, kind string, created_at timestamp, " + ", ".join(
    f"{name} string" for name in COLUMN_ALIASES
)


def infer_file_kind(file_name: Column) -> Column:
    """Extract the kind from a file name matching KIND.csv or KIND-*.csv; return null for any other name."""
    kind_pattern = "|".join([*COLUMNS_BY_KIND, LIST_KIND])
    return text.non_empty(
        regexp_extract(file_name, rf"(?s)^({kind_pattern})(?:-.*)?\.csv\z", 1)
    )


def get_separator(kind: Column) -> Column:
    """Return the field separator for a file kind."""
    return when(kind == LIST_KIND, ";").otherwise(",")


def _declared_columns() -> Column:
    return coalesce(
        *(
            when(col("kind") == kind, lit(list(columns)))
            for kind, columns in COLUMNS_BY_KIND.items()
        )
    )


def _with_cells(records: DataFrame) -> DataFrame:
    cells = with_optimizer_barrier(split_fields(col("raw_text"), ","))
    return records.filter(col("kind").isin(*COLUMNS_BY_KIND)).withColumns(
        {"cells": cells, "columns": _declared_columns()}
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse event CSV records into ``cells``, skipping headers and setting ``reason`` on malformed records."""
    reason = first_matching_reason(
        unclosed_quote=isnull("cells"), too_many_cells=size("cells") > size("columns")
    )
    return _with_cells(records.filter(col("record_no") > 1)).withColumn(
        "reason", reason
    )


def filter_malformed_records(parsed: DataFrame) -> DataFrame:
    """Return malformed records. Records with too few cells are still valid: their missing cells are null."""
    return parsed.filter(all_not_null("reason")).select(
        "record_id", "kind", "file_name", "record_no", "raw_text", "reason"
    )


def unexpected_headers(records: DataFrame) -> DataFrame:
    """Return header records that do not match the expected columns for their kind."""
    headers = _with_cells(records.filter(col("record_no") == 1))
    return headers.filter(~col("cells").eqNullSafe(col("columns"))).select(
        "kind", "file_name", "raw_text"
    )


def _normalize_cell(column: str, url_prefixes: Sequence[str]) -> Column:
    """Normalize a cell to a login, repository or timestamp where applicable; return null if the kind lacks the column."""
    index_cases = (
        when(col("kind") == kind, names.index(column))
        for kind, names in COLUMNS_BY_KIND.items()
        if column in names
    )
    cell = get("cells", coalesce(*index_cases))
    if column == "created_at":
        return parse_time(cell)
    if column.endswith(".url"):
        return text.without_url_prefixes(cell, url_prefixes)
    if column == "payload.member":
        return text.member_login(cell)
    if column == "actor":
        return when(col("kind") == "follows", text.printed_actor_login(cell)).otherwise(
            cell
        )
    return cell


def get_normalized_fields(kind: str) -> list[str]:
    """Return the normalized fields for which ``kind`` has source columns."""
    return [
        name
        for name, columns in COLUMN_ALIASES.items()
        if set(columns) & set(COLUMNS_BY_KIND[kind])
    ]


def _with_normalized_fields(
    parsed: DataFrame, url_prefixes: Sequence[str]
) -> DataFrame:
    candidate_values = {
        name: text.distinct_non_empty_values(
            [_normalize_cell(column, url_prefixes) for column in columns]
        )
        for name, columns in COLUMN_ALIASES.items()
    }
    return parsed.withColumns(
        {"created_at": _normalize_cell("created_at", url_prefixes), **candidate_values}
    )


def normalize(
    parsed: DataFrame, url_prefixes: Sequence[str] = text.URL_PREFIXES
) -> DataFrame:
    """Normalize records of all kinds to a common schema. Only malformed records keep their ``raw_text``."""
    column_exprs = {name: text.merged(name) for name in COLUMN_ALIASES} | {
        "raw_text": when(all_not_null("reason"), col("raw_text"))
    }
    return (
        _with_normalized_fields(parsed, url_prefixes)
        .withColumns(column_exprs)
        .drop("cells", "columns")
    )


def filter_valid_records(
    normalized: DataFrame, kinds: Iterable[str] = COLUMNS_BY_KIND
) -> DataFrame:
    """Return well-formed records of the given kinds, projected to ``STAGE_SCHEMA``."""
    valid_records = normalized.filter(isnull("reason") & col("kind").isin(*kinds))
    return valid_records.select("record_id", "kind", "created_at", *COLUMN_ALIASES)


def get_head_and_tail_rows(records: DataFrame, limit: int) -> DataFrame:
    """Return each kind's ``first_rows`` and ``last_rows`` by record_id. Each task shuffles only ``limit`` rows per list."""

    def collect_top_rows(output_col: str, order_by: Column) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("kind").orderBy(order_by))
        top_rows = records.withColumn("place", row_number).filter(col("place") <= limit)
        return top_rows.groupBy("kind").agg(
            sort_array(collect_list(struct(*records.columns))).alias(output_col)
        )

    return collect_top_rows("first_rows", asc("record_id")).join(
        collect_top_rows("last_rows", desc("record_id")), "kind"
    )


def build_quality_report(
    parsed: DataFrame, url_prefixes: Sequence[str] = text.URL_PREFIXES
) -> DataFrame:
    """Count records per kind, and how many are malformed, short, incomplete or have conflicting values."""

    def is_missing(field: str) -> Column:
        return col("kind").isin(
            [kind for kind in COLUMNS_BY_KIND if field in get_normalized_fields(kind)]
        ) & (size(field) == 0)

    quality_checks = {
        "n_short": size("cells") < size("columns"),
        "n_bad_time": isnull("created_at"),
        **{f"n_no_{name}": is_missing(name) for name in VALIDATED_FIELDS},
        "n_conflicts": any_of(size(name) > 1 for name in COLUMN_ALIASES),
    }
    counts = {
        name: count_if(isnull("reason") & condition)
        for name, condition in quality_checks.items()
    }
    by_kind = _with_normalized_fields(parsed, url_prefixes).groupBy("kind")
    return by_kind.agg(
        count("*").alias("n_records"),
        count("reason").alias("n_malformed"),
        *named(counts),
    )


def profile_columns(parsed: DataFrame) -> DataFrame:
    """Return the null count, exact distinct count and inferred type for each kind and column."""
    value_counts = (
        parsed.filter(isnull("reason"))
        .select(
            "kind", inline(arrays_zip("columns", "cells")).alias("column_name", "cell")
        )
        .groupBy("kind", "column_name", text.non_empty("cell").alias("value"))
        .agg(count("*").alias("records"))
    )
    value = col("value")
    distinct_count = count("value")
    value_type = first_matching_reason(
        empty=distinct_count == 0,
        time=count(parse_time(value)) == distinct_count,
        integer=bool_and(value.rlike(r"^-?[0-9]+\z")),
        text=lit(True),
    )
    return value_counts.groupBy("kind", "column_name").agg(
        F.sum("records").alias("n_records"),
        sum_or_zero(when(value.isNull(), col("records"))).alias("n_null"),
        distinct_count.alias("n_distinct"),
        value_type.alias("value_type"),
    )


def validate_join_mode(mode: str) -> None:
    """Raise ``ValueError`` if ``mode`` is not in ``JOIN_MODES``."""
    if mode not in JOIN_MODES:
        raise ValueError(
            f"unknown join mode {mode!r}; choose one of {', '.join(JOIN_MODES)}"
        )


def with_repo_creation(
    activities: DataFrame, create_events: DataFrame, mode: str = "inner"
) -> DataFrame:
    """Join normalized activities to their repository's creation events, returning one row per match.

    ``inner`` drops activities with no matching creation event and includes ``creation_record_id``;
    ``left`` keeps them and includes a ``has_creation`` flag instead.
    """
    validate_join_mode(mode)
    repo_creations = create_events.filter(col("object") == "repository").select(
        "repository",
        col("record_id").alias("creation_record_id"),
        col("created_at").alias("repo_created_at"),
    )
    activity_cols = ("kind", "created_at", "username", "repository")
    joined = skew_join(
        activities.select("record_id", *activity_cols),
        repo_creations,
        ["repository"],
        mode,
    )
    if mode == "inner":
        return joined.select(
            "record_id", "creation_record_id", *activity_cols, "repo_created_at"
        )
    return joined.select(
        "record_id",
        *activity_cols,
        "repo_created_at",
        all_not_null("creation_record_id").alias("has_creation"),
    )
