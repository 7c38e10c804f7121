"""Exact rank correlations between all column pairs, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from forgelens.functions.values import all_of, named, all_not_null
from forgelens.operators.ordered import OrderedRows, running_sum
from forgelens.operators.skew import skew_join
from forgelens.sources.scratch import create_small_dataframe, materialize


def compute_rank_correlations(
    df: DataFrame, key: str, columns: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Return Spearman's rho as (dimension_a, dimension_b, n, correlation); rho is null if either column is constant.

    Values are rounded first, and ties get their average rank. Ranks differ between pairs because nulls in the
    other column exclude rows. Each column's distinct values are therefore sorted once, with one count per paired
    column, and a single join attaches all ranks of a value. ``key`` must uniquely identify each row.
    """
    columns = sorted(columns)
    column_indices = range(len(columns))
    values = array(*(F.round(col(name).cast("double"), decimals) for name in columns))
    wide = materialize(df.select(key, values.alias("values")))
    exploded = wide.select("*", posexplode("values").alias("place", "value")).filter(
        all_not_null("value")
    )

    tie_counts = {
        f"ties_{other_idx}": count(col("values")[other_idx])
        for other_idx in column_indices
    }
    ordered = OrderedRows.of(
        exploded.groupBy("place", "value").agg(*named(tie_counts)), ["place"], ["value"]
    )
    cumulative = ordered.up_to_here(
        **{f"through_{name}": running_sum(name) for name in tie_counts}
    ).rows
    mean_ranks = array(
        *(col(f"through_{name}") - (col(name) - 1) / 2 for name in tie_counts)
    )
    ranks = materialize(cumulative.select("place", "value", mean_ranks.alias("ranks")))
    ranked = skew_join(exploded.drop("values"), ranks, ["place", "value"])
    ranks_by_row = ranked.groupBy(key).agg(
        map_from_entries(collect_list(struct("place", "ranks"))).alias("ranks")
    )

    pairs = [list(pair) for pair in combinations(column_indices, 2)]
    pair = col("pair")
    rank_a, rank_b = (
        try_element_at("ranks", pair[side])[pair[1 - side]] for side in (0, 1)
    )
    rank_pairs = ranks_by_row.select(
        "ranks", posexplode(lit(pairs)).alias("number", "pair")
    )
    rank_pairs = rank_pairs.select(
        "number", rank_a.alias("one"), rank_b.alias("other")
    ).filter(all_not_null("one", "other"))
    rho = try_divide(covar_pop("one", "other"), stddev_pop("one") * stddev_pop("other"))
    both_vary = all_of(F.min(side) < F.max(side) for side in ("one", "other"))
    correlation = when(both_vary, greatest(lit(-1.0), least(lit(1.0), rho))).alias(
        "correlation"
    )
    correlations = rank_pairs.groupBy("number").agg(count("*").alias("n"), correlation)
    pair_names = [
        (pair_idx, columns[i], columns[j]) for pair_idx, (i, j) in enumerate(pairs)
    ]
    pair_names = create_small_dataframe(
        df.sparkSession,
        pair_names,
        "number int, dimension_a string, dimension_b string",
    )
    return (
        pair_names.join(correlations, "number", "left").drop("number").fillna({"n": 0})
    )
