"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Distinct fingerprints are sorted by popcount and split into tiles. Exact Hamming distances are computed
for each pair of tiles by XOR and bit count, unless their popcounts differ by more than the radius,
which rules out any match. Each task emits a spanning forest of the edges it finds instead of all
matching pairs, and a connected components pass merges the forests.

Popcount pruning alone skips less than half of all pairs, which would leave the work quadratic. Tiles are
therefore built within candidate groups that preserve every match: two fingerprints within radius r differ
in at most r of their bit blocks, so they share a group for at least one combination of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from forgelens.llm.documents import (
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    get_shuffle_partitions,
)
from forgelens.llm.words import (
    NON_SPACE_FOLDED,
    TokenizedTexts,
    concat_ranges,
    split_text_batches,
)
from forgelens.operators.graph.components import connected_components
from forgelens.operators.skew import skew_join
from forgelens.sources.scratch import materialize, materialize_with_metrics

HASH_SEED = 42

# Fingerprints per tile, per group on average, and per slice of a skewed group. These do not affect the results.
TILE_SIZE = 256
GROUP_SIZE = 2048
SLICE_SIZE = 8192


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return (doc, fingerprint) for each row, with the fingerprint as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates.
    Words are separated by ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words``
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    return select_keyed_texts(docs).mapInArrow(
        partial(_fingerprint_batches, shingle_words),
        f"{DOC_KEY_SCHEMA}, fingerprint bigint",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return doc_id, fingerprint, component_id, component_size, is_first and text_hash for each row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, including texts with
    no words. component_id is the smallest id in the connected component, and is null only if all its
    ids are null. ``is_first`` flags the rows of exactly one document per component: the one with that
    id, with ties broken by the smallest text hash. component_size is the component's row count.
    """
    if not 0 <= radius < 32 or shingle_words < 1:
        raise ValueError(
            "the radius must lie between 0 and 31, and a shingle needs a word"
        )
    doc_fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("doc.doc_id").isNull().alias("lacks_id"), "doc")
    distinct = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    distinct, metrics = materialize_with_metrics(distinct, count=F.count("*"))

    edges = link_fingerprints(distinct.select("fingerprint"), metrics["count"], radius)
    node_groups = connected_components(edges, finish=_find_local_components)
    clustered = distinct.join(
        node_groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = materialize(
        clustered.withColumn("group", coalesce("group", "fingerprint"))
    )
    components = clustered.groupBy("group").agg(
        F.min("first").doc.alias("first"), F.sum("size").alias("component_size")
    )
    labels = skew_join(
        clustered.select("fingerprint", "group"), components, ["group"]
    ).drop("group")
    return skew_join(doc_fingerprints, labels, ["fingerprint"]).select(
        "doc.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
        (col("doc") == col("first")).alias("is_first"),
        "doc.text_hash",
    )


def link_fingerprints(fingerprints: DataFrame, count: int, radius: int) -> DataFrame:
    """Return (source, target) edges that yield the same connected components as all pairs within ``radius``.

    The input holds ``count`` distinct fingerprints. A skewed group, such as one with a large cluster of
    near duplicates, is split into slices, and each pair of slices is processed as a separate unit of work.
    """
    n_groups = max(math.ceil(count / GROUP_SIZE), get_shuffle_partitions(fingerprints))
    fingerprint = col("fingerprint")
    members = fingerprints.select(
        fingerprint,
        posexplode(lit(_block_masks(count, radius))).alias("choice", "mask"),
    )
    bucket = pmod(xxhash64(fingerprint.bitwiseAND(col("mask"))), lit(n_groups))
    members = members.select(
        fingerprint, (col("choice").cast("bigint") * n_groups + bucket).alias("group")
    )
    skewed_groups = (
        members.groupBy("group")
        .agg(ceil(F.count("*") / SLICE_SIZE).alias("slices"))
        .filter("slices > 1")
    )
    members = skew_join(members, materialize(skewed_groups), ["group"], "left")

    n_slices = coalesce("slices", lit(1))
    salt = pmod(xxhash64(fingerprint, "group"), n_slices)
    other_salt = col("other")
    replicated = members.withColumn("other", explode(sequence(lit(0), n_slices - 1)))
    salted = replicated.select(
        fingerprint,
        "group",
        least(salt, other_salt).alias("low"),
        greatest(salt, other_salt).alias("high"),
    )

    def build_edges(slice_pair: pa.Table) -> pa.Table:
        return _build_spanning_edges(
            slice_pair["fingerprint"].to_numpy().view(np.uint64), radius
        )

    # Rows are small but expensive to process, so set the partition count explicitly instead of by data size.
    group_keys = ["group", "low", "high"]
    repartitioned = salted.repartition(
        get_shuffle_partitions(fingerprints), *group_keys
    )
    return repartitioned.groupBy(*group_keys).applyInArrow(
        build_edges, "source bigint, target bigint"
    )


def _find_local_components(links: DataFrame) -> DataFrame:
    """Return (node, group) labels for the bounded set of edges remaining after distributed contraction."""

    def label_components(edges: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [edges["source"].to_numpy(), edges["target"].to_numpy()],
            return_inverse=True,
        )
        return pa.table(
            {
                "node": nodes,
                "group": nodes[
                    _union_pairs(np.arange(len(nodes)), *endpoints.reshape(2, -1))
                ],
            }
        )

    return links.groupBy().applyInArrow(label_components, "node bigint, group bigint")


def _block_masks(count: int, radius: int) -> list[int]:
    """Return a signed bitmask for each way to omit ``radius`` blocks, using the fewest blocks that keep groups small."""
    bits_needed = math.log2(max(count / GROUP_SIZE, 1))
    n_blocks = next(
        (
            n_blocks
            for n_blocks in range(radius + 1, 64)
            if 64 // n_blocks * (n_blocks - radius) >= bits_needed
        ),
        64,
    )
    block_bits = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(selected) for selected in combinations(block_bits, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_spanning_edges(values: np.ndarray, radius: int) -> pa.Table:
    """Compare distinct fingerprints tile by tile, and return edges from each component's root to its other members."""
    values = values[np.lexsort((values, np.bitwise_count(values)))]
    popcounts = np.bitwise_count(values).astype(int)
    roots = np.arange(len(values))
    for left in range(0, len(values), TILE_SIZE):
        tile = values[left : left + TILE_SIZE]
        for right in range(left, len(values), TILE_SIZE):
            if popcounts[right] - popcounts[left + len(tile) - 1] > radius:
                break
            distances = np.bitwise_count(
                tile[:, None] ^ values[right : right + TILE_SIZE]
            )
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            roots = _union_pairs(roots, left + rows, right + columns)
    has_parent = roots != np.arange(len(values))
    signed_values = values.view(np.int64)
    return pa.table(
        {
            "source": signed_values[roots[has_parent]],
            "target": signed_values[has_parent],
        }
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (``left``, ``right``) pair with vectorized union-find and return every element's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    for batch in split_text_batches(batches):
        words = TokenizedTexts.of(batch["text"], NON_SPACE_FOLDED)
        n_words = words.counts()
        n_shingles = np.where(
            n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0
        )
        starts, text_indices = concat_ranges(words.bounds[:-1], n_shingles), np.repeat(
            np.arange(len(n_words)), n_shingles
        )
        shingles = words.phrases(
            starts, starts + np.minimum(n_words, shingle_words)[text_indices]
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
        )
        # A histogram for each of the eight bytes is much cheaper than counting 64 bits individually.
        bit_counts = [
            np.bincount(
                text_indices * 256 + byte, minlength=len(n_words) * 256
            ).reshape(-1, 256)
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"doc": batch["doc"], "fingerprint": majority_bits.view("<i8").ravel()}
        )
