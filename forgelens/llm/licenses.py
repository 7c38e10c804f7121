"""License detection with MinHash banding, using only built-in Spark functions.

Texts are split into overlapping windows of ``WINDOW_SHINGLES`` shingles. When a window's MinHash in a band matches
a template shingle, it votes for the offset at which that template would start. Passages with enough votes become
candidates, which are verified by exact containment: the fraction of the template's shingles they contain.

Each band is a single MinHash value, because the Jaccard similarity of a window and a template is always low.
A window of w shingles, k of them from the template, votes with probability k / w. With b bands, a passage containing
s distinct template shingles expects m = b * s / w votes, regardless of their positions. It gets no votes with
probability at most exp(-m), and fewer than m - sqrt(2 * m * L) with probability at most exp(-L) (Chernoff).
Each template's band count and vote threshold (``quorum``) are derived from these bounds. Templates too short
for the bounds fall back to an exact lookup of every shingle, which has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from forgelens.functions.values import named
from forgelens.llm.documents import document_key, text_or_empty
from forgelens.llm.license_templates import (
    MENTION,
    TEMPLATES,
    PLACEHOLDER_PATTERN,
    Template,
)
from forgelens.sources.scratch import materialize

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
MAX_BANDS = 8

# Templates with fewer shingles must match in full, because a different version number means a different license.
SHORT_SHINGLES = 12

# Insertions and deletions may shift matching words by this fraction of the template's length.
SLACK_RATIO = 0.25

# Clamp a match to this margin around the span implied by its mean shift, even if adjacent text repeats parts of it.
DRIFT_WORDS = 32

# Template shingles are broadcast, so the total template size is limited.
MAX_TEMPLATE_CHARACTERS = 8 << 20

# Maximum number of 64-bit blocks in the broadcast bitmap of documents with candidates.
_BITMAP_BLOCKS = 1 << 20

_BUCKET_WORDS = 64
_WORD = r"[\p{L}\p{N}]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return doc_id, has_license, ``licenses``, ``mentions``, ``matches`` and text_hash for every input row.

    ``licenses`` lists the licenses whose text or notice appears in the document, and ``mentions`` those that are
    only named; both are sorted. Each match has the passage's word range, the license, the template kind and the
    fraction of template shingles found (``containment``). Words are case-insensitive runs of letters and digits.

    A passage is assigned to the template with the best score (matched minus missing shingles), with ties broken by
    template order. As a result, licenses quoted inside a license text are not reported, and an unlisted license
    similar to a listed one is reported as that license, with containment below 1. Texts without a match, including
    null and empty texts, get empty lists. Templates shorter than three words never match.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"one scan takes templates of 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    shingles = _template_shingles(docs.sparkSession, templates)
    template_df = materialize(_with_bands(shingles, min_containment, miss_probability))
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    matches = _drop_overlapping_matches(
        _verify_candidates(
            texts, materialize(_find_candidates(texts, template_df)), template_df
        )
    )
    doc_matches = matches.groupBy("doc").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    match_list = coalesce("matches", array())
    licenses = sort_array(
        array_distinct(
            F.filter(match_list, lambda match: match.kind != MENTION).license
        )
    )
    columns = {
        "has_license": F.size(licenses) > 0,
        "licenses": licenses,
        "mentions": sort_array(array_except(match_list.license, licenses)),
        "matches": match_list,
    }
    return (
        texts.select("doc")
        .join(doc_matches, "doc", "left")
        .select("doc.doc_id", *named(columns), "doc.text_hash")
    )


def _words(text: str, pattern: str = _WORD) -> Column:
    return regexp_extract_all(lower(text), lit(pattern), 0).alias("words")


def _shingle_at(position: Column) -> list[Column]:
    return [get("words", position + offset) for offset in range(SHINGLE_WORDS)]


def _band_hash(shingle_hash: str, band: Column) -> Column:
    """Hash a shingle for one band. Each band has its own salt, so the minimum hash alone serves as the join key."""
    return xxhash64(col(shingle_hash).bitwiseXOR(xxhash64(band)))


def _template_shingles(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Return one row per placeholder-free shingle, with its offset (``place``) and template ``size`` in shingles."""
    zipped = arrays_zip(
        *(
            lit(list(values)).alias(name)
            for name, values in zip(Template._fields, zip(*templates))
        )
    )
    df = spark.range(1, numPartitions=1).select(
        posexplode(zipped).alias("template", "fields")
    )
    df = df.select(
        "template",
        "fields.license",
        "fields.kind",
        _words("fields.text", f"{PLACEHOLDER_PATTERN}|{_WORD}"),
    )
    df = df.withColumn("place", explode(sequence(lit(0), F.size("words"))))
    words = _shingle_at(col("place"))
    shingle_hash = xxhash64(*map(xxhash64, words))
    columns = {
        "length": F.size("words"),
        "shingle": concat_ws(" ", *words),
        "hash": shingle_hash,
    }
    df = (
        df.withColumns(columns)
        .filter(words[-1].isNotNull() & ~col("shingle").contains("<<"))
        .drop("words")
    )
    size, occurrences = (
        count("*").over(Window.partitionBy("template", *keys))
        for keys in ([], ["shingle"])
    )
    return df.withColumns({"size": size, "is_unique": occurrences == 1})


def _with_bands(
    shingles: DataFrame, min_containment: float, miss_probability: float
) -> DataFrame:
    """Add each template's ``needed`` shingle count, ``slack`` in words, ``bands`` (0 if too short) and ``quorum``."""
    size = col("size")
    neg_log_miss = -math.log(miss_probability)
    is_short = size < SHORT_SHINGLES
    min_shingles = when(is_short, size).otherwise(
        greatest(ceil(F.round(size * min_containment, 9)), lit(1))
    )
    # Use only as many bands as needed for a vote threshold of half the expected votes.
    bands = least(
        ceil(8 * neg_log_miss * WINDOW_SHINGLES / min_shingles), lit(MAX_BANDS)
    )
    expected_votes = bands * min_shingles / WINDOW_SHINGLES
    min_votes = greatest(
        floor(expected_votes - sqrt(2 * expected_votes * neg_log_miss)), lit(1)
    )
    columns = {
        "needed": min_shingles,
        "slack": when(is_short, 1).otherwise(ceil(col("length") * SLACK_RATIO)),
        "bands": when(expected_votes >= neg_log_miss, bands).otherwise(0),
        "quorum": when(expected_votes >= neg_log_miss, min_votes).otherwise(
            min_shingles
        ),
    }
    return shingles.withColumns(
        {name: column.cast("int") for name, column in columns.items()}
    )


def _minhash_signatures(texts: DataFrame) -> DataFrame:
    """Return (doc, n_words, start, key) rows with each window's MinHash per band and its raw shingle hashes.

    Windows are rows and shingles are columns, so Spark generates a single loop that never copies the word array.
    """
    window_cols = ["doc", "n_words", "start"]
    starts = sequence(
        lit(0), greatest(F.size("words") - SHINGLE_WORDS, lit(0)), lit(WINDOW_SHINGLES)
    )
    windows = texts.select("doc", _words("text")).withColumns(
        {"n_words": F.size("words"), "start": explode(starts)}
    )
    word_hashes = {
        f"word_{offset}": xxhash64(get("words", col("start") + offset))
        for offset in range(WINDOW_SHINGLES + SHINGLE_WORDS - 1)
    }
    shingle_hashes = {
        f"shingle_{offset}": xxhash64(
            *list(word_hashes)[offset : offset + SHINGLE_WORDS]
        )
        for offset in range(WINDOW_SHINGLES)
    }
    windows = windows.select(*window_cols, *named(word_hashes)).select(
        *window_cols, *named(shingle_hashes)
    )
    band = col("band")
    key = when(
        band > 0, least(*(_band_hash(shingle, band) for shingle in shingle_hashes))
    )
    for offset, shingle in enumerate(shingle_hashes):
        key = key.when(band == -offset, col(shingle))
    bands = lit(list(range(1 - WINDOW_SHINGLES, MAX_BANDS + 1)))
    return windows.withColumn("band", explode(bands)).select(
        *window_cols, key.alias("key")
    )


def _find_candidates(texts: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return each document's candidate ``passages``: those that reach their template's vote threshold.

    A passage covers matches whose word offsets relative to the template fall between ``low`` and ``high``.
    These ranges are twice as wide as the slack and overlap by half, so every match falls entirely within one.
    """
    band = col("band")
    slack = col("slack")
    low = col("low")
    index = template_df.withColumn(
        "band", explode(sequence(least("bands", lit(1)), "bands"))
    )
    key = when(band > 0, _band_hash("hash", band)).otherwise(col("hash")).alias("key")
    index = index.select(
        key, "template", "place", "length", "needed", "slack", "quorum"
    )
    collisions = (
        _minhash_signatures(texts)
        .join(broadcast(index), "key")
        .filter(col("n_words") > col("needed"))
    )

    shift = col("start") - col("place")
    range_starts = sequence(
        shift - pmod(shift, slack) - slack, shift + WINDOW_SHINGLES - 1, slack
    )
    votes = collisions.withColumn("low", explode(range_starts)).groupBy(
        "doc", "template", "length", "quorum", slack, low
    )
    candidates = votes.count().filter(col("count") >= col("quorum"))
    passage = struct(
        "template", low, (low + 2 * slack).alias("high"), col("length").alias("extent")
    )
    return candidates.groupBy("doc").agg(collect_list(passage).alias("passages"))


def _join_candidate_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join candidates to texts. A bitmap prefilter avoids shuffling most texts if candidates are too big to broadcast."""
    block = expr(f"pmod(shiftright(hash(doc), 6), {_BITMAP_BLOCKS})")
    bit = expr("shiftleft(1L, hash(doc))")
    bitmap = candidates.groupBy(block.alias("block")).agg(bit_or(bit).alias("bits"))
    in_bitmap = (block == col("block")) & (col("bits").bitwiseAND(bit) != 0)
    return texts.join(broadcast(bitmap), in_bitmap, "left_semi").join(candidates, "doc")


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, template_df: DataFrame
) -> DataFrame:
    """Return the ``match`` and ``rank`` of each passage that contains enough of its template's shingles.

    Matched shingles are shuffled as bitmaps. The mean shift is computed from shingles that are unique in the template.
    """
    position = col("position")
    shift = col("position") - col("place")
    n_shared = col("shared")
    passages = _join_candidate_texts(texts, candidates).select(
        "doc", _words("text"), "passages"
    )
    last_position = least(col("high") + col("extent"), F.size("words"))
    positions = explode(sequence(greatest("low", lit(0)), last_position))
    words = passages.select("doc", "words", inline("passages")).withColumn(
        "position", positions
    )
    shingles = words.withColumn("shingle", concat_ws(" ", *_shingle_at(position))).drop(
        "words"
    )
    lookup = broadcast(template_df.select("template", "shingle", "place", "is_unique"))
    matched = shingles.join(lookup, ["template", "shingle"]).filter(
        (shift >= col("low")) & (shift < col("high"))
    )

    passage_keys = ["doc", "template", "low"]
    anchor_shift = when(col("is_unique"), shift)
    blocks = matched.groupBy(*passage_keys, shiftright("place", 6)).agg(
        bit_or(expr("shiftleft(1L, place)")).alias("bits"),
        *named(
            {
                "first": F.min(position),
                "last": F.max(position),
                "shifts": F.sum(anchor_shift),
                "n": count(anchor_shift),
            }
        ),
    )
    totals = blocks.groupBy(*passage_keys).agg(
        F.sum(bit_count("bits")).alias("shared"),
        *named(
            {
                "first": F.min("first"),
                "last": F.max("last"),
                "origin": floor(F.sum("shifts") / F.sum("n")),
            }
        ),
    )
    template_metadata = template_df.select(
        "template", "license", "kind", "length", "size", "needed"
    ).distinct()
    match = {
        "start": greatest("first", col("origin") - DRIFT_WORDS),
        "end": least(
            col("last") + SHINGLE_WORDS, col("origin") + col("length") + DRIFT_WORDS
        ),
        "license": col("license"),
        "kind": col("kind"),
        "containment": n_shared / col("size"),
    }
    rank = struct(2 * n_shared - col("size"), -col("template"), -col("low"))
    verified = totals.join(broadcast(template_metadata), "template").filter(
        n_shared >= col("needed")
    )
    return verified.select(
        "doc", struct(*named(match)).alias("match"), rank.alias("rank")
    )


def _drop_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches whose midpoint falls inside a higher-ranked match.

    Matches are compared within small fixed-size buckets, regardless of document length.
    """
    start = col("match.start")
    end = col("match.end")
    rank = col("rank")
    mid = (start + end) / 2
    buckets = explode(
        sequence(floor(start / _BUCKET_WORDS), floor(end / _BUCKET_WORDS))
    )
    bucket_matches = collect_list(struct(start, end, rank)).over(
        Window.partitionBy("doc", "cell")
    )
    bucketed = matches.withColumn("cell", buckets).withColumn("rivals", bucket_matches)
    is_suppressed = exists(
        "rivals",
        lambda other: (other.start < mid) & (mid < other.end) & (other.rank > rank),
    )
    return bucketed.filter((col("cell") == floor(mid / _BUCKET_WORDS)) & ~is_suppressed)
