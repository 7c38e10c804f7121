"""Partition n-grams into cells so that those with the same context are co-located.

An n-gram is partitioned by its second-to-last word, which keeps each of its non-empty contexts in one cell.
A context too frequent for one cell is *shared*: its n-grams are salted with the word before the context, or with
the document if there is none. Every non-shared context thus stays in one cell, and no word or phrase is a hot key.
The choice of shared contexts affects where an n-gram is counted, but not the resulting counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from forgelens.llm.cells import Cell
from forgelens.llm.kneser_ney import extended_keys, tokenize_with_markers
from forgelens.llm.words import lengths_to_offsets, concat_ranges, split_text_batches

# Target bytes of a language's text per cell in each pass. A task holds one cell in memory at a time.
CELL_BYTES = 4 << 20

# Minimum occurrences for a context to be shared. Each multiple of this count adds another cell.
SHARED_OCCURRENCES = 1 << 18

# Maximum number of shared contexts, since the list is broadcast. Less frequent contexts are not split.
SHARED_CONTEXTS = 1 << 17

# Bytes of text a task tokenizes at a time, and roughly how many n-grams it buffers before emitting messages.
_BATCH_BYTES = 1 << 18
GATHERED_GRAMS = 1 << 20

# A text and the number of n-grams a sender emitted for it. Messages refer to it by index in the sender's list.
TEXT = np.dtype(
    [("id", np.int64), ("tag", np.int64), ("fold", np.int8), ("grams", np.int64)]
)

# A run of consecutive n-grams in a message that come from the same text.
_RUN_DTYPE = np.dtype([("text", np.int32), ("fold", np.int8), ("grams", np.int32)])

# Number of leading hash bits of an n-gram's second-to-last word that determine which pass processes it.
_PASS_BITS = 16

_ROUTE_DTYPE = np.dtype([("cell", np.int32), ("text", np.int32)])


class PartitionLayout(NamedTuple):
    """The number of ``cells`` per language and the shared contexts, with the empty context at index 0.

    Each context has a key (hashed in reverse word order), a length, a suffix index, and the number of cells it spans.
    """

    order: int
    cells: dict[int, int]
    keys: pd.Index
    lengths: np.ndarray
    suffixes: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(
        cls, texts: DataFrame, language_bytes: dict[int, int], order: int, turns: int
    ) -> PartitionLayout:
        """Build the layout for (language, text) rows, given each language's bytes of text plus one per row."""
        rate = SHARED_OCCURRENCES / 2 / max(sum(language_bytes.values()), 1)
        schema = "key bigint, suffix bigint, length bigint, seen bigint"
        counts_df = texts.select("language", "text").mapInArrow(
            partial(_count_frequent_contexts, order, rate), schema
        )
        totals_df = counts_df.groupBy("key", "suffix", "length").agg(
            F.sum("seen").alias("seen")
        )
        shared_df = totals_df.where(F.col("seen") >= SHARED_OCCURRENCES).orderBy(
            desc("seen"), "length", "key"
        )
        keys, suffixes, lengths, counts = (
            np.append(0, col)
            for col in shared_df.limit(SHARED_CONTEXTS).toArrow().columns
        )
        index = pd.Index(keys.view(np.uint64))
        n_salts = (counts // SHARED_OCCURRENCES + 1).astype(np.uint64)
        n_salts[0] = np.iinfo(np.uint64).max
        cell_counts = {
            language: size // (turns * CELL_BYTES) + 1
            for language, size in language_bytes.items()
        }
        return cls(
            order,
            cell_counts,
            index,
            lengths,
            index.get_indexer(suffixes.view(np.uint64)),
            n_salts,
        )

    def schedule(self, turns: int) -> np.ndarray:
        """Map each word hash prefix to a pass, assigning the most frequent words greedily to balance the load."""
        pass_by_prefix = np.arange(1 << _PASS_BITS) % turns
        loads = np.zeros(turns, np.uint64)
        for context_id in np.flatnonzero(self.lengths == 1)[: 32 * turns]:
            pass_by_prefix[self.keys[context_id] >> 64 - _PASS_BITS] = pass_index = (
                loads.argmin()
            )
            loads[pass_index] += self.spreads[context_id]
        return pass_by_prefix

    def longest_shared(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the index of the longest shared context preceding each token position in ``ends``."""
        if self.order == 1:
            return np.zeros(len(ends), np.int64)
        context_ids = np.maximum(self.keys.get_indexer(tokens[ends - 1]), 0)
        rows = np.flatnonzero(context_ids > 0)
        for length in range(2, self.order):
            candidate_keys = extended_keys(
                self.keys.to_numpy()[context_ids[rows]], tokens[ends[rows] - length]
            )
            matches = self.keys.get_indexer(candidate_keys)
            rows = rows[matches > 0]
            context_ids[rows] = matches[matches > 0]
        return context_ids


class NgramOccurrences(NamedTuple):
    """The n-grams received by a cell, each with a row in ``words`` and its longest ``shared`` context.

    They are grouped into ``runs`` from the same text. ``senders`` has two rows: sender IDs and their run counts.
    """

    words: np.ndarray
    shared: np.ndarray
    runs: np.ndarray
    senders: np.ndarray

    @classmethod
    def of(cls, cell: Cell, layout: PartitionLayout) -> NgramOccurrences:
        """Decode the messages emitted by ``deal_occurrences``."""
        tokens, runs = zip(*map(_decode_message, cell.parcels("occurrences")))
        senders = cell.senders("occurrences", np.dtype(np.uint8))
        tokens, senders[1] = np.concatenate(tokens), [
            len(sender_runs) for sender_runs in runs
        ]
        context_ids = layout.longest_shared(
            tokens, np.arange(layout.order - 1, len(tokens), layout.order)
        )
        return cls(
            tokens.reshape(-1, layout.order), context_ids, np.concatenate(runs), senders
        )

    def folds(self) -> np.ndarray:
        """Return the fold of each n-gram's source text."""
        return np.repeat(self.runs["fold"].astype(np.int64), self.runs["grams"])


def deal_occurrences(
    layout: Broadcast[PartitionLayout],
    turn: int,
    turns: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield messages with the n-grams of (id, tag, fold, language, text) rows for pass ``turn`` of ``turns``.

    N-grams with the same second-to-last word are processed in the same pass.
    """
    buffers = defaultdict(list)
    texts = []
    n_grams = 0
    n_texts = 0
    pass_mask = layout.value.schedule(turns) == turn
    for batch in split_text_batches(batches, _BATCH_BYTES):
        for language, routes, ngrams in _route_ngrams(batch, layout.value, pass_mask):
            routes["text"] += n_texts
            buffers[language].append((routes, ngrams))
            n_grams += len(ngrams)
        texts.append(np.zeros(len(batch), TEXT))
        for name in ("id", "tag", "fold"):
            texts[-1][name] = batch[name].to_numpy()
        n_texts += len(batch)
        if n_grams + n_texts >= GATHERED_GRAMS:
            yield from _build_messages(buffers, texts, layout.value)
            buffers = defaultdict(list)
            texts = []
            n_grams = 0
            n_texts = 0
    if texts:
        yield from _build_messages(buffers, texts, layout.value)


def _count_frequent_contexts(
    order: int, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count contexts with over ``rate`` occurrences per byte in a batch. Totals undercount by at most that rate."""
    for batch in split_text_batches(batches, _BATCH_BYTES):
        tokens, lengths = tokenize_with_markers(batch, order)
        ends = concat_ranges(
            lengths_to_offsets(lengths)[:-1] + order - 1, lengths - order + 1
        )
        threshold = rate * (
            pc.sum(pc.binary_length(batch["text"])).as_py() + len(batch)
        )
        suffix_keys = np.zeros(len(ends), np.uint64)
        for length in range(1, order):
            context_keys = extended_keys(suffix_keys, tokens[ends - length])
            codes, keys = pd.factorize(context_keys.view(np.int64))
            counts = np.bincount(codes)
            suffixes = np.empty_like(keys)
            suffixes[codes] = suffix_keys.view(np.int64)
            columns = {
                "key": keys,
                "suffix": suffixes,
                "length": np.full(len(keys), length),
                "seen": counts,
            }
            yield pa.record_batch(columns).filter(counts > threshold)
            frequent_rows = np.flatnonzero(counts[codes] > threshold)
            ends = ends[frequent_rows]
            suffix_keys = context_keys[frequent_rows]


def _route_ngrams(
    batch: pa.RecordBatch, layout: PartitionLayout, pass_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each language with the (cell, text) routes and the tokens of its n-grams in the current pass."""
    tokens, lengths = tokenize_with_markers(batch, layout.order)
    offsets = lengths_to_offsets(lengths)
    in_pass = np.roll(
        pass_mask.take((tokens >> 64 - _PASS_BITS).view(np.int64)),
        min(layout.order - 1, 1),
    )
    in_pass[offsets[:-1, None] + np.arange(layout.order - 1)] = False
    ends = np.flatnonzero(in_pass)
    text_indices = np.repeat(
        np.arange(len(batch)), np.diff(np.searchsorted(ends, offsets))
    )

    context_ids = layout.longest_shared(tokens, ends)
    tags = batch["tag"].to_numpy().view(np.uint64)
    salt_offsets = layout.lengths[context_ids] + 1
    salts = np.where(
        salt_offsets < layout.order, tokens[ends - salt_offsets], tags[text_indices]
    )
    partition_keys = (
        layout.keys.to_numpy()[context_ids] + salts % layout.spreads[context_ids]
    )
    languages = batch["language"].to_numpy()[text_indices]
    for language in pd.unique(languages).tolist():
        rows = np.flatnonzero(languages == language)
        routes = np.empty(len(rows), _ROUTE_DTYPE)
        routes["cell"], routes["text"] = (
            partition_keys[rows] % layout.cells[language],
            text_indices[rows],
        )
        yield language, routes, np.stack(
            [tokens[ends[rows] + shift] for shift in range(1 - layout.order, 1)], axis=1
        )


def _build_messages(
    buffers: dict[int, list[tuple[np.ndarray, np.ndarray]]],
    texts: list[np.ndarray],
    layout: PartitionLayout,
) -> Iterator[pa.RecordBatch]:
    """Yield one message per destination cell of the buffered n-grams. One of these cells also gets the text list."""
    all_texts = np.concatenate(texts)
    for language, chunks in buffers.items():
        routes, ngrams = map(np.concatenate, zip(*chunks))
        text_indices, counts = _runs(routes["text"])
        sender_texts = all_texts.take(text_indices)
        ngram_to_text = np.repeat(np.arange(len(text_indices)), counts)
        sender_texts["grams"] = counts
        sender_id = int.from_bytes(
            blake2b(sender_texts.tobytes(), digest_size=8).digest(), signed=True
        )
        sender, payloads = Cell(language, layout.cells[language], sender_id), []
        sort_order = np.argsort(
            routes["cell"].astype(np.min_scalar_type(sender.cells)), kind="stable"
        )
        receivers, sizes = _runs(routes["cell"][sort_order])
        for rows in np.split(sort_order, np.cumsum(sizes)[:-1]):
            run_to_text, counts = _runs(ngram_to_text[rows])
            runs = np.empty(len(run_to_text), _RUN_DTYPE)
            runs["text"], runs["fold"], runs["grams"] = (
                run_to_text,
                sender_texts["fold"][run_to_text],
                counts,
            )
            payloads.append(_encoded(ngrams.take(rows, axis=0).ravel(), runs))
        data = np.frombuffer(b"".join(payloads), np.uint8)
        yield sender.send(
            "occurrences", data, receivers, [len(payload) for payload in payloads]
        )
        yield sender.send(
            "texts",
            sender_texts,
            [receivers[sender_id % len(receivers)]],
            [len(sender_texts)],
        )


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode non-negative integers, returning the value and length of each run."""
    starts = np.flatnonzero(np.diff(values, prepend=-1) != 0)
    return values[starts], np.diff(starts, append=len(values))


def _encoded(tokens: np.ndarray, runs: np.ndarray) -> bytes:
    """Serialize a message, dictionary-encoding the tokens and byte-shuffling the runs for better compression."""
    codes, dictionary = pd.factorize(tokens)
    header = np.array([len(dictionary), len(codes)], np.int64)
    planes = runs.view(np.uint8).reshape(-1, _RUN_DTYPE.itemsize).T
    sections = (
        header,
        dictionary,
        codes.astype(np.min_scalar_type(len(dictionary))),
        planes,
    )
    return b"".join(section.tobytes() for section in sections)


def _decode_message(parcel: bytes) -> tuple[np.ndarray, np.ndarray]:
    header = np.frombuffer(parcel, np.int64, 2)
    dictionary = np.frombuffer(parcel, np.uint64, header[0], header.nbytes)
    codes = np.frombuffer(
        parcel,
        np.min_scalar_type(len(dictionary)),
        header[1],
        header.nbytes + dictionary.nbytes,
    )
    planes = np.frombuffer(
        parcel, np.uint8, offset=header.nbytes + dictionary.nbytes + codes.nbytes
    )
    return dictionary.take(codes), planes.reshape(
        _RUN_DTYPE.itemsize, -1
    ).T.flatten().view(_RUN_DTYPE)
