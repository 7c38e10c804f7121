"""Run a ``tokenizers`` tokenizer in Spark tasks, caching token ids per word to avoid repeated encoding."""

from __future__ import annotations

import json
import os
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forgelens.llm.broadcasting import broadcast
from forgelens.llm.word_memory import WordCache
from forgelens.llm.words import lengths_to_offsets, concat_ranges, sum_segments

_WORDS_PER_CALL = 256

# The published split pattern for BPE vocabularies with an end-of-word suffix; byte-level BPE has its own built in.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_SPLIT_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory, name))


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast[Encoder]:
    """Broadcast the vocabulary (a few megabytes). Each worker reuses its encoder across tasks."""
    return broadcast(spark, Encoder(Path(path).read_text(encoding="utf-8")))


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _is_word_local(config: dict) -> bool:
    """Return whether the tokenizer is known to encode both sides of every ``_word_starts`` boundary independently."""
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    byte_level_steps = [
        step
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    return (
        any(
            step == _WORD_SPLITTER or step.get("use_regex")
            for step in pre_tokenizers[:1]
        )
        and all(
            step == _WORD_SPLITTER or step in byte_level_steps
            for step in pre_tokenizers
        )
        and all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


def _character_mask(text: bytes, characters: str) -> np.ndarray:
    return np.frombuffer(
        text.translate(bytes(chr(byte) in characters for byte in range(256))), bool
    )


def _word_starts(text: bytes, punctuation: str) -> np.ndarray:
    """Mark word boundaries: ASCII whitespace after non-whitespace, and ``punctuation`` after an ASCII letter."""
    data = np.frombuffer(text, np.uint8)
    is_start = np.zeros(len(text) + 1, bool)
    prev_bytes = data[:-1]
    is_start[1:-1] = _character_mask(text, string.whitespace)[1:] & (
        prev_bytes > ord(" ")
    )
    is_start[1:-1] |= (
        _character_mask(text, punctuation)[1:]
        & _character_mask(text, string.ascii_letters)[:-1]
    )
    after_multibyte = np.flatnonzero(is_start[1:-1] & (prev_bytes >= 0x80)) + 1
    is_start[
        after_multibyte[np.isin(data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES)]
    ] = False
    return is_start


def _is_alphabetic(words: pa.Array) -> pa.Array:
    """Return whether each word contains only letters, ignoring leading whitespace."""
    return pc.utf8_is_alpha(pc.ascii_ltrim_whitespace(words))


class Encoder:
    """Produces exactly the tokenizer's token ids, without added special tokens, truncation or padding.

    If the tokenizer definition guarantees that words are encoded independently, each distinct word is
    encoded once and cached, which is several times faster. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        special_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        self._definition = definition
        self._by_words = _is_word_local(config)
        self._punctuation = "".join(
            char for char in string.punctuation if char not in special_token_chars
        )
        drops_spaces = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")[
            :1
        ] == [_WORD_SPLITTER]
        self._word_end = (
            config["model"].get("end_of_word_suffix")
            if self._by_words and drops_spaces
            else None
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded lazily. Parallelism is off by default because each task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache()

    @cached_property
    def _ends_word(self) -> np.ndarray:
        tokens = map(
            self.tokenizer.id_to_token,
            range(max(self.tokenizer.get_vocab().values()) + 1),
        )
        return np.array([(token or "").endswith(self._word_end) for token in tokens])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each non-null text."""
        word_idx, text_offsets, ids = self._looked_up(texts)
        return sum_segments(np.diff(ids.offsets.to_numpy())[word_idx], text_offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all non-null texts as one flat array, and the token count of each text."""
        word_idx, text_offsets, ids = self._looked_up(texts)
        id_offsets = ids.offsets.to_numpy()
        lengths = np.diff(id_offsets)[word_idx]
        return ids.values.to_numpy()[
            concat_ranges(id_offsets[word_idx], lengths)
        ], sum_segments(lengths, text_offsets)

    def _looked_up(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return the words' dictionary indices, each text's offsets into them, and the token ids per dictionary entry."""
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = (
            _word_starts(data, self._punctuation)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(data),
        )
        dict_array = words.dictionary_encode()
        return (
            dict_array.indices.to_numpy(),
            np.searchsorted(boundaries, text_starts),
            self._ids_of(dict_array.dictionary),
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        is_cached, cached_ids = self._memory.recall(unique_words)
        miss_idx = np.flatnonzero(~is_cached)
        miss_idx = miss_idx[
            pc.sort_indices(_is_alphabetic(unique_words.take(miss_idx))).to_numpy()
        ]
        new_words = unique_words.take(miss_idx)
        batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([cached_ids, *map(self._encoded, batches)])
        self._memory.learn(new_words, ids[len(cached_ids) :])
        return ids.take(
            np.argsort(
                np.concatenate([np.flatnonzero(is_cached), miss_idx]), kind="stable"
            )
        )

    def _encoded(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. If token ids mark word ends, an all-alphabetic batch is encoded as one text at half the cost."""
        if self._word_end and pc.all(_is_alphabetic(words)).as_py():
            (encoding,) = self.tokenizer.encode_batch_fast(
                [" ".join(words.to_pylist())], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(words):
                return pa.ListArray.from_arrays(np.append(0, ends), ids)
        encoding = self.tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoding.ids, np.uint32)
        )
