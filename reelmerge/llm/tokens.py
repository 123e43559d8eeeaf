"""Batch tokenization that produces the same token ids as the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelmerge.llm.arrays import (
    lengths_to_offsets,
    release_memory,
    iter_strings,
    flatten_utf8,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_WORDS = 1 << 19
WORDS_PER_CALL = 256

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Text is split before these bytes when they follow a letter.
_WORD_TERMINATORS = b" \n.,;:!?"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def supports_word_splitting(definition: str) -> bool:
    """Return whether this is a plain byte-level tokenizer whose tokens never span ``Encoder``'s word boundaries."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(_is_split_safe_token(token) for token in config.get("added_tokens", []))
    )


def _is_split_safe_token(token: dict) -> bool:
    content = token["content"]
    is_plain = not (
        token.get("lstrip") or token.get("rstrip") or token.get("single_word")
    )
    return (
        is_plain
        and content.isascii()
        and content.startswith("<")
        and not set(content.encode()) & set(_WORD_TERMINATORS)
    )


class Encoder:
    """Text encoder for a single Python worker.

    With ``by_words``, texts are split at boundaries the tokenizer would also split on, and each distinct
    word is encoded once and cached. This is several times faster and produces the same ids.
    """

    def __init__(
        self, definition: str, by_words: bool, special_tokens_as_text: bool = False
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokenizer.encode_special_tokens = special_tokens_as_text
        self._by_words = by_words
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and per-text offsets. Nulls are treated as empty."""
        if not self._by_words:
            return self._encode_whole(texts)
        data, text_offsets = flatten_utf8(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = _to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in iter_strings(texts)
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        # Look up the cached words in the batch so that the hash table is built on the smaller side.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(cache_misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words, batching those whose boundaries survive concatenation into shared tokenizer calls."""
        data, word_offsets = flatten_utf8(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_word_bounds(data, word_offsets[[0, -1]])] = True
        is_batch_start = ~is_boundary[word_offsets]
        is_batch_start[::WORDS_PER_CALL] = is_batch_start[-1] = True
        ids, _ = self._encode_whole(
            _to_binary_array(data, word_offsets[is_batch_start])
        )
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        if byte_offsets[-1] != len(data):
            # A malformed byte was replaced with U+FFFD, so token lengths can't be used to map ids back to words.
            ids, id_offsets = self._encode_whole(words)
            return pa.LargeListArray.from_arrays(id_offsets, ids)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(byte_offsets, word_offsets), ids
        )


def make_encoder_getter(
    spark: SparkSession, definition: str, special_tokens_as_text: bool = False
) -> Callable[[], Encoder]:
    """Return a getter that caches one encoder per Python worker, since parsing a tokenizer costs time and memory.

    The encoder is cached in a broadcast value, which a worker retains across tasks and releases with the
    job. A module-level cache would not work because this module may not be installed on executors.
    """
    by_words = supports_word_splitting(definition)
    worker_cache = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in worker_cache.value:
            release_memory()
            worker_cache.value["encoder"] = Encoder(
                worker_cache.value["definition"], by_words, special_tokens_as_text
            )
        release_memory()
        return worker_cache.value["encoder"]

    return get_encoder


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return ``text_offsets`` plus the split points before a word's leading space or after its final letter."""
    starts_word = np.arange(256) > 32
    starts_word[[ord("<"), *_WHITESPACE_LEAD_BYTES]] = False
    is_terminator = np.isin(np.arange(256), list(_WORD_TERMINATORS))
    lowercased = data | 32
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_terminator[data[1:]]
    # A trailing space in one text must not count as the leading space of the next text's first word.
    before_word = np.zeros(len(data) + 1, bool)
    before_word[:-1] = starts_word[data]
    before_word[text_offsets] = False
    is_boundary[:-1] |= (data == 32) & before_word[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
