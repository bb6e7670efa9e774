"""Encode texts as token ids using a tokenizer file from the `tokenizers` library.

A byte-level BPE tokenizer never merges across the space before a word, and about 90% of words are
repeats. Texts are therefore split at those spaces, and each distinct word is encoded only once.
Other tokenizer types encode whole texts.
"""

from __future__ import annotations

import functools
import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from poolpulse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_python_values,
    slices_by_weight,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each Python worker caches token ids for up to this many short words (about 35 MB of arrays).
REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 32

# Limit the batch size, since the tokenizer needs on the order of 100 bytes of memory per input byte.
_TOKENIZER_BATCH_BYTES = 1 << 16

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_WHITESPACE = np.zeros(256, bool)
_MAY_BE_WHITESPACE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return `path`, or the default tokenizer in `$TOKENIZER_DIR`.

    The file must exist at the same path on the executors.
    """
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def splits_at_spaces(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, so `pretokenize` preserves its output."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def pretokenize(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before spaces followed by non-whitespace; return the words and each text's offset."""
    data, offsets = flatten_bytes(texts)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~_MAY_BE_WHITESPACE[data[space_offsets + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


class Encoder:
    """A cached `Tokenizer.encode(text, add_special_tokens=False)` with no truncation or padding."""

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = splits_at_spaces(json.loads(self._tokenizer.to_str()))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_binary())
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(
        self, texts: pa.StringArray, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated 32-bit token ids, with `eos_id` after each text, and text offsets."""
        if self._by_word:
            words, first_word_indices = pretokenize(texts)
        else:
            words = texts.cast(pa.binary()).dictionary_encode()
            first_word_indices = np.arange(len(texts) + 1)
        data, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        offsets = word_offsets[first_word_indices] // 4
        ids = np.insert(data.view(np.uint32), offsets[1:], eos_id)
        return ids, offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.BinaryArray) -> pa.LargeBinaryArray:
        """Return the token ids of distinct `words`, using the cache where possible."""
        # This argument order builds the hash table on the smaller side.
        positions = pc.index_in(self._words, words)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        id_arrays = [
            self._ids.filter(positions.is_valid()),
            self._learn(words.take(cache_misses)),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.append(cache_hits, cache_misses))
        )

    def _learn(self, words: pa.BinaryArray) -> pa.LargeBinaryArray:
        """Encode uncached words, caching the short ones until the cache is full."""
        sizes = pc.binary_length(words).to_numpy()
        chunks = []
        for batch_slice in slices_by_weight(sizes, _TOKENIZER_BATCH_BYTES):
            texts = to_python_values(words[batch_slice].cast(pa.string()))
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            encoded = [array("I", encoding.ids).tobytes() for encoding in encodings]
            chunks.append(pa.array(encoded, self._ids.type))
        ids = pa.chunked_array(chunks, self._ids.type).combine_chunks()
        remaining_capacity = REMEMBERED_WORDS - len(self._words)
        if len(
            cacheable := np.flatnonzero(sizes <= MAX_CACHED_WORD_BYTES)[
                :remaining_capacity
            ]
        ):
            self._words = pa.concat_arrays([self._words, words.take(cacheable)])
            self._ids = pa.concat_arrays([self._ids, ids.take(cacheable)])
        return ids


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """Return the encoder for a tokenizer file, cached per process and reused across tasks."""
    return Encoder(path)
