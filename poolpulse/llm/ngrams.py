"""Dictionary-encoded word n-grams for a chunk of text, so each distinct n-gram is hashed once."""

from __future__ import annotations

import itertools
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from poolpulse.llm.arrays import to_python_values


@dataclass(frozen=True)
class NGrams:
    """Occurrences of `size`-word n-grams, with their word offsets (`starts`) and dictionary `ids`.

    `crcs` holds the CRC-32 of each distinct space-joined n-gram, indexed by dictionary id.
    """

    size: int
    starts: np.ndarray
    ids: np.ndarray
    crcs: np.ndarray

    def where(self, mask: np.ndarray) -> NGrams:
        """Return the occurrences selected by `mask`."""
        return NGrams(self.size, self.starts[mask], self.ids[mask], self.crcs)


class WordSequence:
    """A flat array of words with their segment ids. N-grams never cross a segment boundary."""

    def __init__(self, words: pa.Array, segments: np.ndarray):
        encoded = pc.dictionary_encode(words.cast(pa.binary()))
        self.segments = segments
        self._vocabulary = encoded.dictionary
        self._ids = encoded.indices.to_numpy()
        space_prefixed = pc.binary_join_element_wise(b"", self._vocabulary, b" ")
        self._spaced = space_prefixed.to_numpy(zero_copy_only=False)

    def singles(self, prefix: bytes = b"") -> NGrams:
        """Return the unigrams. `prefix` seeds their CRCs and those of n-grams built from them."""
        seeds = itertools.repeat(zlib.crc32(prefix))
        crcs = np.fromiter(
            map(zlib.crc32, to_python_values(self._vocabulary), seeds), np.int64
        )
        return NGrams(1, np.arange(len(self._ids)), self._ids, crcs)

    def longer(self, ngrams: NGrams) -> tuple[NGrams, np.ndarray]:
        """Merge consecutive n-grams into (n+1)-grams, and return the indices of those extended."""
        has_next = (np.diff(ngrams.starts) == 1) & (
            np.diff(self.segments[ngrams.starts]) == 0
        )
        extended_indices = np.flatnonzero(has_next)
        starts = ngrams.starts[extended_indices]
        pairs = (
            ngrams.ids[extended_indices].astype(np.int64) << 32
            | self._ids[starts + ngrams.size]
        )
        encoded = pc.dictionary_encode(pa.array(pairs))
        prefix_ids, last_word_ids = np.divmod(encoded.dictionary.to_numpy(), 1 << 32)
        updated_crcs = map(
            zlib.crc32, self._spaced[last_word_ids], ngrams.crcs[prefix_ids].tolist()
        )
        crcs = np.fromiter(updated_crcs, np.int64, len(prefix_ids))
        return (
            NGrams(ngrams.size + 1, starts, encoded.indices.to_numpy(), crcs),
            extended_indices,
        )

    def spelt(self, starts: np.ndarray, size: int) -> pa.StringArray:
        """Decode the `size`-word n-gram at each offset in `starts` to a space-joined string."""
        words = [
            self._vocabulary.take(self._ids[starts + shift]) for shift in range(size)
        ]
        return pc.binary_join_element_wise(*words, b" ").cast(pa.string())
