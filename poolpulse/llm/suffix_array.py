"""Suffix array construction with the DC3 (skew) algorithm (Kärkkäinen, Sanders, Burkhardt 2006)."""

from __future__ import annotations

import numpy as np

from poolpulse.llm.arrays import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of each suffix of non-negative `symbols`, in lexicographic order."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.zeros(n + 3, np.int64)
    text[:n] = symbols
    text[:n] += 1

    # Sort and rank the sampled triples. The last triple at a position 1 mod 3 contains padding,
    # which acts as a sentinel for the first half of the reduced string.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = _encode_triples(text, sample)
    order = np.argsort(triples)
    is_run_start = run_start_mask(triples[order])
    if not is_run_start.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_run_start)
        order = suffix_array(triple_ranks)
    sample = sample[order]
    return _merge_nonsample_suffixes(text, sample[sample < n])


def equal_to_previous(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the `starts` whose next `length` bytes match those of the previous entry."""
    candidates = np.arange(1, len(starts))
    for words in eight_byte_words(data, length):
        candidates = candidates[
            words[starts[candidates]] == words[starts[candidates - 1]]
        ]
    mask = np.zeros(len(starts), bool)
    mask[candidates] = True
    return mask


def eight_byte_words(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Return uint64 arrays that together encode every sliding window of `length` bytes."""
    n_windows = max(0, len(data) - length + 1)
    padded = np.append(data, np.zeros(8 + length, np.uint8))
    words = np.ndarray(len(data) + length, "<u8", padded, strides=(1,))
    if length < 8:
        return [words[:n_windows] & np.uint64(256**length - 1)]
    return [
        words[shift : shift + n_windows]
        for shift in (*range(0, length - 8, 8), length - 8)
    ]


def _encode_triples(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Encode the three symbols at each position as one order-preserving integer key."""
    base = int(text.max()) + 1
    pairs = text[positions] * base + text[positions + 1]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs * base + text[positions + 2]


def _merge_nonsample_suffixes(text: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Merge the suffixes at positions 0 mod 3 into the sorted sample.

    A suffix's sort key is its first symbol and the rank of the next suffix. The sample ranks thus
    order residue classes 0 and 1 together, and the resulting ranks order classes 2 and 0.
    """
    size = len(text)
    rank = np.zeros(size, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def sort_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] * size + rank[positions + 1]

    is_mod1 = sample % 3 == 1
    mod1, mod2 = sample[is_mod1], sample[~is_mod1]
    mod0_keys = sort_key(np.arange(0, size - 3, 3))
    mod1_keys = sort_key(mod1)
    order = np.argsort(mod0_keys)
    mod0 = order * 3
    n_mod1_before = np.searchsorted(mod1_keys, mod0_keys[order])
    rank[_interleave(mod1, mod0, n_mod1_before)] = np.arange(
        1, len(mod1) + len(mod0) + 1
    )
    return _interleave(
        sample, mod0, n_mod1_before + np.searchsorted(sort_key(mod2), sort_key(mod0))
    )


def _interleave(
    values: np.ndarray, new_values: np.ndarray, insert_at: np.ndarray
) -> np.ndarray:
    merged = np.full(len(values) + len(new_values), -1)
    merged[insert_at + np.arange(len(new_values))] = new_values
    merged[merged < 0] = values
    return merged
