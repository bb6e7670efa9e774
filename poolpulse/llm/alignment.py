"""Longest common subsequence (LCS) in linear memory (Hirschberg 1975).

Rows of the dynamic programming table are computed as bit vectors (Crochemore et al. 2001). This
keeps alignment cheap for long lists and tables whose lines repeat in arbitrary order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import takewhile
from operator import eq

import numpy as np

# The table is computed in strips of this many columns, which limits the match masks to 5 MB.
STRIP_COLUMNS = 8192


def lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending indices in `left` of a longest common subsequence with `right`.

    Items unique to one side are dropped, and the common prefix and suffix are matched first. For
    two pages from the same template, this usually leaves nothing to search.
    """
    common = set(left).intersection(right)
    indices = [index for index, item in enumerate(left) if item in common]
    left, right = ([item for item in side if item in common] for side in (left, right))
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        reversed(left[prefix_len:]), reversed(right[prefix_len:])
    )
    middle = _hirschberg_lcs(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return [
        *indices[:prefix_len],
        *(indices[prefix_len + i] for i in middle),
        *indices[len(indices) - suffix_len :],
    ]


def _common_prefix_length(left: Iterable[int], right: Iterable[int]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _hirschberg_lcs(left: list[int], right: list[int]) -> list[int]:
    if len(left) < 2 or not right:
        return [index for index, item in enumerate(left) if item in right]
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    suffix_indices = lcs_indices(left[mid:], right[split:])
    return lcs_indices(left[:mid], right[:split]) + [
        mid + index for index in suffix_indices
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`.

    A row has a 0 bit in each column where the length increases. Each row is derived from the
    previous one with a single addition, and only the carry propagates between strips.
    """
    increments, carries = [[0]], [0] * len(left)
    for start in range(0, len(right), STRIP_COLUMNS):
        strip = right[start : start + STRIP_COLUMNS]
        masks = defaultdict(int)
        for column, item in enumerate(strip):
            masks[item] |= 1 << column
        width = len(strip)
        row = ones = (1 << width) - 1
        for index, item in enumerate(left):
            if (matched := row & masks.get(item, 0)) or carries[index]:
                total = row + matched + carries[index]
                row, carries[index] = (total & ones) | (row ^ matched), total >> width
        packed = np.frombuffer(
            (row ^ ones).to_bytes(width // 8 + 1, "little"), np.uint8
        )
        increments.append(np.unpackbits(packed, count=width, bitorder="little"))
    return np.concatenate(increments).cumsum()
