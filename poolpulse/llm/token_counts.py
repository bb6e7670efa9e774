"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a text changes the tokens near the cut, so a prefix's token count cannot be read from
token offsets. However, a prefix's encoding without its last token is that of a shorter prefix:

    count[i] = count[i - length(last_token[i])] + 1

`last_token[i]` starts as the byte before `i`. Until it merges with its left neighbour, the
preceding text merges as it would on its own. The candidate neighbours are therefore the tokens on
the right spine of an earlier `last_token`'s merge tree. It merges with the first candidate that an
earlier merge has not already consumed.

Once the counts are stored, truncation and token budget queries are array lookups in SQL.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from poolpulse.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from poolpulse.llm.encoding import pretokenize, splits_at_spaces, resolve_tokenizer_path
from poolpulse.llm.tasks import sanitize_text, with_text_columns

# Contraction suffixes that byte-level BPE keeps attached to a leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _BLANK = range(5)
_NO_MERGE = np.iinfo(np.int32).max

# Use the vectorized path (one byte per word per step) while at least this many words remain.
_LOCKSTEP_WORDS = 48


def with_prefix_counts(
    docs: DataFrame, tokenizer: str | None = None, keep_text: bool = False
) -> DataFrame:
    """Add `prefix_counts`, whose element `i` is the token count of the first `i` characters.

    Uses a byte-level BPE file from the `tokenizers` library, without adding special tokens. A
    special token in the text counts as one token once complete. A null or empty text yields `[0]`.
    Rows are processed independently, other columns pass through, and empty input stays empty.
    Texts are processed whole, so each must fit in task memory along with a few numbers per character.
    """
    path = resolve_tokenizer_path(tokenizer)
    return with_text_columns(
        docs,
        lambda texts: [_get_prefix_counter(path).count(texts)],
        "prefix_counts array<int>",
        keep_text,
    )


def token_count(n_chars: Column | int | None = None) -> Column:
    """Return the token count of the whole text, or of its first `n_chars` characters."""
    if n_chars is None:
        return F.element_at("prefix_counts", -1).cast("bigint")
    index = F.least(F.lit(n_chars), F.size("prefix_counts") - 1)
    return F.get("prefix_counts", index).cast("bigint")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix that fits in `budget` tokens.

    Counts are not monotonic: completing a word can lower them.
    """
    within_budget = F.transform(
        F.reverse("prefix_counts"), lambda count: count <= budget
    )
    return (
        F.size("prefix_counts") - F.nullifzero(F.array_position(within_budget, True))
    ).cast("int")


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of `text` within `budget` tokens, or null for a negative budget."""
    return F.left(sanitize_text(), max_prefix_length(budget))


class _BpeMerges:
    """BPE merge tables and the byte-level prefix count recurrence within each pre-token."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        left, right, self.merged = (
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]],
                np.int64,
            )
            .reshape(-1, 3)
            .T.copy()
        )
        self.size = max(vocab.values()) + 1
        self.pairs = pd.Index(left * self.size + right)
        self.rank_of = dict(zip(self.pairs.tolist(), range(len(self.pairs))))
        self.length = np.ones(self.size, np.int64)
        self.length[list(vocab.values())] = [len(token) for token in vocab]
        self.made_at, self.right_part = np.full((2, self.size), -1)
        self.made_at[self.merged], self.right_part[self.merged] = (
            np.arange(len(right)),
            right,
        )
        max_child_ranks = np.maximum(self.made_at[left], self.made_at[right])
        if (
            len(set(self.merged)) < len(right)
            or (max_child_ranks >= np.arange(len(right))).any()
        ):
            raise ValueError(
                "Each token must come from one merge, after those of its parts."
            )

        # The vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
        placeholders = iter(range(256, 512))
        is_visible = [
            chr(byte).isprintable() and byte != ord(" ") for byte in range(256)
        ]
        self.of_byte = np.array(
            [vocab[chr(b if is_visible[b] else next(placeholders))] for b in range(256)]
        )

    def prefix_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the token count of its word up to and including that byte."""
        last_token = self.of_byte[data]
        counts = np.ones(len(data), np.int32)
        starts = offsets[:-1]
        ends = offsets[1:]
        n_processed = 1
        while True:
            is_active = starts + n_processed < ends
            starts, ends = starts[is_active], ends[is_active]
            if len(starts) < _LOCKSTEP_WORDS:
                break
            positions = starts + n_processed
            self._grow_all(last_token, starts, positions)
            prev_end = positions - self.length[last_token[positions]]
            counts[positions] = np.where(prev_end < starts, 0, counts[prev_end]) + 1
            n_processed += 1
        for start, end in zip(starts.tolist(), ends.tolist()):
            for pos in range(start + n_processed, end):
                prev_end = self._grow_one(last_token, start, pos)
                counts[pos] = 1 if prev_end < start else counts[prev_end] + 1
        return counts

    def _grow_one(self, last_token: np.ndarray, start: int, pos: int) -> int:
        """Apply all leftward BPE merges to `last_token[pos]`; return the previous token's end."""
        token, prev_end = last_token.item(pos), pos - 1
        while prev_end >= start:
            neighbour = last_token.item(prev_end)
            parent_rank = _NO_MERGE
            best_rank = -1
            while neighbour >= 0:
                rank = self.rank_of.get(neighbour * self.size + token, _NO_MERGE)
                best_rank = rank if rank < parent_rank else best_rank
                neighbour, parent_rank = self.right_part.item(
                    neighbour
                ), self.made_at.item(neighbour)
            if best_rank < 0:
                break
            token = self.merged.item(best_rank)
            prev_end = pos - self.length.item(token)
        last_token[pos] = token
        return prev_end

    def _grow_all(
        self, last_token: np.ndarray, starts: np.ndarray, positions: np.ndarray
    ) -> None:
        """Apply a vectorized `_grow_one` to one position per word."""
        while len(positions):
            tokens = last_token[positions]
            neighbours = last_token[positions - self.length[tokens]]
            rows = np.arange(len(positions))
            parent_ranks = _NO_MERGE
            best_ranks = np.full(len(positions), -1)
            while len(rows):
                ranks = self.pairs.get_indexer(neighbours * self.size + tokens[rows])
                eligible = np.flatnonzero((ranks >= 0) & (ranks < parent_ranks))
                best_ranks[rows[eligible]] = ranks[eligible]
                non_leaf = np.flatnonzero(self.made_at[neighbours] >= 0)
                rows = rows[non_leaf]
                neighbours = neighbours[non_leaf]
                neighbours, parent_ranks = (
                    self.right_part[neighbours],
                    self.made_at[neighbours],
                )
            to_merge = np.flatnonzero(best_ranks >= 0)
            positions = positions[to_merge]
            starts = starts[to_merge]
            tokens = self.merged[best_ranks[to_merge]]
            last_token[positions] = tokens
            active = np.flatnonzero(positions - self.length[tokens] >= starts)
            positions = positions[active]
            starts = starts[active]


class _PrefixCounter:
    """Pre-tokenizes texts and builds their prefix counts from those of each distinct word."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        if not splits_at_spaces(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self._merges = _BpeMerges(spec["model"])
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._kinds = np.full(0x110000, _UNKNOWN, np.int8)
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

    def count(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token count of every prefix of each text, from empty to the full text."""
        words, text_offsets = pretokenize(texts)
        deltas = self._steps(words.dictionary).take(words.indices)
        offsets = deltas.offsets.to_numpy()[text_offsets] + np.arange(len(text_offsets))
        counts = np.insert(
            deltas.values.to_numpy(), deltas.offsets.to_numpy()[text_offsets[:-1]], 0
        )
        np.cumsum(counts, out=counts)
        counts -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
        return to_list_array(counts, offsets)

    def _steps(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token count delta for each character of each word."""
        data, word_offsets = flatten_bytes(words)
        text = data.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_offsets = np.searchsorted(byte_offsets, word_offsets)
        spans = [match.span() for match in self._special.finditer(text)]
        special_spans = np.array(spans, np.int64).reshape(-1, 2)
        word_ends = word_offsets[
            np.searchsorted(word_offsets, special_spans[:, 0], "right")
        ]
        special_starts, special_ends = special_spans[special_spans[:, 1] <= word_ends].T

        is_hard_boundary = np.zeros(len(code_points) + 3, bool)
        is_hard_boundary[word_offsets] = is_hard_boundary[special_ends] = True
        bounds, detached_spaces, partial_contractions = self._pre_tokens(
            code_points, is_hard_boundary
        )
        local_counts = self._merges.prefix_counts(data, byte_offsets[bounds])[
            byte_offsets[1:] - 1
        ]
        local_counts[partial_contractions] = 2
        token_offsets = lengths_to_offsets(local_counts[bounds[1:] - 1])
        totals = np.append(
            0, np.repeat(token_offsets[:-1], np.diff(bounds)) + local_counts
        )

        # A whitespace run at the end of a prefix keeps its last character, so recount it unsplit.
        runs = np.searchsorted(bounds, detached_spaces) - 1
        run_starts = byte_offsets[bounds[runs]]
        run_lengths = byte_offsets[detached_spaces + 1] - run_starts
        run_offsets = lengths_to_offsets(run_lengths)
        run_counts = self._merges.prefix_counts(
            data[concat_ranges(run_starts, run_lengths)], run_offsets
        )
        totals[detached_spaces + 1] = (
            token_offsets[runs] + run_counts[run_offsets[1:] - 1]
        )

        deltas = np.diff(totals).astype(np.int32)
        deltas[special_ends - 1] = totals[special_starts] + 1 - totals[special_ends - 1]
        return to_list_array(deltas, word_offsets)

    def _pre_tokens(
        self, code_points: np.ndarray, is_hard_boundary: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pre-token offsets and the positions where a prefix would split differently.

        These positions are the last characters of whitespace runs, when split off because text
        follows, and the first letters of two-letter contractions.
        """
        char_classes = self._kinds_of(code_points)
        is_start = is_hard_boundary.copy()
        is_start[1 : len(code_points)] |= char_classes[1:] != char_classes[:-1]
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _BLANK) & (char_classes[1:] != _BLANK)
        )
        last_spaces = last_spaces[~is_hard_boundary[last_spaces + 1]]
        detached_spaces = last_spaces[~is_start[last_spaces]]
        is_start[last_spaces] = True
        is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero(
            (code_points == ord("'")) & is_start[: len(code_points)]
        )
        partial_contractions = []
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
            if len(suffix) == 2:
                partial_contractions.append(matches + 1)
        return (
            np.flatnonzero(is_start),
            detached_spaces,
            np.concatenate(partial_contractions),
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters, probing the pre-tokenizer for new ones as Unicode versions differ."""
        probes = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
        for code in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            matching_classes = (
                char_class
                for char_class, char in probes.items()
                if len(self._split(char + chr(code))) == 1
            )
            self._kinds[code] = next(matching_classes, _BLANK)
        return self._kinds[code_points]


@functools.lru_cache(maxsize=2)
def _get_prefix_counter(path: str) -> _PrefixCounter:
    return _PrefixCounter(path)
