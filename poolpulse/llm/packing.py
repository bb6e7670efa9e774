"""Bin packing of documents into training sequences, with lower bounds on the sequence count.

Pieces are hash-partitioned into groups of bounded size, each packed with best-fit decreasing.
Dual feasible functions give a lower bound on the number of sequences a partition needs (Fekete and
Schepers 2001; Carlier, Clautiaux and Moukrim 2007). A partition that meets its bound is optimal and
final. Underfilled sequences from the other partitions are reshuffled and repacked, and a new
packing is kept only if it uses fewer sequences. This repeats until every optimality gap is closed
or a round brings no improvement.
"""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns, unique_column_name
from poolpulse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
)
from poolpulse.llm.encoding import encoder, resolve_tokenizer_path
from poolpulse.llm.tasks import with_text_columns
from poolpulse.scratch import ScratchTable
from poolpulse.shipping import ship_package

PARTITION_PIECES = 50_000

# Number of Fekete-Schepers staircase functions evaluated for the lower bound.
_DUAL_FEASIBLE_FUNCTIONS = 12

_PLACEMENT_SCHEMA = (
    "key bigint, doc_id bigint, piece int, length bigint, partition bigint, "
    "sequence_id bigint, offset bigint, fill bigint, n_sequences bigint, bound bigint"
)


@dataclass(frozen=True)
class PackingResult:
    """Packed `pieces` with their `sequence_id` and `offset`, plus optimality `certificates`.

    `certificates` has one row per round (`exchange`, 0 for the initial packing) and `partition`,
    with the `n_sequences` used and a lower `bound` for any packing of the same pieces.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per sequence with its token `ids` and its pieces' `doc_ids` and `lengths`."""
        sorted_parts = "array_sort(collect_list(struct(offset, doc_id, length, ids)))"
        return (
            self.pieces.groupBy("sequence_id")
            .agg(*aliased_columns(parts=sorted_parts))
            .select(
                "sequence_id",
                *aliased_columns(
                    doc_ids="parts.doc_id",
                    lengths="parts.length",
                    ids="aggregate(parts.ids, X'', (joined, part) -> concat(joined, part))",
                ),
            )
        )


def tokenize_and_split(
    docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each text, append the EOS token `end_id`, and split it if it exceeds `capacity`.

    Returns `doc_id`, `piece` (0-based), `start`, `length` and `ids` (little-endian uint32). The
    first piece holds the remainder and the others are full. A null or empty text yields only the
    EOS token. Rows are processed independently, even with null or duplicate ids. Other columns are
    ignored. Each text is encoded in full and must fit in task memory with its words and token ids.
    """
    tokenizer_path = resolve_tokenizer_path(tokenizer)

    def tokenize_batch(texts: pa.StringArray) -> list[pa.Array]:
        token_ids, offsets = encoder(tokenizer_path).encode(texts, end_id)
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        doc_indices = offsets_to_run_ids(piece_offsets)
        n_remaining = piece_offsets[doc_indices + 1] - np.arange(len(doc_indices)) - 1
        bounds = np.append(0, offsets[doc_indices + 1] - n_remaining * capacity)
        token_bytes = to_binary_array(token_ids.astype("<u4"), bounds)
        pieces = pa.StructArray.from_arrays(
            [bounds[:-1] - offsets[doc_indices], np.diff(bounds), token_bytes],
            ["start", "length", "ids"],
        )
        return [to_list_array(pieces, piece_offsets)]

    schema = "pieces array<struct<start: bigint, length: bigint, ids: binary>>"
    return (
        with_text_columns(docs.select("doc_id", "text"), tokenize_batch, schema)
        .selectExpr("doc_id", "posexplode(pieces) AS (piece, content)")
        .select("doc_id", "piece", "content.*")
    )


def pack(
    pieces: DataFrame, capacity: int, partition_pieces: int = PARTITION_PIECES
) -> PackingResult:
    """Pack `pieces` (`doc_id`, `piece`, `length`) into sequences of at most `capacity` tokens.

    Other columns, such as `ids`, are preserved, and any `sequence_id` or `offset` is overwritten.
    Duplicate rows are separate pieces, and ties go to the smaller id. Empty input gives no
    sequences. Raises `ValueError` if a length is null or outside the range 1 to `capacity`.
    """
    ship_package(pieces.sparkSession)
    key_col = unique_column_name("_key", pieces.columns)
    staged = ScratchTable(
        pieces.drop("sequence_id", "offset").withColumn(
            key_col, F.monotonically_increasing_id()
        ),
        n_short=f"count_if(length < {capacity})",
        n_misfits=f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})",
    )
    if staged.measures["n_misfits"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    # A sequence's id is the key of its first piece. Each piece starts in its own sequence.
    initial = staged.rows.selectExpr(
        f"{key_col} AS key",
        "bigint(doc_id)",
        "int(piece)",
        "bigint(length)",
        f"{key_col} AS sequence_id",
        "0L AS offset",
    )
    completed = [initial.where(f"length = {capacity}")]
    certificates = []
    pending = initial.where(f"length < {capacity}")
    n_pending = prev_n_sequences = staged.measures["n_short"]
    needs_repack = f"n_sequences > bound AND fill < {capacity}"
    for iteration in itertools.count():
        n_partitions = max(1, -(-n_pending // partition_pieces))
        partition_hash = F.xxhash64(F.lit(iteration), "sequence_id")
        packed = ScratchTable(
            pending.select(*initial.columns)
            .withColumn("partition", F.pmod(partition_hash, n_partitions))
            .groupBy("partition")
            .applyInArrow(
                lambda partition: _repack(partition, capacity), _PLACEMENT_SCHEMA
            ),
            n_after="count_if(offset = 0)",
            n_loose=f"count_if({needs_repack})",
            n_open=f"count_if(offset = 0 AND {needs_repack})",
        )
        certificates.append(
            packed.rows.selectExpr(
                f"{iteration} AS exchange", "partition", "n_sequences", "bound"
            )
        )
        if (
            not packed.measures["n_loose"]
            or iteration
            and packed.measures["n_after"] == prev_n_sequences
        ):
            completed.append(packed.rows)
            break
        completed.append(packed.rows.where(f"NOT ({needs_repack})"))
        pending = packed.rows.where(needs_repack)
        n_pending = packed.measures["n_loose"]
        prev_n_sequences = packed.measures["n_open"]

    placements = [
        df.selectExpr(f"key AS {key_col}", "sequence_id", "offset") for df in completed
    ]
    return PackingResult(
        staged.rows.join(functools.reduce(DataFrame.union, placements), key_col).drop(
            key_col
        ),
        functools.reduce(DataFrame.union, certificates).distinct(),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each piece, in input order, to the fullest bin (sequence) that can hold it.

    Returns each piece's bin id (the index of the bin's first piece) and its offset in that bin.
    """
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r is set while some bin has space for exactly r more tokens.
    free_space_mask = 0
    bin_ids, offsets = [], []
    for idx, length in enumerate(lengths):
        if feasible_mask := free_space_mask >> length:
            free_space = length + (feasible_mask & -feasible_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id, free_space = idx, capacity
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def sequence_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack `lengths`.

    A dual feasible function rescales pieces so that any that fitted together still do, so the
    rescaled total also gives a lower bound. This evaluates every threshold function (which drops
    pieces below a threshold and rounds their complements up to `capacity`), both alone and
    composed with each staircase function.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.unique(np.append(1, np.minimum(sizes, capacity + 1 - sizes)))
    medium_start = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    n_large = len(lengths) - lengths_to_offsets(counts)[large_start]

    scalings = [(sizes, capacity)]
    for k in range(1, _DUAL_FEASIBLE_FUNCTIONS + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        scalings.append(
            (np.where(remainder == 0, sizes * k, steps * capacity), capacity * k)
        )
    lower_bound = 0
    for scaled_sizes, scaled_capacity in scalings:
        prefix_sums = lengths_to_offsets(scaled_sizes * counts)
        n_medium_bins = -(
            -(prefix_sums[large_start] - prefix_sums[medium_start]) // scaled_capacity
        )
        lower_bound = max(lower_bound, int((n_large + n_medium_bins).max()))
    return lower_bound


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition, keep the better of the old and new packings, and add its lower bound."""
    tiebreakers = [(name, "ascending") for name in ("doc_id", "piece", "key")]
    rows = partition.sort_by([("length", "descending"), *tiebreakers])
    keys, lengths, sequence_ids, offsets = (
        rows[name].to_numpy() for name in ("key", "length", "sequence_id", "offset")
    )
    bin_ids, new_offsets = best_fit(lengths.tolist(), capacity)
    if new_offsets.count(0) < np.count_nonzero(offsets == 0):
        sequence_ids = keys[bin_ids]
        offsets = np.array(new_offsets, np.int64)
    unique_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    return pa.table(
        {
            **{
                name: rows[name]
                for name in ("key", "doc_id", "piece", "length", "partition")
            },
            "sequence_id": sequence_ids,
            "offset": offsets,
            "fill": np.bincount(sequence_indices, lengths).astype(np.int64)[
                sequence_indices
            ],
            "n_sequences": np.full(len(rows), len(unique_ids)),
            "bound": np.full(len(rows), sequence_count_lower_bound(lengths, capacity)),
        }
    )
