import functools
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poolpulse.llm import queries
from poolpulse.llm.packing import (
    best_fit,
    tokenize_and_split,
    sequence_count_lower_bound,
    pack,
)
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_rows


def make_pieces_df(spark, lengths):
    rows = [
        (doc_id, 0, length, "stale", "own") for doc_id, length in enumerate(lengths)
    ]
    schema = "doc_id bigint, piece int, length bigint, offset string, _key string"
    return create_small_dataframe(spark, rows, schema)


def split_documents_reference(rows, encode, capacity):
    for doc_id, text in rows:
        ids = encode(text) + [0]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_count_sequences(pieces, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def compute_min_sequences(lengths, capacity):
    @functools.cache
    def solve(remaining):
        candidates = []
        for i, length in enumerate(remaining):
            n_bins, load = solve(remaining[:i] + remaining[i + 1 :])
            candidates.append(
                (n_bins, load + length)
                if load + length <= capacity
                else (n_bins + 1, length)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(1, 40))
def test_lower_bound_is_between_total_size_bound_and_optimum(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    lower_bound = sequence_count_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= compute_min_sequences(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_total_size_bound():
    assert sequence_count_lower_bound(np.array([51] * 10), 100) == 10
    assert sequence_count_lower_bound(np.array([34] * 10), 100) == 5
    assert sequence_count_lower_bound(np.array([80] * 6 + [26] * 6), 100) == 8


def test_best_fit_selects_fullest_sequence_with_enough_capacity():
    assert best_fit([7, 5, 4, 1, 3], 10) == ([0, 1, 1, 1, 0], [0, 0, 5, 9, 7])


def test_single_partition_packing_matches_best_fit_decreasing(spark):
    lengths = random.Random(4).choices(range(1, 100), k=300)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in bin_loads if load + length <= 100]:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    packing = pack(make_pieces_df(spark, lengths), 100)
    pieces = packing.pieces.collect()
    assert packing.certificates.where("exchange = 0").first().n_sequences == len(
        bin_loads
    )
    assert validate_and_count_sequences(pieces, 100) <= len(bin_loads) and {
        row["_key"] for row in pieces
    } == {"own"}


def test_exchange_between_partitions_above_lower_bound_reduces_sequence_count(spark):
    rng = random.Random(3)
    lengths = [rng.randint(20, 50) for _ in range(400)]
    packing = pack(make_pieces_df(spark, lengths), 100, partition_pieces=40)
    pieces = packing.pieces.collect()
    certificates = packing.certificates.collect()
    assert sorted((piece.doc_id, piece.length) for piece in pieces) == list(
        enumerate(lengths)
    )
    assert all(row.bound <= row.n_sequences for row in certificates)
    assert validate_and_count_sequences(pieces, 100) < sum(
        row.n_sequences for row in certificates if not row.exchange
    )


def test_provably_optimal_packing_is_not_repacked(spark):
    certificates_df = pack(make_pieces_df(spark, [60, 40] * 20), 100).certificates
    assert_same_rows(certificates_df.collect(), [(0, 0, 20, 20)])


def test_edge_case_rows_round_trip_through_packing(spark, encode):
    rows = [*make_edge_case_rows(), (1, " a" * 63), (2, " a" * 64), (3, " a" * 127)]
    packing = pack(tokenize_and_split(make_documents_df(spark, rows), 64, 0), 64)
    pieces = packing.pieces.collect()
    assert_same_rows(
        [piece[:5] for piece in pieces], split_documents_reference(rows, encode, 64)
    )
    sequences = {row.sequence_id: row.ids for row in packing.sequences().collect()}
    assert len(sequences) == validate_and_count_sequences(pieces, 64)
    for piece in pieces:
        assert (
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack(tokenize_and_split(make_documents_df(spark, []), 64, 0), 64)
        .sequences()
        .count()
        == 0
    )
    for length in (None, 101):
        with pytest.raises(ValueError, match="length"):
            pack(make_pieces_df(spark, [5, length]), 100)


def test_sample_corpus_packing_is_within_one_sequence_of_lower_bound(
    spark, small_dir, encode
):
    pieces = queries.packed_sequence_layout(spark, small_dir).collect()
    expected = split_documents_reference(
        read_rows(small_dir, "documents", "doc_id", "text"), encode, 2048
    )
    assert_same_rows(
        [p[:5] for p in pieces], [(*row[:4], zlib.crc32(row[4])) for row in expected]
    )
    lower_bound = sequence_count_lower_bound(
        np.array([piece.length for piece in pieces]), 2048
    )
    assert validate_and_count_sequences(pieces, 2048) <= lower_bound + 1
