import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from poolpulse.llm import census, queries, repeats
from poolpulse.llm.census import DocumentBlocks
from poolpulse.llm.repeats import deduplicate_substrings
from poolpulse.llm.suffix_array import suffix_array
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


def remove_repeats_reference(rows, window):
    rows = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_ids = {}
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_doc_ids.setdefault(data[start : start + window], doc_id) < doc_id:
                removal_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def make_overlapping_corpus():
    """Build a corpus with exact and near duplicates, and one line embedded in over a third of the documents."""
    rng = random.Random(4)
    shared_line, texts = generate_text(rng, 14), []
    for _ in range(220):
        words = (
            rng.choice(texts)
            if texts and rng.random() < 0.4
            else generate_text(rng, 40)
        ).split(" ")
        for _ in range(rng.choice([0, 1, 3])):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
        if rng.random() < 0.4:
            words.insert(rng.randrange(len(words)), shared_line)
        texts.append(" ".join(words))
    texts += ["a" * 70, "a" * 49, "ab" * 90, "ba" * 30, f"{shared_line} {shared_line}"]
    return [
        *zip(rng.sample(range(-100, 5000), len(texts)), texts),
        *make_edge_case_rows(),
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.sampled_from([1, 10**7]))
def test_suffix_array_sorts_all_suffixes(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@pytest.mark.parametrize(
    "window, crowded, fan", [(50, 50_000, 4096), (50, 20, 3), (7, 20, 4096)]
)
def test_substring_deduplication_matches_brute_force(
    spark, monkeypatch, window, crowded, fan
):
    monkeypatch.setattr(census, "MAX_FAN", fan)
    rows = make_overlapping_corpus()
    result_df = deduplicate_substrings(
        make_documents_df(spark, rows), window, block_bytes=20_000, crowded=crowded
    )
    assert_same_rows(result_df.collect(), remove_repeats_reference(rows, window))


def test_bytes_per_shuffle_key_stay_bounded_for_long_repetitive_logs(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "COMMON_PASSAGES", 1)
    rng = random.Random(9)
    outputs = []
    original_revisit = DocumentBlocks.revisit
    monkeypatch.setattr(
        DocumentBlocks,
        "revisit",
        lambda *args: outputs.append(original_revisit(*args)) or outputs[-1],
    )
    prefix = "2023-01-15 INFO worker.pool request was served "
    for n_lines in (500, 2000):
        rows = [
            (
                doc_id,
                "".join(f"{prefix}{rng.randrange(10**5)}\n" for _ in range(n_lines)),
            )
            for doc_id in (1, 2, 2, 3)
        ]
        rows += [(4, "=" * 50 * n_lines), (5, "=" * 60)]
        result_df = deduplicate_substrings(make_documents_df(spark, rows), crowded=100)
        assert_same_rows(result_df.collect(), remove_repeats_reference(rows, 50))
        route_sizes_df = (
            outputs[-2]
            .groupBy("route")
            .agg(F.sum(F.length("passage")).alias("n_bytes"))
        )
        assert route_sizes_df.agg(F.max("n_bytes")).first()[0] <= 100 * 2 * 50


def test_matches_respect_document_boundaries_and_use_original_text(spark):
    rows = [
        (1, "abc"),
        (2, "def"),
        (3, "bcde"),
        (4, "xbcdeyz"),
        (5, "deyz"),
        (6, "wxyzwxyz"),
    ]
    actual = (
        deduplicate_substrings(make_documents_df(spark, rows), window=4)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [
        b"abc",
        b"def",
        b"bcde",
        b"xyz",
        b"",
        b"wxyzwxyz",
    ]


def test_handles_empty_input_and_null_or_empty_text(spark):
    assert deduplicate_substrings(make_documents_df(spark, [])).count() == 0
    result_df = deduplicate_substrings(make_documents_df(spark, [(1, None), (2, "")]))
    assert_same_rows(result_df.collect(), [(1, 0, [], b""), (2, 0, [], b"")])


def test_sample_corpus_deduplication_matches_reference(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in remove_repeats_reference(rows, 50)
    ]
    assert_same_rows(queries.deduplicated_text(spark, small_dir).collect(), expected)
