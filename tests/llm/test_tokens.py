import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from poolpulse.llm import encoding, queries, token_counts
from poolpulse.llm.encoding import Encoder, resolve_tokenizer_path
from poolpulse.llm.token_files import read_token_files, write_token_files
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

# Text fragments that exercise edge cases in how the tokenizer splits text.
FRAGMENTS = [
    *(" ", "  ", "\n", "\r\n", "\t", " ", " ", "　", "\x85", "\x1c", "\x00"),
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "l",
        "r",
        "e",
        "the",
        "aaaa",
        "ing",
        "é",
        "日本",
        "😀",
        "“",
    ),
    *("1", "00", "!", "--", "<|endoftext|>", "<|endof", "text|>"),
]
WORD_TOKENIZER = "word_bpe_49k.json"


def make_edge_case_texts(n):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(n)]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", WORD_TOKENIZER])
def test_encoder_matches_reference_tokenizer_with_cold_and_warm_cache(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    texts = make_edge_case_texts(800)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts), 7)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("room", [0, 50, 10_000])
def test_encodes_cached_and_uncached_words_for_any_cache_size(
    encode, monkeypatch, room
):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", room)
    encoder = Encoder(resolve_tokenizer_path())
    texts = make_edge_case_texts(400)
    for batch in (texts[:100], [], [""], texts[50:300], texts[::-1]):
        ids, _ = encoder.encode(pa.array(batch, pa.string()), 7)
        assert ids.tolist() == [token for text in batch for token in (*encode(text), 7)]
    cached_words = encoder._words.to_pylist()
    assert len(set(cached_words)) == len(cached_words) <= room and bool(
        cached_words
    ) == bool(room)
    assert all(len(word) <= encoding.MAX_CACHED_WORD_BYTES for word in cached_words)


def test_prefix_counts_match_encoded_prefix_lengths(spark, encode):
    texts = [*make_edge_case_texts(600), "a" * 300, "=" * 200, " " * 100 + "x"]
    counts_df = token_counts.with_prefix_counts(
        make_documents_df(spark, enumerate(texts)), keep_text=True
    )
    for row in counts_df.collect():
        assert row.prefix_counts == [
            len(encode(row.text[:i])) for i in range(len(row.text) + 1)
        ]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=25), min_size=1, max_size=3))
def test_prefix_counts_handle_arbitrary_unicode(encode, texts):
    counts = (
        token_counts._get_prefix_counter(resolve_tokenizer_path())
        .count(pa.array(texts))
        .to_pylist()
    )
    assert counts == [
        [len(encode(text[:i])) for i in range(len(text) + 1)] for text in texts
    ]


def test_truncation_and_token_count_use_stored_prefix_counts(spark, encode):
    text = "An extraordinarily comprehensive internationalization."
    counts = [len(encode(text[:i])) for i in range(len(text) + 1)]
    assert counts != sorted(counts)
    budgets = range(counts[-1] + 2)
    counts_df = token_counts.with_prefix_counts(
        make_documents_df(spark, [(1, text)]), keep_text=True
    )
    actual = counts_df.select(
        *(token_counts.truncate_to_budget(budget) for budget in (-1, *budgets)),
        *(token_counts.token_count(n_chars) for n_chars in (0, 9, 500, None)),
    ).first()
    longest_prefixes = [
        text[: max(i for i, n in enumerate(counts) if n <= budget)]
        for budget in budgets
    ]
    assert list(actual) == [
        None,
        *longest_prefixes,
        0,
        counts[9],
        counts[-1],
        counts[-1],
    ]


def test_prefix_counts_handle_edge_case_rows_and_preserve_other_columns(spark, encode):
    docs_df = make_documents_df(spark, make_edge_case_rows()).selectExpr(
        "*", "1 AS prefix_counts"
    )
    counts_df = token_counts.with_prefix_counts(docs_df).select(
        "doc_id", "size", token_counts.token_count()
    )
    assert_same_rows(
        counts_df.collect(),
        [(i, "extra", len(encode(text))) for i, text in make_edge_case_rows()],
    )
    assert token_counts.with_prefix_counts(docs_df.limit(0)).count() == 0


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, encode):
    # The 0xFF byte is intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'6162FF63') AS text")
    counts_df = token_counts.with_prefix_counts(malformed_df).select(
        token_counts.token_count()
    )
    assert counts_df.first()[0] == len(encode("ab�c"))


def test_prefix_counter_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts._get_prefix_counter(
            os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
        )


def test_sample_corpus_token_counts_match_reference(spark, small_dir, encode):
    expected = [
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 1024)
        for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.document_token_counts(spark, small_dir).collect(), expected
    )


@pytest.mark.parametrize("end_id, dtype", [(2, "<u2"), (70_000, "<u4")])
def test_token_files_store_corpus_in_doc_id_order(
    spark, many_blocks, tmp_path, encode, end_id, dtype
):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, rng.randint(0, 30)))
        for i in rng.sample(range(-500, 2**40), 150)
    ]
    rows += make_edge_case_rows()
    output_dir = tmp_path / "with space"
    manifest = write_token_files(
        make_documents_df(spark, rows), str(output_dir), end_id
    ).collect()

    expected, corpus_tokens = [], []
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        ids = encode(text) + [end_id]
        expected.append((doc_id, len(corpus_tokens), len(ids), as_bytes(ids)))
        corpus_tokens += ids
    # Simulate an orphaned file from a failed task attempt.
    (output_dir / "shard-000000-lost.tokens").write_bytes(b"\1\0")
    assert_same_rows(read_token_files(spark, str(output_dir)).collect(), expected)

    assert len(manifest) > 3 and {shard.dtype for shard in manifest} == {dtype}
    for shard in manifest:
        tokens = np.memmap(output_dir / f"{shard.shard}.tokens", dtype, "r")
        assert (
            tokens.tolist() == corpus_tokens[shard.base : shard.base + shard.n_tokens]
        )
        assert np.memmap(output_dir / f"{shard.shard}.offsets", "<u8", "r")[-1] == len(
            tokens
        )


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, tmp_path):
    assert (
        write_token_files(make_documents_df(spark, []), str(tmp_path), 2).count() == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, [(1, "text")]), str(tmp_path), 2)


def test_sample_corpus_token_files_match_reference(spark, small_dir, encode):
    expected, offset = [], 0
    for doc_id, text in sorted(read_rows(small_dir, "documents", "doc_id", "text")):
        ids = encode(text) + [2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(as_bytes(ids))))
        offset += len(ids)
    assert_same_rows(queries.token_file_contents(spark, small_dir).collect(), expected)
