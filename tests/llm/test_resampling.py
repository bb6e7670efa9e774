import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from poolpulse.llm import queries
from poolpulse.llm.resampling import (
    LogLikelihoodRatios,
    with_sample_ranks,
    with_importance_weights,
)
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_gumbel_noise(doc_id):
    hash_value = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def resample_reference(rows, target_texts, max_words=2, n_buckets=10_000):
    def hash_ngrams(text):
        words = tokenize_words(text)
        return [
            zlib.crc32(b" ".join(words[start : start + size])) % n_buckets
            for size in range(1, max_words + 1)
            for start in range(len(words) - size + 1)
        ]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    n_source = source_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    results, eligible = [], []
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        score = None if doc_id is None else weight + compute_gumbel_noise(doc_id)
        results.append([doc_id, len(ratios), weight, score, None])
        if doc_id is not None and len(tokenize_words(text)) >= 20:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: len(eligible) // 4], 1):
        row[4] = rank
    return results


@pytest.mark.parametrize("max_words, n_buckets", [(2, 10_000), (3, 97)])
def test_resampling_matches_brute_force(spark, many_blocks, max_words, n_buckets):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, rng.randint(15, 60))) for doc_id in range(-20, 100)
    ]
    rows += [
        (200, "Don't_STOP-me 4ever… É é\x7f[a] b"),
        (201, "?!"),
        *make_edge_case_rows(),
    ]
    target_texts = [None, "", *(generate_text(rng, 30) for _ in range(10))]
    docs_df = make_documents_df(spark, rows).repartition(3)
    log_ratios = LogLikelihoodRatios.fit(
        docs_df, make_documents_df(spark, enumerate(target_texts)), max_words, n_buckets
    )
    ranked_df = with_sample_ranks(
        with_importance_weights(docs_df, log_ratios, keep_text=True), 0.25, seed=7
    )
    expected = resample_reference(rows, target_texts, max_words, n_buckets)
    assert_same_rows(ranked_df.select(*RESULT_COLUMNS).collect(), expected)
    passthrough_rows = ranked_df.select(
        "doc_id", "text", "`meta.url`", "place", "document"
    ).collect()
    assert_same_rows(
        passthrough_rows, [(*row, "extra", "extra", "extra") for row in rows]
    )


def test_ranking_breaks_ties_by_smallest_id(spark, many_blocks):
    rows = [(doc_id, 20, -compute_gumbel_noise(doc_id)) for doc_id in (*range(99), 0)]
    weighted_df = create_small_dataframe(
        spark, rows, "doc_id bigint, n_words bigint, weight bigint"
    )
    sampled_rows = (
        with_sample_ranks(weighted_df, 0.29, seed=7).dropna().orderBy("rank").collect()
    )
    assert [(row.rank, row.doc_id) for row in sampled_rows] == list(
        enumerate([0, *range(28)], 1)
    )


def test_oversamples_documents_similar_to_target(spark):
    rng = random.Random(3)

    def generate_math_text():
        return " ".join(rng.choices(["add", "two", "and", "three", "halve"], k=40))

    rows = [
        (doc_id, generate_text(rng, 40) if doc_id % 4 else generate_math_text())
        for doc_id in range(400)
    ]
    docs_df = make_documents_df(spark, rows)
    target_df = make_documents_df(
        spark, [(0, generate_math_text()) for _ in range(2000)]
    )
    weighted_df = with_importance_weights(
        docs_df, LogLikelihoodRatios.fit(docs_df, target_df)
    )
    sampled_rows = (
        with_sample_ranks(weighted_df, 0.1).where("rank IS NOT NULL").collect()
    )
    assert (
        len(sampled_rows) == 40
        and sum(row.doc_id % 4 == 0 for row in sampled_rows) >= 32
    )


def test_handles_empty_source_and_target(spark):
    empty_df = make_documents_df(spark, [])
    rows = [(1, "a b"), (2, None)]
    assert (
        with_sample_ranks(
            with_importance_weights(
                empty_df, LogLikelihoodRatios.fit(empty_df, empty_df)
            ),
            0.25,
        ).count()
        == 0
    )
    docs_df = make_documents_df(spark, rows)
    ranked_df = with_sample_ranks(
        with_importance_weights(docs_df, LogLikelihoodRatios.fit(docs_df, empty_df)),
        0.25,
        seed=7,
    )
    assert_same_rows(
        ranked_df.select(*RESULT_COLUMNS).collect(), resample_reference(rows, [])
    )


def test_sample_corpus_resampling_matches_reference(spark, medium_dir):
    rows = read_rows(medium_dir, "documents", "doc_id", "text")
    target_texts = [text for (text,) in read_rows(medium_dir, "benchmark", "text")]
    ranked_df = queries.resampled_documents(spark, medium_dir)
    assert ranked_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert_same_rows(ranked_df.collect(), resample_reference(rows, target_texts))
