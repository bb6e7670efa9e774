"""Sample documents that resemble a target corpus using importance resampling (Xie et al. 2023).

Both corpora are represented as hashed word n-gram counts. Each hash bucket gets the log ratio of
its target and source probabilities, and a document's weight is the mean log ratio of its n-grams.
Adding Gumbel noise and taking the top scores then samples without replacement.

Texts are processed in Arrow kernels and never shuffled. Each task emits one count per bucket in the
first pass, and a few numbers per document in the second. Logarithms are stored as fixed-point
integers (thousandths), so results do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.llm import arrays
from poolpulse.llm.ngrams import NGrams, WordSequence
from poolpulse.llm.tasks import iter_chunks, sanitize_text, with_text_columns
from poolpulse.operators.ordered import with_distributed_row_numbers
from poolpulse.scratch import ScratchTable
from poolpulse.session import run_concurrently
from poolpulse.shipping import ship_package

# Every ASCII character other than digits and lowercase letters is a word separator.
_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class LogLikelihoodRatios:
    """Target-to-source log-likelihood ratios per hash bucket, for n-grams up to `max_words` long."""

    by_bucket: np.ndarray
    max_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        max_words: int = 2,
        n_buckets: int = 10_000,
    ) -> LogLikelihoodRatios:
        """Estimate the ratios from the n-grams in both tables' `text`, with add-one smoothing.

        Duplicate rows are each counted. Null texts and empty tables contribute no counts.
        """
        if min(max_words, n_buckets) < 1:
            raise ValueError("It takes at least one word and one bucket.")
        source_counts, target_counts = run_concurrently(
            docs.sparkSession,
            lambda df: bucket_counts(df, max_words, n_buckets),
            [docs, target],
        )
        n_source, n_target = (
            float(sum(counts) + n_buckets) for counts in (source_counts, target_counts)
        )
        ratios = (
            (t + 1) * n_source / ((s + 1) * n_target)
            for s, t in zip(source_counts, target_counts)
        )
        return cls(
            np.array([math.floor(_UNITS_PER_NAT * math.log(r)) for r in ratios]),
            max_words,
        )


def bucket_counts(docs: DataFrame, max_words: int, n_buckets: int) -> list[int]:
    """Count the n-grams of all texts by hash bucket (CRC-32 modulo `n_buckets`)."""
    ship_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for chunk in iter_chunks(batches):
            for ngrams, _ in _extract_ngram_features(chunk["text"], max_words):
                totals += np.bincount(
                    (ngrams.crcs % n_buckets)[ngrams.ids], minlength=n_buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    counts_by_bucket = dict(partial_counts.groupBy("bucket").sum("n").collect())
    return [counts_by_bucket.get(bucket, 0) for bucket in range(n_buckets)]


def with_importance_weights(
    docs: DataFrame, log_ratios: LogLikelihoodRatios, keep_text: bool = False
) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the features' mean log ratio rounded down.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A null or empty
    text has weight 0. Texts are loaded in full, and each needs about 30 times its size in memory.
    Rows are weighted independently, other columns pass through, and empty input gives empty output.
    """

    def compute_weights(texts: pa.StringArray) -> list[np.ndarray]:
        counts, total = [], 0
        for ngrams, offsets in _extract_ngram_features(texts, log_ratios.max_words):
            ngram_log_ratios = pc.take(
                log_ratios.by_bucket, ngrams.crcs % len(log_ratios.by_bucket)
            )
            total += arrays.run_sums(
                pc.take(ngram_log_ratios, ngrams.ids).to_numpy(), offsets
            )
            counts.append(np.diff(offsets))
        return [counts[0], sum(counts), total // np.maximum(sum(counts), 1)]

    schema = "n_words bigint, n_features bigint, weight bigint"
    return with_text_columns(docs, compute_weights, schema, keep_text)


def with_sample_ranks(
    weighted_docs: DataFrame, fraction: float, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Add a Gumbel-perturbed `score` and, for sampled rows, a 1-based `rank`.

    Expects the output of `with_importance_weights`. Among rows with at least `min_words` words, the
    top `fraction` by score is sampled, with the sample size rounded down. Ties go to the smaller
    `doc_id`, and duplicate rows get consecutive ranks. The noise is derived from `seed` and the id,
    so rows with a null id have no score and are never sampled. Other columns pass through, and
    empty input gives empty output.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share must be from 0 to 1.")
    digest = f"sha2('{seed:d}:' || string(doc_id), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}D"
    scored = ScratchTable(
        weighted_docs.drop("score", "rank").select(
            *aliased_columns(
                document="struct(*)",
                score=f"weight + floor(-{_UNITS_PER_NAT} * ln(-ln({uniform})))",
                takes_part=f"(doc_id IS NOT NULL AND n_words >= {min_words:d}) IS TRUE",
            )
        ),
        n="count_if(takes_part)",
    )
    sample_size = math.floor(Fraction(str(fraction)) * scored.measures["n"])
    order_by = [F.desc("score"), "document.doc_id"]
    return (
        with_distributed_row_numbers(
            scored.rows.where("takes_part"), [], order_by, "place"
        )
        .unionByName(scored.rows.where("NOT takes_part"), allowMissingColumns=True)
        .select(
            "document.*",
            "score",
            *aliased_columns(rank=f"IF(place <= {sample_size}, place, NULL)"),
        )
    )


def _extract_ngram_features(
    texts: pa.StringArray, max_words: int
) -> Iterator[tuple[NGrams, np.ndarray]]:
    """Yield the n-grams and their per-text offsets for each length from 1 to `max_words`."""
    token_lists = pc.split_pattern_regex(
        pc.ascii_lower(texts).cast(pa.binary()), _WORD_SEPARATOR
    )
    tokens = pc.list_flatten(token_lists)
    is_word = pc.greater(pc.binary_length(tokens), 0)
    words = WordSequence(
        tokens.filter(is_word),
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )
    ngrams = words.singles()
    while True:
        yield ngrams, np.searchsorted(
            words.segments[ngrams.starts], np.arange(len(texts) + 1)
        )
        if ngrams.size == max_words:
            return
        ngrams, _ = words.longer(ngrams)
