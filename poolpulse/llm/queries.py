"""Queries that run each corpus operator with production settings on the full tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.llm import (
    collocations,
    decontamination,
    extraction,
    jaccard,
    packing,
    quality,
    repeats,
    resampling,
    token_counts,
    token_files,
    toxicity,
)
from poolpulse.llm.corpus import read_corpus_table
from poolpulse.llm.crf import ChainCrf
from poolpulse.llm.neighbours import VectorIndex
from poolpulse.operators.skew import ensure_min_partitions
from poolpulse.scratch import create_scratch_folder

SEQUENCE_TOKENS = 2048
PACKING_END_ID = 0
FILE_END_ID = 2
TOKEN_LIMIT = 1024
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

# Predicates selecting the documents held out from each classifier's training for evaluation.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def packed_sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir))
    chunks = packing.tokenize_and_split(docs, SEQUENCE_TOKENS, PACKING_END_ID)
    checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(checksums, SEQUENCE_TOKENS).pieces


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back and return a summary row per document."""
    folder = output_dir or create_scratch_folder(spark, "tokens")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir), folder, FILE_END_ID
    )
    stored_docs = token_files.read_token_files(spark, folder)
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the 1,024-token limit."""
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir))
    docs_with_size = docs.selectExpr(
        "doc_id", "text", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
    n_tokens = token_counts.token_count()
    return token_counts.with_prefix_counts(docs_with_size).select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > TOKEN_LIMIT).alias("over_limit"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on 3-word shingles."""
    return jaccard.cluster_near_duplicates(read_corpus_table(spark, data_dir), 3, 0.9)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors, k=5).search(vectors.where("vec_id % 50 = 0"), k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with a benchmark item, verbatim or with different numbers, names or units."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    docs = read_corpus_table(spark, data_dir)
    n_cores = spark.sparkContext.defaultParallelism
    # Repartition when the input is a few small files, which would leave most cores idle.
    partition_ids = docs.select(F.spark_partition_id()).distinct()
    if len(docs.inputFiles()) < n_cores and partition_ids.count() < n_cores:
        docs = docs.repartition(n_cores)
    return decontamination.find_benchmark_matches(docs, benchmark)


def deduplicated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return a summary per document."""
    return repeats.deduplicate_substrings(
        read_corpus_table(spark, data_dir), window=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    model = toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    )
    scored = toxicity.with_toxicity_scores(ensure_min_partitions(docs), model)
    return _select_predictions(
        scored, "toxicity_score", TOXICITY_HELD_OUT, TOXICITY_THRESHOLD
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the fraction of its text in good-quality lines."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    scored = quality.with_quality_scores(
        ensure_min_partitions(docs), train_quality_model(spark, data_dir)
    )
    return _select_predictions(
        scored, "quality_score", QUALITY_HELD_OUT, QUALITY_THRESHOLD
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with counts of removed lines by reason."""
    texts = extraction.extract_main_text(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    )
    n_chars = aliased_columns(n_chars="bigint(length(text))")
    return texts.select(
        "page_id", "url", "text", *n_chars, "n_lines", "n_shared", "n_marked"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations seen at least ten times.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts of its
    lowest-scoring split, and `n` is the total word count for its language.
    """
    docs = ensure_min_partitions(
        read_corpus_table(spark, data_dir).select("lang", "text")
    )
    phrases = collocations.frequent_phrases(docs, min_count=10, max_words=3)
    return collocations.rank_collocations(phrases, top=2000, absorbed_share=0.5).select(
        "lang",
        *aliased_columns(
            rank="bigint(rank)", phrase="phrase", a="n", l="n_left", r="n_right"
        ),
        *aliased_columns(n="n_all_words", score="score"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark, and rank those in a 25% sample."""
    docs = ensure_min_partitions(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    target = read_corpus_table(spark, data_dir, "benchmark")
    log_ratios = resampling.LogLikelihoodRatios.fit(
        docs, target, max_words=2, n_buckets=10_000
    )
    ranked = resampling.with_sample_ranks(
        resampling.with_importance_weights(docs, log_ratios), 0.25, min_words=20, seed=7
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def train_quality_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Fit the line-quality classifier on the labelled documents that are not held out."""
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    return quality.fit_quality_model(read_corpus_table(spark, data_dir), labels)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out_expr: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(f"NOT ({held_out_expr})").selectExpr(
        "doc_id", f"{label_col} AS label"
    )


def _select_predictions(
    scored: DataFrame, score_col: str, held_out_expr: str, threshold: float
) -> DataFrame:
    prediction_expr = f"int({score_col} >= {threshold}D)"
    return scored.select(
        "doc_id",
        *aliased_columns(
            held_out=held_out_expr, score=score_col, predicted=prediction_expr
        ),
    )
