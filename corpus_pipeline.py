"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` contains the `documents`, `labels` and `benchmark` tables. Every stage except the last
preserves the columns of `docs`. Empty input produces no sequences. Every stage loads each text in
full, so a task needs memory of roughly 30 times the size of the largest text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolpulse.llm import (
    decontamination,
    jaccard,
    packing,
    quality,
    queries,
    secret_scan,
)
from poolpulse.llm.corpus import read_corpus_table
from poolpulse.operators.skew import ensure_min_partitions
from poolpulse.scratch import ScratchTable
from poolpulse.session import start_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the line-level quality classifier, dropping null and blank texts.

    The threshold is inclusive. Rows are scored independently, including duplicates and null ids.
    """
    model = queries.train_quality_model(spark, sf_dir)
    return quality.filter_by_quality(
        ensure_min_partitions(docs), model, queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Clusters use a Jaccard similarity threshold of 0.8 on 5-word shingles. Rows with null or blank
    text or a null id are kept. Rows that share an id, including duplicates, count as one document
    and are kept or dropped together.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a variant of one.

    Null and empty texts are kept. Rows with the same id, including a null id, are kept or dropped
    together.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in `text` and recompute `n_chars` if present, without dropping any rows.

    Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    model = secret_scan.RandomnessModel.fit(secret_scan.labelled_strings(docs))
    redacted_df = secret_scan.redact_secrets(ensure_min_partitions(docs), model)
    return redacted_df.withColumns(
        {
            col_name: F.length("text").cast(dtype)
            for col_name, dtype in docs.dtypes
            if col_name == "n_chars"
        }
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into chunks and pack the chunks into training sequences.

    Returns one row per chunk, with its token ids and its position in a sequence. A null or empty
    text produces only the end-of-document token. Duplicate rows and rows with a null id are all
    packed. Chunks of equal length are ordered by ascending document id.
    """
    chunks = packing.tokenize_and_split(
        ensure_min_partitions(docs), queries.SEQUENCE_TOKENS, queries.PACKING_END_ID
    )
    return packing.pack(chunks, queries.SEQUENCE_TOKENS).pieces


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    current_table = None
    for _, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs, sf_dir))
        docs = current_table.rows
        if previous_table:
            previous_table.discard()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(start_session(), arguments.tables).write.parquet(arguments.output)
