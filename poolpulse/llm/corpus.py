"""Read corpus tables and draw size-limited samples for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolpulse.llm.tasks import sanitize_text
from poolpulse.scratch import ScratchTable


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `embeddings` using its stored schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for up to `max_per_class` ids per label (0 and 1).

    Ids are sampled by hash, so the result is independent of partitioning and row order. Null
    labels and ids with conflicting labels are excluded. Only the sampled ids are broadcast.
    """
    consistent_labels = ScratchTable(
        labels.where("doc_id IS NOT NULL AND int(label) IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.expr("if(min(label) = max(label), int(min(label)), NULL) AS label"))
    ).rows
    negatives, positives = (
        consistent_labels.where(f"label = {label}")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return texts.join(F.broadcast(negatives.union(positives)), "doc_id").select(
        "doc_id", "label", "text"
    )
