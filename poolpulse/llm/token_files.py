"""Read and write a corpus as flat files of token ids that a training job can memory-map.

Documents are range-partitioned by id, and each partition writes one shard of three files:

    <shard>.tokens   concatenated token ids of its documents, little-endian uint16 or uint32
    <shard>.offsets  start offset of each document, plus the final end offset, uint64
    <shard>.ids      each document's `doc_id`, int64

The Parquet table `manifest` lists the shards in order with their `base`, the total token count of
all preceding shards. Each task attempt uses a unique file name and the manifest is written last, so
orphaned files from a lost executor are never read, and a folder with a manifest is complete.
"""

from __future__ import annotations

import functools
import itertools
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolpulse.llm.arrays import to_binary_array, slices_by_weight
from poolpulse.llm.encoding import encoder, resolve_tokenizer_path
from poolpulse.llm.tasks import CHUNK_BYTES, sanitize_text
from poolpulse.operators.ordered import with_running_totals
from poolpulse.scratch import ScratchTable
from poolpulse.shipping import ship_package
from poolpulse.sources.files import resolve_hadoop_path


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str | None = None,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Write each text's token ids plus `end_id` to `folder` in `doc_id` order; return the manifest.

    A null or empty text is written as just `end_id`. Rows with a duplicate `doc_id` are all written,
    ordered by text. Rows with a null `doc_id` cannot be ordered and are dropped. Other columns are
    ignored, and empty input yields an empty manifest. Raises `FileExistsError` if a manifest exists.

    Each shard covers about `shard_bytes` of text, or less to give every core a shard. Texts are
    encoded whole, so each must fit in task memory along with its words and token ids.

    `folder` must be accessible to executors via PyArrow: a shared mount, or an HDFS, S3 or GCS URI.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = _qualify_path(spark, folder)
    file_system, manifest_path = resolve_hadoop_path(spark, f"{folder}/manifest")
    if file_system.exists(manifest_path):
        raise FileExistsError(f"{folder} already holds token files.")
    file_system.mkdirs(manifest_path.getParent())

    write_fn = functools.partial(
        _write_shard, folder, resolve_tokenizer_path(tokenizer), end_id
    )
    total_bytes = docs.agg(F.sum(F.octet_length(sanitize_text()) + 8)).first()[0] or 0
    n_shards = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // shard_bytes)
    )
    shards = ScratchTable(
        docs.where("doc_id IS NOT NULL")
        .select(docs["doc_id"].cast("bigint"), sanitize_text().alias("text"))
        .repartitionByRange(n_shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_fn,
            "place bigint, shard string, dtype string, n_docs bigint, n_tokens bigint",
        )
    )
    totals_df = with_running_totals(shards.rows, [], ["place"], upto="n_tokens")
    totals_df.selectExpr(*shards.rows.columns, "upto - n_tokens AS base").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus token offset), `n_tokens` and `ids`.

    `ids` holds little-endian uint32 values, regardless of the dtype on disk.
    """
    ship_package(spark)
    folder = _qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    partitioned_df = manifest.repartitionById(
        max(1, manifest.count()), manifest["place"].cast("int")
    )
    return partitioned_df.mapInArrow(
        functools.partial(_read_shards, folder),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path. Local files are memory-mapped; remote ones use range reads."""
    if urlsplit(uri).scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def _write_shard(
    folder: str, tokenizer: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    text_encoder = encoder(tokenizer)
    partition_id = TaskContext.get().partitionId()
    dtype = "<u2" if max(text_encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    shard = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
    file_system, stem = _resolve_filesystem(f"{folder}/{shard}")
    n_docs = n_tokens = 0
    with (
        file_system.open_output_stream(f"{stem}.tokens") as tokens_out,
        file_system.open_output_stream(f"{stem}.offsets") as offsets_out,
        file_system.open_output_stream(f"{stem}.ids") as ids_out,
    ):
        offsets_out.write(np.zeros(1, "<u8"))
        for batch in itertools.chain([first_batch], batches):
            for row_slice in slices_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            ):
                token_ids, offsets = text_encoder.encode(
                    batch["text"][row_slice], end_id
                )
                tokens_out.write(token_ids.astype(dtype))
                offsets_out.write((n_tokens + offsets[1:]).astype("<u8"))
                n_tokens += len(token_ids)
            ids_out.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_docs += len(batch)
    yield pa.RecordBatch.from_pylist(
        [
            {
                "place": partition_id,
                "shard": shard,
                "dtype": dtype,
                "n_docs": n_docs,
                "n_tokens": n_tokens,
            }
        ]
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, stem = _resolve_filesystem(f"{folder}/{shard['shard']}")
        dtype = np.dtype(shard["dtype"])
        with (
            file_system.open_input_file(f"{stem}.tokens") as tokens_in,
            file_system.open_input_file(f"{stem}.offsets") as offsets_in,
            file_system.open_input_file(f"{stem}.ids") as ids_in,
        ):
            offsets = np.frombuffer(offsets_in.read_buffer(), "<u8").astype(np.int64)
            doc_ids = np.frombuffer(ids_in.read_buffer(), "<i8")
            for row_slice in slices_by_weight(np.diff(offsets), CHUNK_BYTES // 4):
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                buffer = tokens_in.read_buffer(
                    (bounds[-1] - bounds[0]) * dtype.itemsize
                )
                token_ids = np.frombuffer(buffer, dtype, bounds[-1] - bounds[0]).astype(
                    "<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[row_slice],
                        "start": shard["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(token_ids, bounds - bounds[0]),
                    }
                )
