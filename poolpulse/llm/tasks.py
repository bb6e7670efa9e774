"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from poolpulse.functions.columns import unique_column_name
from poolpulse.llm.arrays import slices_by_weight
from poolpulse.shipping import ship_package

# Approximate bytes of text a task processes at a time. A longer text gets its own chunk.
CHUNK_BYTES = 4 << 20


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Spark reuses Python workers across tasks, often keeping more than one per core. Their allocators
    would otherwise retain peak memory, leaving less for the executor's other stages.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def release_memory_after(result: pa.Table) -> pa.Table:
    """Release the memory used to process a large group and return `result` unchanged."""
    release_memory()
    return result


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `CHUNK_BYTES` in `column`, or one oversized row.

    Unused memory is released after the last chunk has been processed.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slices_by_weight(sizes, CHUNK_BYTES)
        )
    release_memory()


def with_text_columns(
    docs: DataFrame,
    compute_fn: Callable[[pa.StringArray], Sequence],
    columns: str,
    keep_text: bool = False,
) -> DataFrame:
    """Add `columns` (a DDL schema) by applying `compute_fn` to each chunk of whole texts.

    Each input row produces one output row. Existing columns pass through regardless of their names,
    unless a new column replaces them. `text` is dropped unless `keep_text` is set.
    """
    ship_package(docs.sparkSession)
    added_schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(added_schema)
    df = docs.withColumn(unique_column_name("_text", docs.columns), sanitize_text())
    df = df.drop(*added_schema.names, *([] if keep_text else ["text"]))
    passthrough_columns = df.columns[:-1]
    df = df.toDF(*(f"_{i}" for i in range(len(passthrough_columns))), "_text")

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "_text"):
            for field, values in zip(
                arrow_schema, compute_fn(chunk["_text"]), strict=True
            ):
                chunk = chunk.append_column(field, pa.array(values, field.type))
            yield chunk.drop_columns(["_text"])

    result_df = df.mapInArrow(
        append_columns, StructType([*df.drop("_text").schema, *added_schema])
    )
    return result_df.toDF(*passthrough_columns, *added_schema.names)
