"""Parse CSV files into records and fields in parallel, with support for multiline quoted fields.

The same grammar applies to files of any size. A quote starts a quoted field only as its first
character, and is escaped by doubling inside one; anywhere else it is a literal. Outside quotes, LF,
CRLF and CR all terminate a record.

Spark's CSV reader cannot split files in multiline mode, so large files are read as lines. Each line
is a transition between two states: inside and outside quotes. The transitions are composed per
input split, and a prefix scan over the splits gives each one's initial state. Tasks then merge
their lines locally, and only record fragments at split boundaries are shuffled.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.functions.parsing import matches
from poolpulse.scratch import CompressedScratchTable, ScratchTable
from poolpulse.session import overridden
from poolpulse.shipping import ship_package
from poolpulse.sources.files import read_head

# Longer records raise an error, so an unclosed quote cannot consume the rest of a file.
MAX_RECORD_BYTES = 16 << 20
_SPLIT_BYTES = 32 << 20
# Files up to this size are read whole. The limit leaves headroom for decompression.
_WHOLE_BYTES = 4 << 20
_HEAD_BYTES = 1 << 17
_SAMPLE_RECORDS = 100

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,\r\n]*+'
_TERMINATED_FIELDS_PATTERN = rf"(?:{_FIELD_PATTERN}[,\r\n])*+"
_FRAGMENT_SCHEMA = """file bigint, split bigint, is_first boolean, continues boolean, is_closed boolean,
    text binary"""


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file or directory, with metadata sampled from the start of the largest file.

    All files must have the same `header`. Line endings may differ, but a file larger than
    `MAX_RECORD_BYTES` must use a bare CR if and only if the largest file does.
    """

    spark: SparkSession
    path: str
    largest_bytes: int
    line_end: str
    header: list[str]
    first_records: list[list[str]]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> CsvFiles:
        files_df = spark.read.format("binaryFile").load(path).select("length", "path")
        size, largest_file = files_df.orderBy(F.desc("length"), "path").first() or (
            0,
            None,
        )
        head = (
            read_head(spark, largest_file, _HEAD_BYTES).decode("utf-8-sig", "replace")
            if largest_file
            else ""
        )
        buffer = io.StringIO(head, newline="")
        reader, sample_records = csv.reader(buffer), []
        header = next(reader, [])
        line_end = "\r" if head[: buffer.tell()].endswith("\r") else "\n"
        with suppress(csv.Error):
            sample_records = [
                row
                for row in islice(reader, _SAMPLE_RECORDS)
                if len(row) == len(header)
            ]
        return cls(spark, path, size, line_end, header, sample_records)

    def records(self) -> DataFrame:
        """Return the unquoted `fields` of each record, skipping headers and blank lines.

        A mismatched header, wrong field count or unclosed quote fails on evaluation.
        """
        return self._records(self._pieces(is_lasting=True))

    @contextmanager
    def passing_records(self) -> Iterator[DataFrame]:
        """Yield `records` without copying the files. Only valid inside the `with` block."""
        with self._same_splits():
            yield self._records(self._pieces(is_lasting=False))

    def _records(self, chunks_df: DataFrame) -> DataFrame:
        trimmed_expr = r"trim(TRAILING '\r\n' FROM text)"
        multi_record_expr = rf"regexp_extract_all(text, r'({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)[\r\n]', 1)"
        records_expr = rf"IF(contains(bare, '\r') OR contains(bare, '\n'), {multi_record_expr}, array(bare))"
        length_expr = f"length(regexp_extract(field, r'^{_QUOTED_PATTERN}', 0)) - 2"
        unquoted_expr = f"""replace(substr(field, 2, {length_expr}), '""', '"') || substr(field, {length_expr} + 3)"""
        fields_expr = f"""IF(contains(record, '"'),
            transform(regexp_extract_all(record || ',', r'({_FIELD_PATTERN}),', 1),
                      field -> IF(startswith(field, '"'), {unquoted_expr}, field)),
            split(record, ','))"""

        def build_error(reason: str, column: str = "record") -> Column:
            message = F.lit(f"{reason} in {self.path}: ")
            return F.raise_error(F.concat_ws("", message, F.substring(column, 1, 200)))

        too_long_message = (
            f"A quote is left open, or a record is over {MAX_RECORD_BYTES} bytes,"
        )
        complete_records = (
            F.when(F.isnull("text"), build_error(too_long_message, "text"))
            .when(~F.col("is_closed"), build_error("A quote is left open", "text"))
            .otherwise(F.expr(records_expr))
        )
        is_header = F.expr("is_first AND place = 0")
        n_fields = len(self.header)
        validated_fields = (
            F.when(is_header & (F.col("fields") == F.lit(self.header)), F.array())
            .when(is_header, build_error("A CSV header does not conform to the others"))
            .when(
                F.octet_length("record") > MAX_RECORD_BYTES,
                build_error(too_long_message),
            )
            .when(F.col("record") == "", F.array())
            .when(F.size("fields") == n_fields, F.array("fields"))
            .otherwise(build_error(f"A record does not have {n_fields} fields"))
        )
        return (
            chunks_df.withColumn("text", F.col("text").cast("string"))
            .select("*", *aliased_columns(bare=trimmed_expr))
            .select("is_first", F.posexplode(complete_records).alias("place", "record"))
            .select("*", *aliased_columns(fields=fields_expr))
            .select(F.explode(validated_fields).alias("fields"))
        )

    def _split_bytes(self) -> int:
        sql_conf = self.spark._jsparkSession.sessionState().conf()
        return min(sql_conf.filesMaxPartitionBytes(), _SPLIT_BYTES)

    def _same_splits(self) -> AbstractContextManager:
        """Pin the split size so all scans agree; it otherwise varies with the executor count."""
        config_keys = (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.files.openCostInBytes",
        )
        return overridden(
            self.spark, dict.fromkeys(config_keys, str(self._split_bytes()))
        )

    def _pieces(self, is_lasting: bool) -> DataFrame:
        """Return chunks of complete lines that start and end outside quotes."""
        has_quote_expr = """contains(text, '"')"""
        quote_prefixed_expr = """('"' || text)"""
        opens_quote_expr = (
            f"({has_quote_expr} AND NOT {matches('text', _TERMINATED_FIELDS_PATTERN)})"
        )
        if self.largest_bytes <= min(self._split_bytes(), _WHOLE_BYTES):
            # Strip the byte order mark; the line reader below does this automatically.
            content_expr = (
                r"IF(startswith(value, '﻿'), substr(value, 2), value) || '\n'"
            )
            files_df = self.spark.read.text(self.path, wholetext=True).where(
                "value != ''"
            )
            return files_df.select(
                *aliased_columns(
                    text=content_expr,
                    is_first="true",
                    is_closed=f"NOT {opens_quote_expr}",
                )
            )

        ship_package(self.spark)
        lines_df = self.spark.read.text(self.path, lineSep=self.line_end).select(
            *aliased_columns(
                file="xxhash64(_metadata.file_path)", split="_metadata.file_block_start"
            ),
            F.concat("value", F.lit(self.line_end)).alias("text"),
        )
        lines_df = lines_df.select(
            *("file", "split", F.col("text").cast("binary")),
            *aliased_columns(
                opens=opens_quote_expr,
                stays_open=f"NOT ({has_quote_expr} AND {matches(quote_prefixed_expr, _TERMINATED_FIELDS_PATTERN)})",
            ),
        )
        with self._same_splits():
            # Safe to broadcast: at most one row per split, and Spark's plan already lists each one.
            unaligned_splits_df = ScratchTable(_find_unaligned_splits(lines_df)).rows
            lines_df = lines_df.join(
                F.broadcast(unaligned_splits_df), ["file", "split"], "left"
            )
            if is_lasting:
                return _materialize_fragments(lines_df)
            aligned_df = lines_df.where("starts_inside IS NULL").mapInArrow(
                _merge_multiline_records, _FRAGMENT_SCHEMA
            )
            if unaligned_splits_df.isEmpty():
                return aligned_df
            reassembled_df = _materialize_fragments(
                lines_df.where("starts_inside IS NOT NULL")
            )
            return aligned_df.select(*reassembled_df.columns).unionByName(
                reassembled_df
            )


def _materialize_fragments(lines_df: DataFrame) -> DataFrame:
    fragments_df = CompressedScratchTable(
        lines_df.mapInArrow(_merge_multiline_records, _FRAGMENT_SCHEMA)
    ).rows
    is_complete = "is_closed AND NOT continues"
    merged_df = _merge_boundary_fragments(fragments_df.where(f"NOT ({is_complete})"))
    return (
        fragments_df.where(is_complete)
        .select(*merged_df.columns)
        .unionByName(merged_df)
    )


def _find_unaligned_splits(lines_df: DataFrame) -> DataFrame:
    """Find splits that start or end inside quotes by composing transitions as in `_states`."""

    def compose_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, split), parts in _group_by_split(batches):
            end_states = {"opens": False, "stays_open": True}
            for batch in parts:
                end_states = {
                    name: bool(_states(batch, state)[-1])
                    for name, state in end_states.items()
                }
            yield pa.RecordBatch.from_pylist(
                [{"file": file, "split": split, **end_states}]
            )

    transition_schema = "file bigint, split bigint, opens boolean, stays_open boolean"
    file_window = Window.partitionBy("file").orderBy("split")
    reset_window = Window.partitionBy("file", "n_resets").orderBy("split")
    return (
        lines_df.drop("text")
        .mapInArrow(compose_transitions, transition_schema)
        .withColumn(
            "n_resets", F.count_if(F.expr("opens = stays_open")).over(file_window)
        )
        .withColumn("ends_inside", F.count_if("opens").over(reset_window) % 2 == 1)
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .where("starts_inside OR ends_inside")
        .select("file", "split", "starts_inside")
    )


def _merge_boundary_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge record fragments across split boundaries, nulling out oversized records first."""
    file_window = Window.partitionBy("file").orderBy("split", F.desc("continues"))
    record_bytes = F.sum(F.expr(f"coalesce(length(text), {MAX_RECORD_BYTES + 1})"))
    is_within_limit = (
        record_bytes.over(Window.partitionBy("file", "number")) <= MAX_RECORD_BYTES
    )
    fragments_expr = "sort_array(collect_list(struct(split, text))).text"
    concat_expr = f"aggregate({fragments_expr}, X'', (joined, part) -> joined || part)"
    return (
        fragments_df.withColumn(
            "number", F.count_if(~F.col("continues")).over(file_window)
        )
        .withColumn("text", F.when(is_within_limit, F.col("text")))
        .groupBy("file", "number")
        .agg(
            *aliased_columns(
                is_first="any(is_first)", is_closed="any(is_closed)", text=concat_expr
            )
        )
        .drop("file", "number")
    )


def _merge_multiline_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each line that ends inside quotes with the next line in the same split."""
    for (file, split), parts in _group_by_split(batches):
        for fragments, is_split_start, starts_inside, is_closed in _merge_split_lines(
            parts
        ):
            split_start_mask = (np.arange(len(fragments)) == 0) & is_split_start
            columns = {
                "file": np.full(len(fragments), file),
                "split": np.full(len(fragments), split),
                "is_first": split_start_mask & (split == 0),
                "continues": split_start_mask & starts_inside,
                "is_closed": np.full(len(fragments), is_closed),
            }
            yield pa.record_batch({**columns, "text": fragments})


def _merge_split_lines(
    parts: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, bool, bool, bool]]:
    """Merge one split's lines into record fragments.

    Yields arrays of fragments with three flags: whether the array is the first in the split,
    whether the split starts inside quotes, and whether the fragments end outside quotes.
    """
    pending = b""
    is_split_start = True
    in_quotes = None
    for batch in parts:
        if in_quotes is None:
            starts_inside = in_quotes = bool(batch["starts_inside"][0].as_py())
        quote_states = _states(batch, in_quotes)
        in_quotes, (_, offsets, data) = quote_states[-1], batch["text"].buffers()
        offsets = np.frombuffer(
            offsets, np.int32, len(batch) + 1, 4 * batch["text"].offset
        )
        record_offsets = np.append(
            0, offsets[1:][~quote_states] - offsets[0] + len(pending)
        ).astype(np.int32)
        data = pending + data[offsets[0] : offsets[-1]].to_pybytes()
        pending = data[record_offsets[-1] :]
        if len(record_offsets) > 1:
            buffers = [None, pa.py_buffer(record_offsets), pa.py_buffer(data)]
            fragments = pa.Array.from_buffers(
                pa.binary(), len(record_offsets) - 1, buffers
            )
            yield fragments, is_split_start, starts_inside, True
            is_split_start = False
        if len(pending) > MAX_RECORD_BYTES:
            pending = None
            break
    if in_quotes:
        yield pa.array([pending], pa.binary()), is_split_start, starts_inside, False


def _states(batch: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return whether each line ends inside quotes.

    A line whose end state is independent of its start state resets the state. After that, every
    line with `opens` set toggles it.
    """
    opens, stays_open = (
        np.append(starts_inside, batch[name]) for name in ("opens", "stays_open")
    )
    reset_indices = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    toggle_counts = np.append(0, np.cumsum(opens))
    return ((toggle_counts[1:] - toggle_counts[reset_indices]) % 2 == 1)[1:]


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator]]:
    """Group a task's batches by `file` and `split`, slicing them at split boundaries."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = (
                np.flatnonzero(np.diff(batch["file"]) | np.diff(batch["split"])) + 1
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        slice_batches(),
        lambda batch: (batch["file"][0].as_py(), batch["split"][0].as_py()),
    )
