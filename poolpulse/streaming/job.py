"""Base class and shared utilities for streaming jobs.

Rows can arrive months late and must not be dropped, so jobs have no watermark and retain state
indefinitely, either in RocksDB (off-heap) or in stored tables. Each micro-batch commits to those
tables under its batch id and reads the snapshot preceding that id. Replays are therefore idempotent:
after a restart, a batch rewrites the same version without losing or duplicating data.
"""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from poolpulse.scratch import CompressedScratchTable, create_scratch_folder
from poolpulse.sources.files import create_file, exists
from poolpulse.sources.stored_table import StoredTable

# State store defaults for a job's query. Values set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A resumable streaming query that stores its checkpoint and tables under `folder`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch from `stream`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results committed so far."""

    def table(self, name: str, schema: StructType | str, *keys: str) -> StoredTable:
        """Return the stored table `name` under the job's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, keys)

    @contextmanager
    def landed(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize an intermediate DataFrame to scratch files that are deleted on exit.

        Spark then knows its size and can broadcast it instead of shuffling a stored table. It is
        read through the job's session because AQE is disabled in a stateful query's session.
        """
        table = CompressedScratchTable(df)
        try:
            yield self.spark.read.schema(df.schema).parquet(table.folder)
        finally:
            table.discard()

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, with an optional trigger such as `processingTime="5 minutes"`."""
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        with _use_state_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, since a query copies the session config at startup."""
    settings = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each partition opens its own state stores, so the default of 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on `keys`, assuming that rows with equal keys are identical.

    Streaming deduplication has no partial aggregation, so all copies of a row would go to one task.
    To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def read_file_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in `folder`, using an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_table(
    table: DataFrame, n_batches: int = 3, folder: str | None = None
) -> DataFrame:
    """Replay a table's rows unchanged in about `n_batches` micro-batches to backfill a job.

    The rows are staged in `folder`. Previously staged files are reused so that the job can
    resume.
    """
    spark = table.sparkSession
    folder = folder or create_scratch_folder(spark, "replay")
    if not exists(spark, f"{folder}/_STAGED"):
        rows_per_file = max(math.ceil(table.count() / (4 * n_batches)), 1)
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder, mode="append"
        )
        create_file(spark, f"{folder}/_STAGED")
    n_files = len(spark.read.schema(table.schema).parquet(folder).inputFiles())
    return read_file_stream(
        spark, folder, table.schema.toDDL(), max(math.ceil(n_files / n_batches), 1)
    )
