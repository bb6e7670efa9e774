"""Materialize intermediate results on shared storage so that they survive executor loss.

All data is written under the directory configured in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from poolpulse.functions.columns import aliased_columns
from poolpulse.session import overridden
from poolpulse.sources.files import resolve_hadoop_path, read_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """Return the shared root directory for checkpoints and scratch data.

    If none is configured, a local session falls back to a temporary directory that is deleted when
    Python exits. Any other session raises `RuntimeError`.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        root_dir = tempfile.mkdtemp(prefix="poolpulse-")
        atexit.register(shutil.rmtree, root_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint to avoid recomputing it for each consumer."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    scratch_dir = f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory that is deleted when the context exits."""
    scratch_dir = create_scratch_folder(spark, purpose)
    try:
        yield scratch_dir
    finally:
        file_system, path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


class ScratchTable:
    """A DataFrame materialized to a temporary Parquet directory, with optional aggregate metrics.

    Iterative algorithms use this instead of `materialize`. The files give Spark the actual size of
    each iteration's output, which a checkpoint only estimates, and each output can be deleted as
    soon as the next is written. Upstream shuffle files are cleaned up once the write completes.
    """

    compression: str | None = None

    def __init__(self, df: DataFrame, **agg_exprs: str):
        spark = df.sparkSession
        self.folder = create_scratch_folder(spark, "step")
        with overridden(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
            df.write.parquet(self.folder, mode="append", compression=self.compression)
        self.rows = read_parquet(spark, df.schema, [self.folder])
        self.measures = (
            self.rows.agg(*aliased_columns(**agg_exprs)).collect()[0].asDict()
            if agg_exprs
            else {}
        )

    def discard(self) -> None:
        """Delete this table's scratch directory. Call only after all consumers have finished."""
        file_system, path = resolve_hadoop_path(self.rows.sparkSession, self.folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


class CompressedScratchTable(ScratchTable):
    """A scratch table with stronger compression, for data about as large as the job's input."""

    compression = "zstd"


@contextmanager
def passing_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to a scratch table and reads it back.

    The tables are deleted when the context exits.
    """
    with ExitStack() as stack:

        def write_scratch_table(df: DataFrame) -> DataFrame:
            table = ScratchTable(df)
            stack.callback(table.discard)
            return table.rows

        yield write_scratch_table


def union_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    """Union scratch tables that share a schema by reading them in a single scan."""
    last_df = tables[-1].rows
    return read_parquet(
        last_df.sparkSession, last_df.schema, [table.folder for table in tables]
    )
