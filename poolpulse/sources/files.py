"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match `pattern`, sorted."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def create_file(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(bytearray(content))


def read_head(spark: SparkSession, location: str, n_bytes: int) -> bytes:
    """Read the first `n_bytes` of a file, decompressing it based on its extension."""
    file_system, path = resolve_hadoop_path(spark, location)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    codec = codec_factory.getCodec(path)
    raw_stream = file_system.open(path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(n_bytes))


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files with an explicit schema.

    With no paths, return a DataFrame that the optimizer recognizes as empty.
    """
    if not paths:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(1).select(*null_columns).where("false")
    return spark.read.schema(schema).parquet(*paths)
