"""Schemas and readers for the platform's tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pool categories supported by the platform.
CATEGORIES = ("charity", "contest", "gift", "other", "reunion", "sport", "trip")

_PAYMENT_COLUMN_TYPES = {
    "id": "bigint",
    "user_id": "bigint",
    "receiver_id": "bigint",
    "receiver_type": "string",
    "status": "string",
    "amount": "decimal(18,2)",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "note": "string",
}

COLUMN_TYPES = {
    "platform_users": {
        "id": "bigint",
        "created_at": "timestamp_ntz",
        "last_sign_in_at": "timestamp_ntz",
        "referrals_count": "bigint",
        "wallet": "double",
    },
    "payments": _PAYMENT_COLUMN_TYPES,
    "invitations": {
        "id": "bigint",
        "user_id": "bigint",
        "pool_id": "bigint",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    "pools": {
        "id": "bigint",
        "category": "string",
        "title": "string",
        "created_at": "timestamp_ntz",
    },
    "payment_updates": {"change_id": "bigint", **_PAYMENT_COLUMN_TYPES},
    "payment_lines": {"line_id": "bigint", "line": "string"},
    "scored_cases": {
        "case_id": "bigint",
        "run_name": "string",
        "outcome": "int",
        "score": "double",
        "scored_at": "timestamp_ntz",
    },
}

# Non-nullable columns of the exported tables.
NON_NULL_COLUMNS = {
    "platform_users": ("id", "created_at", "referrals_count", "wallet"),
    "payments": ("id", "user_id"),
    "invitations": ("id", "created_at", "updated_at"),
    "pools": ("id",),
}

ACTIVITY_TABLES = ("platform_users", "payments", "invitations")
EXPORTED_TABLES = (*ACTIVITY_TABLES, "pools")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def get_table_schema(table: str) -> str:
    """Return a table's declared schema."""
    return to_ddl(COLUMN_TYPES[table])


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, a file or directory, with its declared schema."""
    return spark.read.schema(get_table_schema(table)).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from small local data, e.g. model parameters, without Python workers."""
    schema = StructType.fromDDL(ddl)
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
