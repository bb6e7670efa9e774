"""Read and write RFC 4180 CSV exports with a header row.

Quotes, line breaks, leading and trailing whitespace, Unicode and microsecond precision are
preserved on a round trip. Empty strings are read back as null. Results do not depend on how a file
is split across tasks, and each timestamp column may be year-first, month-first or day-first.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from poolpulse.functions import parsing
from poolpulse.functions.columns import aliased_columns, quoted, unique_column_name
from poolpulse.operators.skew import ensure_min_partitions
from poolpulse.scratch import CompressedScratchTable
from poolpulse.session import run_concurrently
from poolpulse.sources import inference
from poolpulse.sources.csv_records import CsvFiles
from poolpulse.sources.tables import COLUMN_TYPES, NON_NULL_COLUMNS, read_table
from poolpulse.sources.time_formats import AMBIGUOUS, FALLBACK_ORDER, infer_date_orders

_YEAR_FIRST = re.compile(r"[0-9]{4}[-/.]")
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    # Setting both escape options to the quote character preserves NUL characters.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Declared columns that no feature uses, so an export may omit them.
OPTIONAL_COLUMNS = {
    "payments": ("updated_at", "note"),
    "pools": ("title", "created_at"),
}


class MissingColumnError(ValueError):
    """Raised when an export's header is missing a required column."""


def write_csv(
    df: DataFrame, path: str, *, mode: str = "error", row_numbers: bool = False
) -> None:
    """Write a DataFrame to a directory of CSV files using the given Spark save mode.

    `row_numbers` prepends an unnamed index column that is unique and increasing within each file.
    """
    if row_numbers:
        df = df.select(F.monotonically_increasing_id().alias(""), "*")
    df.write.options(**_WRITE_OPTIONS).csv(path, mode=mode)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    optional_columns: Collection[str] = (),
    non_null_columns: Collection[str] = (),
    infer_others: bool = False,
    *,
    strict_times: bool = False,
    with_orders: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Read CSV files, matching `column_types` by name and casting to the declared types.

    An unnamed leading index column is dropped. Undeclared columns are kept as strings, or cast to
    their inferred types with `infer_others`. A missing required column raises immediately.
    Malformed values, empty values in `non_null_columns` and mismatched headers fail on evaluation.

    Each timestamp column is parsed with the date order that matches all its values. Ambiguous
    columns default to month-first, or raise with `strict_times`. `with_orders` adds the inferred
    orders as columns, such as `created_order` for `created_at`.

    With `stored`, all rows are parsed eagerly and materialized in a scratch table for reuse.
    """
    files, positions = CsvFiles.open(spark, path), {}
    for position, name in enumerate(files.header):
        if name or position:
            positions[unique_column_name(name or f"_c{position}", positions)] = position
    missing = [
        name
        for name in column_types
        if name not in positions and name not in optional_columns
    ]
    if missing:
        raise MissingColumnError(
            f"{path} lacks the required column(s) {', '.join(missing)}."
        )

    raw_exprs = {
        name: f"nullif(fields[{position}], '')" for name, position in positions.items()
    }
    dtypes = {name: column_types.get(name, "string") for name in positions}
    timestamp_positions = {
        name: positions[name]
        for name, dtype in dtypes.items()
        if dtype == "timestamp_ntz"
    }
    with (
        files.passing_records() if stored else nullcontext(files.records())
    ) as records_df:
        raw_df = records_df.select(*aliased_columns(**raw_exprs))
        date_orders = _resolve_date_orders(
            files, raw_df, timestamp_positions, strict_times
        )
        typed_df = raw_df.selectExpr(
            *(
                _typed_column_expr(
                    name, dtypes[name], name in non_null_columns, date_orders.get(name)
                )
                for name in dtypes
            )
        )
        if infer_others and (
            undeclared_columns := [
                quoted(name) for name in dtypes if name not in column_types
            ]
        ):
            profiles = inference.profile_columns(raw_df.select(*undeclared_columns))
            typed_df = inference.cast_columns(
                typed_df, inference.get_inferred_types(profiles)
            )
        for name, date_order in date_orders.items() if with_orders else ():
            typed_df = typed_df.withColumn(
                f"{name.removesuffix('_at')}_order", F.lit(date_order)
            )
        return CompressedScratchTable(typed_df).rows if stored else typed_df


def _resolve_date_orders(
    files: CsvFiles, raw_df: DataFrame, positions: Mapping[str, int], strict: bool
) -> dict[str, str]:
    """Return the date order of each timestamp column.

    One year-first value in the sample rules out the other orders and avoids a full scan.
    """
    unresolved_columns = [
        name
        for name, position in positions.items()
        if not any(
            _YEAR_FIRST.match(record[position]) for record in files.first_records
        )
    ]
    return dict.fromkeys(positions, "ymd") | infer_date_orders(
        raw_df, unresolved_columns, strict
    )


def _parse_expr(raw_expr: str, dtype: str, date_order: str | None) -> str:
    if date_order:
        return parsing.parse_time_lenient(
            raw_expr, FALLBACK_ORDER if date_order == AMBIGUOUS else date_order
        )
    if dtype.startswith("decimal"):
        decimal_type: DecimalType = DataType.fromDDL(dtype)
        return parsing.parse_amount(
            raw_expr, decimal_type.precision, decimal_type.scale
        )
    parse_exprs = {
        "bigint": parsing.parse_integer(raw_expr),
        "int": f"try_cast({parsing.parse_integer(raw_expr)} AS INT)",
        "double": parsing.parse_number(raw_expr),
    }
    return parse_exprs.get(dtype, f"try_cast({raw_expr} AS {dtype})")


def _typed_column_expr(
    name: str, dtype: str, non_null: bool, date_order: str | None
) -> str:
    column = quoted(name)
    label = name.replace("\\", "").replace("'", "")
    null_expr = (
        f"raise_error('Missing value in column {label}')" if non_null else "NULL"
    )
    error_expr = (
        f"raise_error(concat('Malformed {dtype} in column {label}: ', {column}))"
    )
    value_expr = (
        column
        if dtype == "string"
        else f"coalesce({_parse_expr(column, dtype, date_order)}, {error_expr})"
    )
    return f"IF({column} IS NULL, {null_expr}, {value_expr}) AS {column}"


def read_as_table(
    spark: SparkSession, path: str, table: str, **options: bool
) -> DataFrame:
    """Read a file or directory with a table's declared types, passing `options` to `read_csv`."""
    constraints = OPTIONAL_COLUMNS.get(table, ()), NON_NULL_COLUMNS.get(table, ())
    return read_csv(
        spark, path, COLUMN_TYPES[table], *constraints, infer_others=True, **options
    )


def read_export(
    spark: SparkSession, export_dir: str, table: str, **options: bool
) -> DataFrame:
    """Read `<export_dir>/<table>.csv`; see `read_as_table`."""
    return read_as_table(spark, f"{export_dir}/{table}.csv", table, **options)


def read_exports(
    spark: SparkSession, export_dir: str, tables: Sequence[str], **options: bool
) -> list[DataFrame]:
    """Read multiple exports concurrently."""
    return run_concurrently(
        spark, lambda table: read_export(spark, export_dir, table, **options), tables
    )


def export_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str], export_dir: str
) -> None:
    """Export Parquet tables in the platform's CSV format: all but `pools` get an index column."""

    def export_table(table: str) -> None:
        df = ensure_min_partitions(read_table(spark, data_dir, table))
        write_csv(df, f"{export_dir}/{table}.csv", row_numbers=table != "pools")

    run_concurrently(spark, export_table, tables)
