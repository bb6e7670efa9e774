"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from poolpulse.session import overridden
from poolpulse.sources.tables import (
    COLUMN_TYPES,
    get_table_schema,
    create_small_dataframe,
)

START_TIME = datetime(2020, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def to_typed_row(table, record):
    """Null-pad and cast a record to the table schema. Numeric timestamps are days since `START_TIME`."""
    dtypes = list(COLUMN_TYPES[table].values())
    values = []
    for value, dtype in zip([*record, *[None] * len(dtypes)], dtypes):
        if dtype == "timestamp_ntz" and isinstance(value, (int, float)):
            value = START_TIME + timedelta(days=value)
        elif dtype.startswith("decimal") and value is not None:
            value = Decimal(str(value))
        values.append(value)
    return tuple(values)


def make_df(spark, table, records):
    return create_small_dataframe(
        spark,
        [to_typed_row(table, record) for record in records],
        get_table_schema(table),
    )


def write_file(path, table, records):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in COLUMN_TYPES[table].items()}
    )
    rows = [dict(zip(schema.names, to_typed_row(table, record))) for record in records]
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, tables):
    folder.mkdir(exist_ok=True)
    for table in COLUMN_TYPES:
        write_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def run_sql(data_dir, sql):
    """Run a DuckDB query over `data_dir` and return its schema (as Spark `dtypes`) and rows."""
    with duckdb.connect() as connection:
        for table in COLUMN_TYPES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        cursor = connection.execute(sql)
        dtypes = [(column[0], str(column[1]).lower()) for column in cursor.description]
        return [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in dtypes
        ], cursor.fetchall()


def assert_matches_sql(result, data_dir, sql):
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert result.dtypes == expected_dtypes
    assert_same_rows(result.collect(), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order: doubles to nine significant digits, other types exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def sum_scan_metric(df, metric="numFiles"):
    """Run a query and sum a Spark metric across its file scans."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    return sum(
        metrics.apply(metric).value()
        for metrics in leaf_metrics
        if metrics.contains("numFiles")
    )


def get_physical_plan(df):
    """Return a query's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(cases):
    """Compute AUC over all positive-negative pairs of `(outcome, score)` cases. Ties count as half."""
    positives, negatives = (
        np.array([s for o, s in cases if o == label]) for label in (1, 0)
    )
    if not positives.size or not negatives.size:
        return None
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def _sort_key(row):
    def key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return [key(value) for value in row]


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
