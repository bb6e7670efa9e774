"""Skew-tolerant joins and top-N-per-group selection for tables with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolpulse.functions.columns import unique_column_name
from poolpulse.scratch import ScratchTable, materialize


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no later
    step relies on the join's partitioning. A join adjacent to an aggregate on the same key does not
    qualify, so one task processes the hot key. Null-safe equality avoids this because it partitions
    differently from any grouping. Spark still broadcasts a side that is small at runtime.

    Null keys match each other; filter them from one side if they must not.
    """
    keys = [keys] if isinstance(keys, str) else keys
    right_key_aliases = {
        key: unique_column_name(f"_other_{key}", left.columns + right.columns)
        for key in keys
    }
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_key_aliases.items())
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_condition, how
    ).drop(*right_key_aliases.values())


def find_hot_keys(df: DataFrame, key: str, max_rows: int) -> ScratchTable | None:
    """Return keys with more than `max_rows` rows and their `largest` count, or None if none exist.

    All other keys are guaranteed to be small enough for a single task.
    """
    hot_keys = materialize(df.groupBy(key).count().where(f"count > {max_rows}"))
    return None if hot_keys.isEmpty() else ScratchTable(hot_keys, largest="max(count)")


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first `n` rows, with a 1-based row number in `place`.

    Spark also applies the `row_number` limit before the shuffle (`WindowGroupLimit`), so each task
    shuffles at most `n` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {n}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row; see `first_n_per_group`."""
    return first_n_per_group(df, keys, order_by, 1).drop("place")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
