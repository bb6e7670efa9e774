"""Running totals and row numbers over groups of any size.

A window function processes an entire group in one task. These operators range-partition groups into
consecutive blocks and apply a window per block, so only block totals are combined in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.skew import find_hot_keys, skew_join
from poolpulse.scratch import materialize

Order = Sequence[Column | str]

# Maximum rows per key that `with_skew_aware_row_numbers` processes in a single window.
MAX_WINDOW_ROWS = 10_000


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Order, at_least: int = 1
) -> DataFrame:
    """Range-partition rows into roughly equal blocks and add the partition id as `block`.

    The block count is the greater of the session's shuffle partitions and `at_least`. Spark
    resamples range boundaries for every consumer, so the result is checkpointed to keep them fixed.
    """
    has_enough_partitions = at_least <= int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = df.repartitionByRange(
        *([] if has_enough_partitions else [at_least]), *keys, *order_by
    )
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, **values: str
) -> DataFrame:
    """Add a running total of each value expression per group, ordered by `order_by`.

    For a keyword `name`, column `name` holds the sum up to and including the row, and `name_total`
    the sum over the whole group. `order_by` must have no ties within a group: aggregate them first.
    """
    increments = {f"_step_{name}": sql for name, sql in values.items()}
    blocks = with_range_blocks(df, keys, order_by).select(
        "*", *aliased_columns(_is_opening="false", **increments)
    )

    # Prepend an offset row to each block with the sums of preceding blocks and the group totals.
    group_window = Window.partitionBy(*keys).orderBy("block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        blocks.groupBy(*keys, "block")
        .agg(
            *aliased_columns(
                **{
                    increment_col: f"sum({increment_col})"
                    for increment_col in increments
                }
            )
        )
        .select(
            *keys,
            "block",
            *aliased_columns(_is_opening="true"),
            *(
                F.sum(increment_col).over(preceding_window).alias(increment_col)
                for increment_col in increments
            ),
            *(
                F.sum(f"_step_{name}").over(full_window).alias(f"{name}_total")
                for name in values
            ),
        )
    )

    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(F.desc("_is_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks.unionByName(block_offsets, allowMissingColumns=True)
        .select(
            *df.columns,
            "_is_opening",
            *(
                F.sum(f"_step_{name}").over(running_window).alias(name)
                for name in values
            ),
            *(
                F.first(f"{name}_total").over(running_window).alias(f"{name}_total")
                for name in values
            ),
        )
        .where("NOT _is_opening")
        .drop("_is_opening")
    )


def with_distributed_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add 1-based row numbers over a few large groups or the whole table."""
    return with_running_totals(df, keys, order_by, **{output_col: "1L"}).drop(
        f"{output_col}_total"
    )


def with_skew_aware_row_numbers(
    df: DataFrame,
    key: str,
    orderings: Mapping[str, Order],
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a 1-based row number column per named ordering, for many mostly small groups.

    Groups are counted first. Small groups share one shuffle and use regular windows; those above
    `window_rows` use `with_distributed_row_numbers`. Duplicate rows keep the same relative order
    in every ordering.
    """
    df = materialize(df.withColumn("_copy", F.monotonically_increasing_id()))
    hot_keys = find_hot_keys(df, key, window_rows)
    row_number_columns = {
        name: F.row_number()
        .over(Window.partitionBy(key).orderBy(*order_by, "_copy"))
        .cast("bigint")
        for name, order_by in orderings.items()
    }
    if hot_keys is None:
        return df.withColumns(row_number_columns).drop("_copy")

    large_groups = skew_join(df, hot_keys.rows, key, "semi")
    for name, order_by in orderings.items():
        large_groups = with_distributed_row_numbers(
            materialize(large_groups), [key], [*order_by, "_copy"], name
        )
    small_groups = skew_join(df, hot_keys.rows, key, "anti").withColumns(
        row_number_columns
    )
    return small_groups.unionByName(large_groups).drop("_copy")
