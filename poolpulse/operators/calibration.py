"""Exact isotonic regression of outcome on score, for all groups at once.

The pool adjacent violators algorithm (PAVA) merges adjacent scores into level sets until their
positive rates are strictly increasing. Merge order does not affect the result, so it runs in stages:
in SQL within short runs of scores, then on the remaining levels of each block, then across a few
adjacent blocks at a time. The number of levels stays small: their rates are distinct fractions, so
n samples yield O(n^(2/3)) levels.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.metrics import count_by_score
from poolpulse.operators.ordered import with_range_blocks

SCORES_PER_RUN = 1_000
CASES_PER_BLOCK = 5_000_000


def calibrate(samples: DataFrame, keys: Sequence[str], fan_in: int = 64) -> DataFrame:
    """Return one row per group and distinct score, with `n_cases` and the fitted rate, `calibrated`."""
    counts = count_by_score(samples, keys).select(
        *keys, "score", "positives", *aliased_columns(n_cases="positives + negatives")
    )
    scores = with_range_blocks(
        counts, keys, ["score"], at_least=samples.count() // CASES_PER_BLOCK
    )
    last_block = scores.agg(F.max("block")).first()[0] or 0

    blocks_per_segment = 1
    levels = _pool_adjacent_violators(
        fit_isotonic_runs(scores, keys), keys, blocks_per_segment
    )
    while blocks_per_segment <= last_block:
        blocks_per_segment *= fan_in
        levels = _pool_adjacent_violators(levels, keys, blocks_per_segment)

    # Emit a marker in every block a level spans, sorted just before its lowest score, to forward-fill from.
    level_markers = levels.select(
        *keys,
        "score",
        *aliased_columns(
            block="explode(sequence(block, last_block))", rate="positives / n_cases"
        ),
    )
    fill_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("score", F.asc_nulls_last("rate"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        scores.unionByName(level_markers, allowMissingColumns=True)
        .withColumn("calibrated", F.last("rate", ignorenulls=True).over(fill_window))
        .where("rate IS NULL")
        .select(*keys, "score", "n_cases", "calibrated")
    )


def fit_isotonic_runs(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit isotonic regression to each run of consecutive scores in a block and return the levels.

    A level is identified by the running totals at its start. A boundary is kept only while the rate
    of the level before it is below the rate from the boundary to the current score, so each score
    filters the list of level starts.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy("score")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = scores.withColumns(
        {
            "run": F.floor(F.row_number().over(block_window) / SCORES_PER_RUN),
            "hits": F.sum("positives").over(cumulative_window),
            "n": F.sum("n_cases").over(cumulative_window),
        }
    )
    rate_between = "({1}.hits - {0}.hits) / ({1}.n - {0}.n)".format
    starts_expr = f"""aggregate(points, slice(points.start, 1, 0), (starts, point) ->
        transform(array(array_append(starts, point.start)), all -> filter(all, (start, i) ->
            IF(i = 0, true, {rate_between("all[i - 1]", "start")} < {rate_between("start", "point.stop")})))[0])"""
    point_expr = """struct(struct(score, hits - positives AS hits, n - n_cases AS n) AS start,
                      struct(score, hits, n) AS stop)"""
    stop_expr = "coalesce(get(starts, i + 1), last)"
    return (
        running_totals.groupBy(*keys, "block", "run")
        .agg(*aliased_columns(points=f"sort_array(collect_list({point_expr}))"))
        .select(
            *keys,
            "block",
            *aliased_columns(starts=starts_expr, last="element_at(points, -1).stop"),
        )
        .selectExpr("*", "posexplode(starts) AS (i, start)")
        .select(
            *(*keys, "start.score", "block"),
            *aliased_columns(
                positives=f"{stop_expr}.hits - start.hits",
                n_cases=f"{stop_expr}.n - start.n",
                last_block="block",
            ),
        )
    )


def _pool_adjacent_violators(
    levels: DataFrame, keys: Sequence[str], blocks_per_segment: int
) -> DataFrame:
    """Merge adjacent levels within each segment of blocks until their rates are strictly increasing."""

    def merge_levels(segment: pd.DataFrame) -> pd.DataFrame:
        segment = segment.sort_values("score")
        stack = []
        for last, (n_positive, n) in enumerate(
            zip(segment.positives.tolist(), segment.n_cases.tolist())
        ):
            first = last
            while stack and stack[-1][2] * n >= n_positive * stack[-1][3]:
                first, _, prev_n_positive, prev_n = stack.pop()
                n_positive = n_positive + prev_n_positive
                n = n + prev_n
            stack.append((first, last, n_positive, n))
        first_indices, last_indices, positives, n_cases = map(list, zip(*stack))
        return segment.iloc[first_indices].assign(
            positives=positives,
            n_cases=n_cases,
            last_block=segment.last_block.to_numpy()[last_indices],
        )

    segments = levels.withColumn("stretch", F.expr(f"block DIV {blocks_per_segment}"))
    return segments.groupBy(*keys, "stretch").applyInPandas(
        merge_levels, segments.schema
    )
