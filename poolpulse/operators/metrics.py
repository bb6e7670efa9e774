"""Exact binary classification metrics, computed as DataFrames.

`cases` holds the true class in `outcome` and the probability of class 1 in `score`. `keys` define
the groups to evaluate separately, such as model runs; without keys all cases form one group. Groups
can be of any size because ordered computations use `with_running_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.ordered import with_running_totals

HAS_SCORE = "score BETWEEN 0 AND 1"
HAS_OUTCOME = "outcome IN (0, 1)"
PREDICTION = "INT(score > 0.5)"

# Maps each confusion matrix cell to its (true class, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def filter_valid_cases(scored_cases: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct cases with a binary outcome and a score in [0, 1], plus `extra_columns`."""
    valid_cases = scored_cases.where(f"{HAS_OUTCOME} AND {HAS_SCORE}")
    return valid_cases.select(
        "run_name", "case_id", "outcome", "score", *extra_columns
    ).distinct()


def compute_confusion_counts(
    cases: DataFrame, keys: Sequence[str], prediction: str = PREDICTION
) -> DataFrame:
    """Return one row per group with the `tn`, `fp`, `fn` and `tp` counts."""
    count_exprs = {
        cell: f"count_if(outcome = {outcome} AND {prediction} = {predicted})"
        for cell, (outcome, predicted) in CONFUSION_CELLS.items()
    }
    return cases.groupBy(*keys).agg(*aliased_columns(**count_exprs))


def confusion_matrix(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return four rows per group, including empty cells, each with its share of the true class."""
    stack_expr = """stack(4, 0, 0, tn, tn + fp,  0, 1, fp, tn + fp,
                        1, 0, fn, fn + tp,  1, 1, tp, fn + tp)
               AS (outcome, prediction, n_cases, n_outcome)"""
    return (
        compute_confusion_counts(cases, keys)
        .selectExpr(*keys, stack_expr)
        .select("*", *aliased_columns(rate="try_divide(n_cases, n_outcome)"))
        .drop("n_outcome")
    )


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, class-weighted precision, recall and F1, and Matthews correlation (`mcc`).

    `counts` is the output of `compute_confusion_counts`. Undefined per-class ratios count as 0.
    """

    def weighted_average_sql(positive_operands: str, negative_operands: str) -> str:
        return f"""try_divide((tp + fn) * coalesce(try_divide({positive_operands}), 0)
                            + (tn + fp) * coalesce(try_divide({negative_operands}), 0), n_cases)"""

    mcc_denominator = "sqrt(DOUBLE(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))"
    return counts.select("*", *aliased_columns(n_cases="tn + fp + fn + tp")).select(
        "*",
        *aliased_columns(
            accuracy="try_divide(tn + tp, n_cases)",
            weighted_precision=weighted_average_sql("tp, tp + fp", "tn, tn + fn"),
            weighted_recall="try_divide(tn + tp, n_cases)",
            weighted_f1=weighted_average_sql(
                "2 * tp, 2 * tp + fp + fn", "2 * tn, 2 * tn + fp + fn"
            ),
            mcc=f"coalesce(try_divide(DOUBLE(tp) * tn - DOUBLE(fp) * fn, {mcc_denominator}), 0D)",
        ),
    )


def count_by_score(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct score."""
    return cases.groupBy(*keys, "score").agg(
        *aliased_columns(
            positives="count_if(outcome = 1)", negatives="count_if(outcome = 0)"
        )
    )


def thresholds(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cumulative `tp` and `fp` at or above each distinct score, plus their group totals."""
    counts = count_by_score(cases, keys)
    return with_running_totals(
        counts, keys, [F.desc("score")], point_no="1L", tp="positives", fp="negatives"
    )


def roc_curve(threshold_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the ROC curve from `thresholds`: the origin as point 0, then one point per score."""
    point = "named_struct('point_no', point_no, 'threshold', score, 'tp', tp, 'fp', fp)"
    origin = (
        "named_struct('point_no', 0L, 'threshold', DOUBLE(NULL), 'tp', 0L, 'fp', 0L)"
    )
    points = f"inline(IF(point_no = 1, array({origin}, {point}), array({point})))"
    return (
        threshold_counts.selectExpr(*keys, points, "tp_total", "fp_total")
        .select(
            "*",
            *aliased_columns(
                tpr="try_divide(tp, tp_total)", fpr="try_divide(fp, fp_total)"
            ),
        )
        .drop("tp_total", "fp_total")
    )


def roc_auc(threshold_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC from `thresholds`; null when a class is missing.

    Pairs are counted as decimals to avoid overflow and any dependence on summation order.
    """
    doubled_u_statistic = (
        "sum(CAST(negatives AS DECIMAL(18, 0)) * (2 * tp - positives))"
    )
    return threshold_counts.groupBy(*keys).agg(
        *aliased_columns(
            n_positive="sum(positives)",
            n_negative="sum(negatives)",
            auc=f"try_divide(DOUBLE({doubled_u_statistic}), 2D * sum(positives) * sum(negatives))",
        )
    )


def accuracy_and_auc(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join the outputs of `with_classification_metrics` and `roc_auc`. `keys` must not be empty."""
    auc_df = roc_auc(thresholds(cases, keys), keys)
    return with_classification_metrics(compute_confusion_counts(cases, keys)).join(
        auc_df, list(keys)
    )


def find_best_threshold(threshold_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the threshold from `thresholds` that maximises F1, preferring the highest on ties."""
    candidate = """struct(2 * tp / (tp + fp + tp_total) AS f1, score AS threshold,
                          tp, fp, tp_total - tp AS fn)"""
    return (
        threshold_counts.groupBy(*keys)
        .agg(*aliased_columns(best=f"max({candidate})"))
        .select(
            *keys, *(f"best.{field}" for field in ("threshold", "tp", "fp", "fn", "f1"))
        )
    )


def compute_decile_gains(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the positive count, cumulative gain and lift per group and score decile."""
    ranked = with_running_totals(cases, keys, [F.desc("score"), "case_id"], rank="1L")
    deciles = (
        ranked.select(
            "*", *aliased_columns(decile="INT(1 + 10 * (rank - 1) DIV rank_total)")
        )
        .groupBy(*keys, "decile")
        .agg(
            *aliased_columns(
                n_cases="count(*)", n_positive="sum(outcome)", mean_score="avg(score)"
            )
        )
    )
    group_window = Window.partitionBy(*keys)  # At most ten rows per group.
    total_positives = F.sum("n_positive").over(group_window)
    cumulative_positives = F.sum("n_positive").over(group_window.orderBy("decile"))
    base_rate = total_positives / F.sum("n_cases").over(group_window)
    return deciles.select(
        "*",
        F.try_divide(cumulative_positives, total_positives).alias("cumulative_gain"),
        F.try_divide(F.expr("n_positive / n_cases"), base_rate).alias("lift"),
    )
