"""Tune the random forest and evaluate it on held-out users."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from poolpulse.functions.columns import first_match, aliased_columns
from poolpulse.ml.forest import ForestSettings
from poolpulse.ml.matrix import FEATURES
from poolpulse.ml.scaling import Scaling
from poolpulse.ml.trees.model import GrownForest
from poolpulse.ml.tuning import QUICK_GRID, tune
from poolpulse.operators import metrics
from poolpulse.scratch import materialize


class EvaluationReport(NamedTuple):
    """Evaluation results for a tuned forest."""

    scores: DataFrame
    metrics: DataFrame
    confusion_matrix: DataFrame
    roc_curve: DataFrame
    importances: DataFrame
    grid_search: DataFrame


def tune_and_evaluate(
    df: DataFrame, param_grid: Sequence[ForestSettings] = QUICK_GRID
) -> tuple[GrownForest, EvaluationReport]:
    """Tune on the training set, score all rows, and evaluate on the test set.

    `df` holds model input rows with `is_test` and `fold`, from `repartition_deterministically`.
    """
    spark = df.sparkSession
    search, forest = tune(df, Scaling.fit(df, FEATURES), param_grid)
    scores = materialize(
        forest.score(df).select("user_id", "label", "is_test", "score", "prediction")
    )
    test_df = scores.where("is_test").withColumnRenamed("label", "outcome")
    thresholds_df = materialize(metrics.thresholds(test_df, []))

    summary = metrics.with_classification_metrics(
        metrics.compute_confusion_counts(test_df, [])
    ).select(
        scores.selectExpr("count(*)").scalar().alias("n_rows"),
        scores.selectExpr("count_if(label = 1)").scalar().alias("n_engaged"),
        *aliased_columns(
            n_test="n_cases",
            max_depth=str(search.best.max_depth),
            max_features=str(search.best.max_features),
        ),
        *metrics.CONFUSION_CELLS,
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
        metrics.roc_auc(thresholds_df, []).select("auc").scalar().alias("auc"),
    )
    return forest, EvaluationReport(
        scores=scores,
        metrics=summary,
        confusion_matrix=metrics.confusion_matrix(test_df, []),
        roc_curve=metrics.roc_curve(thresholds_df, []),
        importances=forest.importances(spark),
        grid_search=search.table(spark),
    )


def flatten_report(report: EvaluationReport, class_balance: DataFrame) -> DataFrame:
    """Unpivot a report to long format with columns `section`, `item`, `measure` and `value`."""
    class_counts = class_balance.groupBy("stage").agg(
        *aliased_columns(
            n_engaged="sum(n_users * churn)", n_unengaged="sum(n_users * (1 - churn))"
        )
    )
    cell_conditions = {
        cell: f"outcome = {outcome} AND prediction = {predicted}"
        for cell, (outcome, predicted) in metrics.CONFUSION_CELLS.items()
    }
    importance_columns = ("importance", "importance_std", "importance_rank")
    sections = [
        _unpivot_section("classes", class_counts, "stage", "n_engaged", "n_unengaged"),
        _unpivot_section("summary", report.metrics, "'all'", *report.metrics.columns),
        _unpivot_section(
            "confusion",
            report.confusion_matrix,
            first_match(cell_conditions),
            "n_cases",
            "rate",
        ),
        _unpivot_section(
            "roc", report.roc_curve, "point_no", "threshold", "tp", "fp", "tpr", "fpr"
        ),
        _unpivot_section(
            "importance", report.importances, "feature", *importance_columns
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def _unpivot_section(
    name: str, df: DataFrame, item_expr: str, *measures: str
) -> DataFrame:
    value_exprs = {measure: f"DOUBLE({measure})" for measure in measures}
    wide_df = df.select(
        *aliased_columns(
            section=f"'{name}'", item=f"STRING({item_expr})", **value_exprs
        )
    )
    return wide_df.unpivot(["section", "item"], list(measures), "measure", "value")
