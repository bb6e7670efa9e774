"""Evaluate the model runs in `scored_cases`. Cases missing an outcome or a score are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolpulse.operators import metrics
from poolpulse.operators.calibration import calibrate
from poolpulse.sources.tables import read_table

_RUN_KEYS = ("run_name",)


def _read_valid_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_cases(read_table(spark, data_dir, "scored_cases"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix at a threshold of 0.5.

    Returns four rows per run, including empty cells. `rate` is the cell's share of its true class.
    """
    return metrics.confusion_matrix(_read_valid_cases(spark, data_dir), _RUN_KEYS)


def weighted_prf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one row of classification metrics per run at a threshold of 0.5.

    Precision, recall and F1 are averaged over both classes, weighted by support.
    """
    return metrics.with_classification_metrics(
        metrics.compute_confusion_counts(_read_valid_cases(spark, data_dir), _RUN_KEYS)
    ).select(
        *_RUN_KEYS,
        "n_cases",
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC curve: the true and false positive rates at every threshold.

    Point 0 is the origin, followed by every distinct score in descending order, without binning.
    """
    return metrics.roc_curve(
        metrics.thresholds(_read_valid_cases(spark, data_dir), _RUN_KEYS), _RUN_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each run ranks engaged users above the others, exactly.

    One row per run. Ties count half, and the area is null when a class is missing.
    """
    return metrics.roc_auc(
        metrics.thresholds(_read_valid_cases(spark, data_dir), _RUN_KEYS), _RUN_KEYS
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximises F1.

    Returns one row per run. Cases at or above `threshold` are classified as engaged. Ties in F1 are
    broken by choosing the highest threshold.
    """
    return metrics.find_best_threshold(
        metrics.thresholds(_read_valid_cases(spark, data_dir), _RUN_KEYS), _RUN_KEYS
    )


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gain and lift by descending score decile, for campaign targeting.

    Returns one row per run and decile, with the cumulative share of positives and the decile's lift.
    """
    return metrics.compute_decile_gains(_read_valid_cases(spark, data_dir), _RUN_KEYS)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's scores to probabilities using isotonic regression.

    Returns one row per run and distinct score, with the fitted probability at that score.
    """
    return calibrate(_read_valid_cases(spark, data_dir), _RUN_KEYS)
