"""Low-cost approximate queries with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolpulse.functions.columns import aliased_columns
from poolpulse.functions.durations import month_start
from poolpulse.ml import matrix
from poolpulse.operators import activity, metrics, sketches
from poolpulse.plans.stages import PipelineStages
from poolpulse.scratch import materialize
from poolpulse.sources.tables import ACTIVITY_TABLES, read_table, read_tables


def approx_network_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct other users who share a pool with each user.

    Returns one row per user with activity. `n_pools` is exact; `reach` is accurate to a few percent.
    """
    memberships = activity.build_memberships(
        *read_tables(spark, data_dir, ACTIVITY_TABLES)
    )
    return sketches.estimate_network_reach(materialize(memberships))


def approx_active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active payers over a rolling 30-day window.

    Returns one row per day with a pool payment. The payment count is exact; the payer count has a
    standard error below 1%.
    """
    return sketches.estimate_active_payers(read_table(spark, data_dir, "payments"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature percentiles to compare engaged and unengaged users.

    Returns one row per label, numeric feature and percentile from 1 to 99.
    """
    model_matrix = matrix.model_matrix(PipelineStages.read(spark, data_dir).labelled)
    return sketches.estimate_feature_quantiles(model_matrix, matrix.NUMERIC_FEATURES)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per run and month to detect model degradation.

    Class counts are exact, and the AUC is accurate to within 0.004.
    """
    scored_cases = read_table(spark, data_dir, "scored_cases").where(
        "scored_at IS NOT NULL"
    )
    cases_with_month = scored_cases.select(
        "*", *aliased_columns(score_month=month_start("scored_at"))
    )
    valid_cases = metrics.filter_valid_cases(cases_with_month, "score_month")
    return sketches.estimate_auc(valid_cases, ["run_name", "score_month"])


def approx_heavy_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pools, which inflate network reach by linking unrelated users.

    Returns one row per pool with at least 0.1% of all valid payment records.
    """
    return sketches.find_heavy_hitter_pools(read_table(spark, data_dir, "payments"))
