"""Data quality checks on the exports, and audits of rows the pipeline drops or duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolpulse.functions.columns import aliased_columns
from poolpulse.ml.matrix import MODEL_ROW_FILTER
from poolpulse.operators import activity, quality
from poolpulse.plans.stages import PipelineStages
from poolpulse.sources.tables import EXPORTED_TABLES, read_table, read_tables


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality of the four input tables, for review before relying on a run.

    Returns one row for each of 13 independent checks, with total and failing row counts.
    """
    return quality.check_source_quality(*read_tables(spark, data_dir, EXPORTED_TABLES))


def payment_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment counts and amounts dropped at each step of building the feature rows.

    Returns one row per outcome (`fate`). Each payment record has exactly one outcome, so the totals
    reconcile with the source table.
    """
    return quality.payment_attrition(*read_tables(spark, data_dir, EXPORTED_TABLES))


def user_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why accounts are excluded from scoring.

    Returns one row per account, with the first stage that drops it, or `modelled` if none does.
    """
    stages = PipelineStages.read(spark, data_dir)
    labelled = stages.reach.select("*", *aliased_columns(in_model=MODEL_ROW_FILTER))
    return quality.user_attrition(
        stages.users, stages.payments, stages.histories, labelled
    )


def repeat_invitation_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows and join fan-out inflate lifetime spend.

    Returns one row per affected user, with spend before and after deduplicating payments.
    """
    users, payments, invitations, pools = read_tables(spark, data_dir, EXPORTED_TABLES)
    invited_payments = activity.filter_invited_payments(users, payments, invitations)
    return quality.spend_inflation(activity.filter_known_pools(invited_payments, pools))


def double_click_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments recorded under different IDs, which may need refunding.

    Returns one row per payer, pool, timestamp and amount with multiple IDs. These duplicates also
    cause payment gaps of 0.
    """
    return quality.find_duplicate_payments(read_table(spark, data_dir, "payments"))
