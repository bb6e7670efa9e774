"""Analytics queries for engagement, cohort retention, and invitation and pool performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolpulse.operators import activity, insights
from poolpulse.plans.stages import PipelineStages
from poolpulse.sources.tables import ACTIVITY_TABLES, EXPORTED_TABLES, read_tables


def engagement_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by network reach in each user's first two pools.

    Labelled users are grouped into power-of-two bins of `pool_users`, and by whether the two pools
    share any other members.
    """
    return insights.engagement_by_reach(PipelineStages.read(spark, data_dir).labelled)


def engagement_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by time to the second invitation and to the second payment.

    Returns one row per gap feature and exact decile of labelled users. Tied values share a decile,
    so some deciles may be missing.
    """
    stages = PipelineStages.read(spark, data_dir)
    labelled = stages.with_invitation_gap(stages.kept)
    return insights.engagement_by_decile(labelled, ["dtime_lb", "dtime_pay"])


def engagement_by_signup_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement and spend by sign-up month and first pool category.

    `grain` distinguishes detail rows from subtotals and the grand total, since a null category is
    also a valid group.
    """
    labelled = PipelineStages.read(spark, data_dir, single_read=True).kept
    return insights.engagement_by_signup_and_category(labelled)


def label_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive the label is to its two thresholds.

    Returns one row for each of 16 threshold pairs, counting users who would gain or lose the label.
    """
    labelled = PipelineStages.read(spark, data_dir, single_read=True).kept
    return insights.threshold_sensitivity(labelled)


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention by sign-up month and account age.

    Age is measured in whole 30-day periods. The denominator is every account in the cohort,
    including those that never paid.
    """
    users, payments, invitations, pools = read_tables(spark, data_dir, EXPORTED_TABLES)
    invited_payments = activity.filter_invited_payments(users, payments, invitations)
    return insights.monthly_retention(
        activity.filter_known_pools(invited_payments, pools), users
    )


def second_invitation_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of users without a second invitation by days elapsed.

    Uses a Kaplan-Meier curve, so right-censored users count only for as long as they were observed.
    """
    stages = PipelineStages.read(spark, data_dir, ACTIVITY_TABLES)
    return insights.invitation_survival(stages.with_invitation_gap(stages.histories))


def invitation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invitation conversion by pool category and month of first invitation.

    Invitees are deduplicated by user and pool. `median_hours` only includes invitees with a dated
    payment.
    """
    return insights.invitation_conversion(
        *read_tables(spark, data_dir, EXPORTED_TABLES)
    )


def pool_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per pool, including pools with no payments.

    Each payment in activity is counted once, regardless of duplicate rows or repeat invitations.
    """
    users, payments, invitations, pools = read_tables(spark, data_dir, EXPORTED_TABLES)
    invited_payments = activity.filter_invited_payments(users, payments, invitations)
    return insights.pool_summary(invited_payments, invitations, pools)
