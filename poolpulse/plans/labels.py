"""User validation and labelling. `churn` is 1 for a user who stayed engaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolpulse.operators import activity, history, labels
from poolpulse.plans import jobs
from poolpulse.plans.stages import PipelineStages
from poolpulse.scratch import materialize, create_scratch_folder
from poolpulse.sources.tables import EXPORTED_TABLES, read_tables

_ID_LOWER_BOUND = -(2**63)


def build_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the labelled table, with one row of early features and outcome per user.

    Users who fail validation are quarantined, or raise an error in `strict` mode. The table is
    written as CSV and read back.
    """
    stages = PipelineStages.read(spark, data_dir)
    return jobs.write_labels(
        stages, output_dir or create_scratch_folder(spark, "labels"), strict=strict
    )


def cohort_labels(
    spark: SparkSession,
    data_dir: str,
    cohort_bound: int | None = None,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the labelled table using only users with an id below `cohort_bound`.

    Pool sizes, the horizon and duplicate sign-in times are all computed within the cohort. The
    default bound is one above the highest id of any user who signed up before 2023.
    """
    users, payments, invitations, pools = read_tables(spark, data_dir, EXPORTED_TABLES)
    if (bound := cohort_bound) is None:
        pre_cutoff_users = users.where(
            "created_at < TIMESTAMP_NTZ '2023-01-01 00:00:00'"
        )
        (max_id,) = pre_cutoff_users.selectExpr("max(id)").first()
        bound = _ID_LOWER_BOUND if max_id is None else max_id + 1
    stages = PipelineStages(
        *activity.filter_cohort(users, payments, invitations, bound), pools
    )
    return jobs.write_labels(
        stages, output_dir or create_scratch_folder(spark, "cohort")
    ).select(
        *(
            "user_id",
            "pool_category",
            "dtime_lb",
            "dtime_pay",
            "pool_users",
            "com_pool_users",
        ),
        *("tot_spent", "max_tseries", "freq_churn", "churn"),
    )


def gap_violations(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the users who cannot be labelled because a duration is zero or negative.

    One row per user and violated rule (`payment_gap` or `span`). In `strict` mode, the first
    violation raises an error.
    """
    violations = PipelineStages.read(spark, data_dir, single_read=not strict).violations
    if strict:
        labels.require_no_violations(violations)
    return violations


def engagement_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement label for every user who passes validation.

    Engaged means more than 0.25 repeat payments a month over more than one month. Users are not
    deduplicated by last sign-in time.
    """
    valid_users = PipelineStages.read(spark, data_dir, single_read=True).judged
    return valid_users.select("user_id", "max_tseries", "freq_churn", "churn")


def engagement_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build each user's monthly label history, to show how long labels take to stabilise.

    One row per user and period in a state (`engaged`, `unengaged` or `violation`), based on payments
    and invitations as of each month end. Overwrites `<output_dir>/engagement_history`.
    """
    periods = history.build_label_periods(
        *read_tables(spark, data_dir, EXPORTED_TABLES)
    )
    target_dir = output_dir or create_scratch_folder(spark, "history")
    return jobs.replace_table(periods, target_dir, "engagement_history")


def dedup_last_sign_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which users are kept when the labelled table is deduplicated by last sign-in time.

    One row per valid user, with the size of their group and its lowest user id. Null sign-in times
    form a single group.
    """
    valid_users = PipelineStages.read(spark, data_dir, single_read=True).judged
    return labels.sign_in_groups(materialize(valid_users.select("user_id", "date_out")))
