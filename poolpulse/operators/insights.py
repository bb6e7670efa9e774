"""Reports on factors associated with engagement, and on invitation and pool performance."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.functions.durations import DAY, HOUR, MONTH, month_start, micros_between
from poolpulse.functions.money import cast_to_total, total
from poolpulse.operators.activity import (
    MEMBERSHIP_KEYS,
    filter_valid_invitations,
    filter_pool_payments,
    select_user_ids,
)
from poolpulse.operators.labels import Thresholds
from poolpulse.operators.ordered import with_running_totals
from poolpulse.operators.skew import skew_join

THRESHOLD_GRID = tuple(
    Thresholds(frequency, span)
    for frequency, span in product((0.125, 0.25, 0.5, 1.0), (0.5, 1.0, 3.0, 6.0))
)


def _engagement_columns(
    n_users: str = "count(*)", n_engaged: str = "sum(churn)"
) -> list[Column]:
    return aliased_columns(
        n_users=n_users, n_engaged=n_engaged, engaged_rate=f"{n_engaged} / {n_users}"
    )


def engagement_by_reach(labelled_users: DataFrame) -> DataFrame:
    """Aggregate engagement by power-of-two `pool_users` bucket and whether the two pools share users."""
    bucket_expr = "IF(pool_users = 0, 0, shiftleft(1L, length(bin(pool_users)) - 1))"
    group_keys = aliased_columns(
        reach_band=bucket_expr, has_common="com_pool_users > 0"
    )
    return labelled_users.groupBy(*group_keys).agg(*_engagement_columns())


def engagement_by_decile(
    labelled_users: DataFrame, gap_columns: Sequence[str]
) -> DataFrame:
    """Aggregate engagement by exact decile of each gap column. Equal values share a decile."""
    value_counts = (
        labelled_users.unpivot(["churn"], list(gap_columns), "feature", "months")
        .where("months IS NOT NULL")
        .groupBy("feature", "months")
        .agg(*aliased_columns(n="count(*)", engaged="sum(churn)"))
    )
    return (
        with_running_totals(value_counts, ["feature"], ["months"], up_to="n")
        .groupBy(
            "feature",
            *aliased_columns(decile="INT(1 + 10 * (up_to - n) DIV up_to_total)"),
        )
        .agg(
            *aliased_columns(min_months="min(months)", max_months="max(months)"),
            *_engagement_columns("sum(n)", "sum(engaged)"),
        )
    )


def engagement_by_signup_and_category(labelled_users: DataFrame) -> DataFrame:
    """Aggregate engagement and early spend by sign-up month and first category, with all subtotals."""
    grain = "array('month_category', 'month', 'category', 'total')[grouping_id()]"
    group_keys = ["signup_month", "pool_category"]
    return (
        labelled_users.select(
            "*", *aliased_columns(signup_month=month_start("date_in"))
        )
        .cube(*group_keys)
        .agg(
            *aliased_columns(grain=grain, early_spent=total("tot_spent")),
            *_engagement_columns(),
        )
        .select(
            "grain", *group_keys, "n_users", "n_engaged", "engaged_rate", "early_spent"
        )
    )


def threshold_sensitivity(
    labelled_users: DataFrame, grid: Sequence[Thresholds] = THRESHOLD_GRID
) -> DataFrame:
    """Relabel users under every pair of thresholds in one pass and count the label changes."""
    aggregations = {"n_users": "count(*)", "n_now": "count_if(churn = 1)"}
    stack_rows = []
    for i, thresholds in enumerate(grid):
        aggregations[f"engaged_{i}"] = f"count_if({thresholds.exceeded()})"
        aggregations[f"still_{i}"] = f"count_if(churn = 1 AND {thresholds.exceeded()})"
        stack_rows.append(
            f"{thresholds.min_frequency}D, {thresholds.min_span}D, engaged_{i}, still_{i}"
        )
    stack_expr = f"stack({len(grid)}, {', '.join(stack_rows)})"
    return (
        labelled_users.agg(*aliased_columns(**aggregations))
        .selectExpr(
            "n_users",
            "n_now",
            f"{stack_expr} AS (min_frequency, min_span, n_engaged, n_still)",
        )
        .select(
            "min_frequency",
            "min_span",
            "n_users",
            "n_engaged",
            *aliased_columns(n_gained="n_engaged - n_still", n_lost="n_now - n_still"),
        )
    )


def monthly_retention(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the fraction of each monthly cohort that pays in each 30-day period after sign-up."""
    cohorts = users.groupBy(
        *aliased_columns(signup_month=month_start("created_at"))
    ).agg(*aliased_columns(cohort_size="count(*)"))
    age = micros_between("user_created_at", "pay_created_at")
    group_keys = aliased_columns(
        signup_month=month_start("user_created_at"), age_month=f"INT({age} DIV {MONTH})"
    )
    return (
        payments.where("pay_created_at >= user_created_at")
        .groupBy(*group_keys)
        .agg(*aliased_columns(n_active="count(DISTINCT user_id)"))
        .join(cohorts, "signup_month")
        .select("*", *aliased_columns(retention="n_active / cohort_size"))
    )


def invitation_survival(invitation_gaps: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to a second invitation, censoring users without one.

    The unpartitioned windows process one row per day waited, so their size is bounded by the date
    range rather than the number of users.
    """
    daily_counts = (
        invitation_gaps.groupBy(
            *aliased_columns(wait_days=f"greatest(invitation_gap_micros, 0) DIV {DAY}")
        )
        .agg(*aliased_columns(n="count(*)", n_events="count(second_invited_at)"))
        .withColumn("n_at_risk", F.sum("n").over(Window.orderBy(F.desc("wait_days"))))
    )
    survival = F.product(F.expr("1 - n_events / n_at_risk")).over(
        Window.orderBy("wait_days")
    )
    return daily_counts.select(
        "wait_days",
        "n_at_risk",
        "n_events",
        *aliased_columns(n_censored="n - n_events"),
        survival.alias("survival"),
    )


def invitation_conversion(
    users: DataFrame, payments: DataFrame, invitations: DataFrame, pools: DataFrame
) -> DataFrame:
    """Compute invitee conversion and the exact median hours to payment, by category and month.

    The median is computed by rank because Spark's built-in median holds a whole group in one buffer.
    """
    grouped_invitations = filter_valid_invitations(invitations).groupBy(
        *MEMBERSHIP_KEYS
    )
    grouped_payments = filter_pool_payments(payments).groupBy(*MEMBERSHIP_KEYS)
    invitees = grouped_invitations.agg(
        *aliased_columns(invited_at="min(lb_created_at)")
    ).join(
        grouped_payments.agg(
            *aliased_columns(has_paid="true", paid_at="min(pay_created_at)")
        ),
        list(MEMBERSHIP_KEYS),
        "left",
    )
    invitees = skew_join(invitees, select_user_ids(users), "user_id", "semi")
    invitees = skew_join(
        invitees, pools.selectExpr("id AS pool_id", "category"), "pool_id"
    )

    group_keys = ["category", "invite_month"]
    delay_counts = invitees.groupBy(
        "category",
        *aliased_columns(
            invite_month=month_start("invited_at"),
            delay=micros_between("invited_at", "paid_at"),
        ),
    ).agg(
        *aliased_columns(
            invited="count(*)", paid="count(has_paid)", timed="count(paid_at)"
        )
    )
    contains_median = "2 * (rank - timed) <= rank_total AND rank_total <= 2 * rank"
    return (
        with_running_totals(delay_counts, group_keys, ["delay"], rank="timed")
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                n_invited="sum(invited)",
                n_paid="sum(paid)",
                conversion_rate="sum(paid) / sum(invited)",
                median_hours=f"avg(IF({contains_median}, delay, NULL)) / {HOUR}",
            )
        )
    )


def pool_summary(
    payments: DataFrame, invitations: DataFrame, pools: DataFrame
) -> DataFrame:
    """Return one row per pool with invitee and member counts, payment totals and the top contributor."""
    invitee_counts = (
        filter_valid_invitations(invitations)
        .groupBy("pool_id")
        .agg(*aliased_columns(n_invited="count(DISTINCT user_id)"))
    )
    member_totals = (
        payments.select(*MEMBERSHIP_KEYS, "pay_id", "pay_amount", "pay_created_at")
        .distinct()
        .groupBy(*MEMBERSHIP_KEYS)
        .agg(
            *aliased_columns(
                n="count(*)",
                given=total("pay_amount"),
                first_at="min(pay_created_at)",
                last_at="max(pay_created_at)",
            )
        )
    )
    pool_totals = member_totals.groupBy("pool_id").agg(
        *aliased_columns(
            n_members="count(*)",
            n_payments="sum(n)",
            collected="sum(given)",
            first_paid_at="min(first_at)",
            last_paid_at="max(last_at)",
            top_user_id="min(struct(-given, user_id)).user_id",
        )
    )
    return (
        pools.selectExpr("id AS pool_id", "category")
        .join(invitee_counts, "pool_id", "left")
        .join(pool_totals, "pool_id", "left")
        .fillna(0, ["n_invited", "n_members", "n_payments"])
        .withColumn("collected", F.expr(cast_to_total("collected")))
    )
