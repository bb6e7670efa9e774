"""Compute each user's point-in-time label for every month end in a single pass.

An activity row takes effect in the month of its payment or its invitation, whichever is later. New
rows are aggregated by user and month, and running aggregates give each user's month-end summary.
The windows process one row per user and month, regardless of the user's activity volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolpulse.functions.columns import first_match, aliased_columns
from poolpulse.functions.durations import month_start
from poolpulse.functions.money import total
from poolpulse.operators import features, labels
from poolpulse.operators.activity import (
    MEMBERSHIP_KEYS,
    filter_valid_invitations,
    filter_dated_pool_payments,
)
from poolpulse.operators.skew import first_n_per_group, skew_join

_USER_MONTH = ["user_id", "month"]
_USER_MONTH_WINDOW = "OVER (PARTITION BY user_id ORDER BY month)"
_LABEL_STATE = first_match(
    {"violation": labels.HAS_VIOLATION, "engaged": "churn = 1", "unengaged": "true"}
)


def build_label_periods(
    users: DataFrame,
    payments: DataFrame,
    invitations: DataFrame,
    pools: DataFrame,
    thresholds: labels.Thresholds = labels.Thresholds(),
) -> DataFrame:
    """Return one row per user and period of consecutive months with the same `label_state`.

    `from_month` is inclusive. `to_month` is exclusive, and null for the current period. `n_rows`
    and `max_tseries` come from the period's first month. A user has no state before their first
    activity in a known pool, and payments with a null timestamp are ignored.
    """
    summaries = _accumulate_monthly_activity(
        _aggregate_monthly_activity(payments, invitations, pools)
    )
    monthly_features = features.with_active_span(
        features.with_payment_gap(features.with_accounts(summaries, users))
    )
    return (
        labels.with_label(monthly_features.where("n_rows > 0"), thresholds)
        .select("*", *aliased_columns(label_state=_LABEL_STATE))
        .select(
            "*", *aliased_columns(state_before=f"lag(label_state) {_USER_MONTH_WINDOW}")
        )
        .where("NOT label_state <=> state_before")
        .select(
            "user_id",
            *aliased_columns(
                from_month="month", to_month=f"lead(month) {_USER_MONTH_WINDOW}"
            ),
            *("label_state", "n_rows", "max_tseries"),
        )
    )


def _aggregate_monthly_activity(
    payments: DataFrame, invitations: DataFrame, pools: DataFrame
) -> DataFrame:
    """Aggregate new activity by month, using one weighted invitation row per user, pool and month."""
    monthly_invitations = (
        filter_valid_invitations(invitations)
        .groupBy(
            *MEMBERSHIP_KEYS, *aliased_columns(invited_in=month_start("lb_created_at"))
        )
        .agg(
            *aliased_columns(
                weight="count(*)",
                earliest="min(lb_created_at)",
                latest="max(lb_created_at)",
            )
        )
    )
    known_pools = pools.select(*aliased_columns(pool_id="id", known_pool="true"))
    activity = skew_join(
        filter_dated_pool_payments(payments),
        skew_join(monthly_invitations, known_pools, "pool_id", "left"),
        MEMBERSHIP_KEYS,
    ).select(
        "*",
        *aliased_columns(
            month=f"greatest(invited_in, {month_start('pay_created_at')})"
        ),
    )

    monthly_totals = activity.groupBy(*_USER_MONTH).agg(
        *aliased_columns(
            spent=total("IF(known_pool, pay_amount * weight, NULL)"),
            amounts="sum(IF(known_pool AND pay_amount IS NOT NULL, weight, 0))",
            n_added="sum(IF(known_pool, weight, 0))",
            last_at="max(IF(known_pool, pay_created_at, NULL))",
            earliest="min(earliest)",
            latest="max(latest)",
        )
    )
    second_at = "min(IF(place = 2 OR weight > 1, pay_created_at, NULL))"
    first_payment_times = (
        first_n_per_group(activity, _USER_MONTH, ["pay_created_at"], 2)
        .groupBy(*_USER_MONTH)
        .agg(*aliased_columns(first_at="min(pay_created_at)", second_at=second_at))
    )
    return monthly_totals.join(first_payment_times, _USER_MONTH)


def _accumulate_monthly_activity(monthly_activity: DataFrame) -> DataFrame:
    # A late invitation can match a payment that predates the earliest one seen so far.
    second_at_candidate = (
        "IF(first_before IS NULL, NULL, greatest(first_before, first_at))"
    )
    running_second_at = (
        f"min(least(second_at, {second_at_candidate})) {_USER_MONTH_WINDOW}"
    )
    return (
        monthly_activity.select(
            "*", *aliased_columns(first_so_far=f"min(first_at) {_USER_MONTH_WINDOW}")
        )
        .select(
            "*",
            *aliased_columns(first_before=f"lag(first_so_far) {_USER_MONTH_WINDOW}"),
        )
        .select(
            *_USER_MONTH,
            *aliased_columns(
                lifetime_spent=f"sum(spent) {_USER_MONTH_WINDOW}",
                lifetime_amounts=f"sum(amounts) {_USER_MONTH_WINDOW}",
                n_rows=f"sum(n_added) {_USER_MONTH_WINDOW}",
                last_paid_at=f"max(last_at) {_USER_MONTH_WINDOW}",
                invited_from=f"min(earliest) {_USER_MONTH_WINDOW}",
                invited_until=f"max(latest) {_USER_MONTH_WINDOW}",
                payment_times=f"array(first_so_far, {running_second_at})",
            ),
        )
    )
