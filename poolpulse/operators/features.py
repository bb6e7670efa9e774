"""Timing and spend features derived from per-user summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns, quoted
from poolpulse.functions.durations import micros_to_months, micros_between
from poolpulse.functions.money import spend_statistics, sum_amounts
from poolpulse.operators.activity import prefix_columns
from poolpulse.operators.skew import first_n_per_group, skew_join

LIFETIME_SPEND = spend_statistics("lifetime_spent", "lifetime_amounts")
EARLY_SPEND = spend_statistics("early_spent", "early_amounts")

_EARLY_AMOUNTS = ("get(transactions, 0).pay_amount", "get(transactions, 1).pay_amount")
_FIRST_INTERACTIONS = {
    "first_invited_at": "invited_from",
    "second_invited_at": "get(invitations, 1).lb_created_at",
    "first_pool": "get(invitations, 0).pool_id",
    "second_pool": "get(invitations, 1).pool_id",
    "first_pay_id": "get(transactions, 0).pay_id",
    "second_pay_id": "get(transactions, 1).pay_id",
    "date_tr": "get(transactions, 0).pay_created_at",
    "pool_id": "get(transactions, 0).pool_id",
    "pool_category": "get(transactions, 0).pool_category",
    "lb_id": "get(transactions, 0).lb_id",
    "early_spent": sum_amounts(*_EARLY_AMOUNTS),
    "early_amounts": " + ".join(
        f"INT({amount} IS NOT NULL)" for amount in _EARLY_AMOUNTS
    ),
}


def build_user_histories(summaries: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per known user with activity, with the features that depend only on their own rows."""
    histories = with_active_span(with_payment_gap(with_accounts(summaries, users)))
    return histories.select("*", *aliased_columns(**_FIRST_INTERACTIONS)).drop(
        "payment_times", "transactions", "invitations"
    )


def with_accounts(summaries: DataFrame, users: DataFrame) -> DataFrame:
    """Keep known users, and add their sign-up time, last sign-in, referrals and wallet."""
    accounts = users.select(
        *aliased_columns(
            user_id="id",
            date_in="created_at",
            date_out="last_sign_in_at",
            user_referrals_count="referrals_count",
            user_wallet="wallet",
        )
    )
    return summaries.join(accounts, "user_id")


def with_payment_gap(users: DataFrame) -> DataFrame:
    """Add `dtime_pay`: months between the first two payments, or 0 if all invitations share a timestamp."""
    first_paid_at = "get(payment_times, 0)"
    second_paid_at = "get(payment_times, 1)"
    gap = f"IF(invited_from < invited_until, {micros_between(first_paid_at, second_paid_at)}, 0)"
    return users.select(
        "*",
        *aliased_columns(
            first_paid_at=first_paid_at,
            second_paid_at=second_paid_at,
            payment_gap_micros=gap,
        ),
    ).select("*", *aliased_columns(dtime_pay=micros_to_months("payment_gap_micros")))


def with_active_span(users: DataFrame) -> DataFrame:
    """Add `max_age` (months from sign-up to last payment) and `max_tseries` (`max_age - dtime_pay`)."""
    age = micros_between("date_in", "last_paid_at")
    span = f"IF(n_rows > 1, {age} - payment_gap_micros, 0)"
    return users.select(
        "*", *aliased_columns(max_age=micros_to_months(age), span_micros=span)
    ).select("*", *aliased_columns(max_tseries=micros_to_months("span_micros")))


def with_invitation_gap(users: DataFrame, horizon: Column) -> DataFrame:
    """Add `dtime_lb`: months from the first invitation to the second, or to the horizon if there is none."""
    gap = micros_between("first_invited_at", "coalesce(second_invited_at, horizon)")
    return (
        users.withColumn("horizon", horizon)
        .select("*", *aliased_columns(invitation_gap_micros=gap))
        .select(
            "*", *aliased_columns(dtime_lb=micros_to_months("invitation_gap_micros"))
        )
    )


def build_featured_rows(activity: DataFrame, pools: DataFrame) -> DataFrame:
    """Keep `join_activity` rows with a payment timestamp and a known pool, and add pool and timing columns.

    `delta_tr_in` is the account age at payment time in microseconds, and may be negative.
    """
    string_columns = [name for name, dtype in pools.dtypes if dtype == "string"]
    cleaned_pools = pools.withColumns(
        {name: F.expr(f"nullif({quoted(name)}, '')") for name in string_columns}
    )
    dated_activity = activity.where("pay_created_at IS NOT NULL")
    return skew_join(
        dated_activity, prefix_columns(cleaned_pools, "pool_"), "pool_id"
    ).select(
        "*",
        *aliased_columns(
            date_tr="pay_created_at",
            date_in="user_created_at",
            date_out="user_last_sign_in_at",
            delta_tr_in=micros_between("user_created_at", "pay_created_at"),
        ),
    )


def deduplicate_invitations(activity: DataFrame) -> DataFrame:
    """Return one row per user and invitation timestamp, keeping the pool and invitation paid first.

    `lb_updated_at` is the latest update across all invitations in the group.
    """
    sort_key = "struct(pay_created_at IS NULL, pay_created_at, pay_id, lb_id)"
    return activity.groupBy("user_id", "lb_created_at").agg(
        *aliased_columns(
            pool_id=f"min_by(pool_id, {sort_key})",
            lb_id=f"min_by(lb_id, {sort_key})",
            lb_updated_at="max(lb_updated_at)",
        )
    )


def pivot_first_two_rows(
    df: DataFrame, order_by: Sequence[str], **columns: str
) -> DataFrame:
    """Pivot each user's first two rows into `first_<name>` and `second_<name>` columns."""
    aggregations = {
        f"{ordinal}_{name}": f"max(IF(place = {rank}, {column}, NULL))"
        for rank, ordinal in enumerate(("first", "second"), start=1)
        for name, column in columns.items()
    }
    return (
        first_n_per_group(df, ["user_id"], order_by, 2)
        .groupBy("user_id")
        .agg(*aliased_columns(**aggregations))
    )
