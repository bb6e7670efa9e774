"""Build activity: known users' pool payments joined to their invitations to the same pool.

Rows are not deduplicated, so three invitations to a pool yield three rows for each of the user's
payments to it. `join_activity` produces the full join. The other functions compute what the
features need from activity while avoiding the many-to-many fan-out.

Columns are prefixed by source table: `user_`, `pay_`, `pool_`, and `lb_` for invitations, which the
platform calls liabilities.
"""

from __future__ import annotations

from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns, quoted
from poolpulse.operators.ordered import with_skew_aware_row_numbers
from poolpulse.operators.skew import first_per_group, skew_join

MEMBERSHIP_KEYS = ("user_id", "pool_id")
PAYMENT_ORDER = ("pay_created_at", "pay_id", "lb_created_at", "lb_id")
INVITATION_ORDER = ("lb_created_at", "pay_created_at", "pay_id", "lb_id")

IS_POOL_PAYMENT = "receiver_type <=> 'Pool'"
IS_FAILED = "status <=> 'failed'"
IS_VALID_POOL_PAYMENT = f"{IS_POOL_PAYMENT} AND NOT {IS_FAILED}"


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def prefix_columns(df: DataFrame, prefix: str, **overrides: str) -> DataFrame:
    """Prefix every column name, except those explicitly renamed in `overrides`."""
    return df.toDF(*(overrides.get(column, prefix + column) for column in df.columns))


def filter_cohort(
    users: DataFrame,
    payments: DataFrame,
    invitations: DataFrame,
    upper_bound: int | None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Filter each table to user ids strictly below `upper_bound`, or keep all rows if it is None."""
    if upper_bound is None:
        return users, payments, invitations
    if isinstance(upper_bound, bool) or not isinstance(upper_bound, Integral):
        raise TypeError(f"The cohort bound must be an integer, not {upper_bound!r}.")
    in_cohort = f"user_id < {upper_bound}"
    return (
        users.where(f"id < {upper_bound}"),
        payments.where(in_cohort),
        invitations.where(in_cohort),
    )


def select_user_ids(users: DataFrame) -> DataFrame:
    """Return the ids of known users as a single `user_id` column."""
    return users.selectExpr("id AS user_id")


def filter_pool_payments(payments: DataFrame) -> DataFrame:
    """Return non-failed pool payments with the `pay_` prefix. Rows with a null status are kept."""
    return prefix_columns(
        payments.where(IS_VALID_POOL_PAYMENT),
        "pay_",
        user_id="user_id",
        receiver_id="pool_id",
    )


def filter_dated_pool_payments(payments: DataFrame) -> DataFrame:
    """Return pool payments with a non-null pool id and timestamp."""
    return (
        filter_pool_payments(payments)
        .where("pool_id IS NOT NULL AND pay_created_at IS NOT NULL")
        .select(*MEMBERSHIP_KEYS, "pay_id", "pay_amount", "pay_created_at")
    )


def filter_valid_invitations(invitations: DataFrame) -> DataFrame:
    """Return invitations that have non-null user and pool ids, with the `lb_` prefix."""
    valid_invitations = invitations.where("user_id IS NOT NULL AND pool_id IS NOT NULL")
    return prefix_columns(
        valid_invitations, "lb_", user_id="user_id", pool_id="pool_id"
    )


def join_payments_to_invitations(
    payments: DataFrame, invitations: DataFrame
) -> DataFrame:
    """Return one row per pool payment and matching invitation, including those of unknown users."""
    return skew_join(
        filter_pool_payments(payments),
        filter_valid_invitations(invitations),
        MEMBERSHIP_KEYS,
    )


def join_activity(
    users: DataFrame, payments: DataFrame, invitations: DataFrame
) -> DataFrame:
    """Return one row per payment and matching invitation, with all columns of the three tables."""
    matched = join_payments_to_invitations(payments, invitations)
    accounts = prefix_columns(users, "user_")
    columns = dict.fromkeys([*MEMBERSHIP_KEYS, *accounts.columns, *matched.columns])
    activity = skew_join(matched, accounts, "user_id")
    return activity.select(*map(quoted, columns))


def payments_with_invitation_counts(
    users: DataFrame, payments: DataFrame, invitations: DataFrame
) -> DataFrame:
    """Return known users' pool payments with the matching invitation count, `n_invitations` (0 if none)."""
    invitation_counts = (
        filter_valid_invitations(invitations).groupBy(*MEMBERSHIP_KEYS).count()
    )
    user_payments = filter_pool_payments(payments).join(
        prefix_columns(users, "user_"), "user_id"
    )
    return (
        skew_join(user_payments, invitation_counts, MEMBERSHIP_KEYS, "left")
        .select("*", *aliased_columns(n_invitations="coalesce(count, 0)"))
        .drop("count")
    )


def filter_invited_payments(
    users: DataFrame, payments: DataFrame, invitations: DataFrame
) -> DataFrame:
    """Return the payments that appear in activity. Each represents `n_invitations` activity rows."""
    return payments_with_invitation_counts(users, payments, invitations).where(
        "n_invitations > 0"
    )


def filter_known_pools(df: DataFrame, pools: DataFrame) -> DataFrame:
    """Keep the rows whose `pool_id` exists in `pools`."""
    return skew_join(df, pools.selectExpr("id AS pool_id"), "pool_id", "semi")


def build_memberships(
    users: DataFrame, payments: DataFrame, invitations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the distinct user-pool pairs in activity: those with both an invitation and a payment.

    `extra_columns` may include `n_rows` (the pair's activity row count), `joined_at` (its earliest
    payment timestamp) and `lb_updated_at` (its latest invitation update).
    """
    grouped_payments = filter_pool_payments(payments).groupBy(*MEMBERSHIP_KEYS)
    grouped_invitations = filter_valid_invitations(invitations).groupBy(
        *MEMBERSHIP_KEYS
    )
    matched = grouped_payments.agg(
        *aliased_columns(n_paid="count(*)", joined_at="min(pay_created_at)")
    ).join(
        grouped_invitations.agg(
            *aliased_columns(n_invited="count(*)", lb_updated_at="max(lb_updated_at)")
        ),
        list(MEMBERSHIP_KEYS),
    )
    return (
        skew_join(matched, select_user_ids(users), "user_id", "semi")
        .select("*", *aliased_columns(n_rows="n_paid * n_invited"))
        .select(*MEMBERSHIP_KEYS, *extra_columns)
    )


def get_paid_invitations(
    users: DataFrame, payments: DataFrame, invitations: DataFrame
) -> DataFrame:
    """Return each invitation in activity, joined only to the user's first payment to that pool."""
    first_payments = first_per_group(
        filter_pool_payments(payments),
        MEMBERSHIP_KEYS,
        ascending_nulls_last("pay_created_at", "pay_id"),
    )
    paid_invitations = skew_join(
        filter_valid_invitations(invitations), first_payments, MEMBERSHIP_KEYS
    )
    return skew_join(paid_invitations, select_user_ids(users), "user_id", "semi")


def compute_activity_stats(
    users: DataFrame, payments: DataFrame, invitations: DataFrame
) -> DataFrame:
    """Return one row with the activity row, user and pool counts and the observation horizon."""
    return build_memberships(
        users, payments, invitations, "n_rows", "lb_updated_at"
    ).agg(
        *aliased_columns(
            n_rows="coalesce(sum(n_rows), 0)",
            n_users="count(DISTINCT user_id)",
            n_pools="count(DISTINCT pool_id)",
            horizon="max(lb_updated_at)",
        )
    )


def horizon(activity: DataFrame) -> Column:
    """Return the end of observation as a scalar subquery: max `lb_updated_at` in activity or a summary."""
    return activity.agg(F.max("lb_updated_at")).scalar()


def build_timeline(activity: DataFrame) -> DataFrame:
    """Rank each user's activity rows by payment time and by invitation time."""
    sort_orders = {
        "payment_rank": ascending_nulls_last(*PAYMENT_ORDER),
        "invitation_rank": ascending_nulls_last(*INVITATION_ORDER),
    }
    columns = ["pool_id", "pay_id", "lb_id", "pay_created_at", "lb_created_at"]
    ranked = with_skew_aware_row_numbers(
        activity.select("user_id", *columns), "user_id", sort_orders
    )
    return ranked.select("user_id", *sort_orders, *columns)
