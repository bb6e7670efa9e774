"""Data quality checks on the source exports, and audits of attrition and inflation per stage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from poolpulse.functions.columns import first_match, aliased_columns
from poolpulse.functions.money import cast_to_total, total
from poolpulse.operators.activity import (
    IS_FAILED,
    MEMBERSHIP_KEYS,
    IS_POOL_PAYMENT,
    filter_valid_invitations,
    filter_dated_pool_payments,
    filter_pool_payments,
    select_user_ids,
)
from poolpulse.operators.labels import HAS_VIOLATION
from poolpulse.operators.skew import skew_join
from poolpulse.sources.tables import CATEGORIES, create_small_dataframe

# Reasons a payment is excluded from the featured table, in the order the stages apply them.
PAYMENT_ATTRITION_RULES = {
    "not_pool": f"NOT {IS_POOL_PAYMENT}",
    "failed": IS_FAILED,
    "unknown_user": "known_user IS NULL",
    "uninvited": "is_invited IS NULL",
    "unknown_pool": "known_pool IS NULL",
    "undated": "created_at IS NULL",
    "kept": "true",
}


def _with_reference_flags(
    df: DataFrame, users: DataFrame, pools: DataFrame
) -> DataFrame:
    accounts = users.select(
        *aliased_columns(user_id="id", known_user="true", signed_up_at="created_at")
    )
    df = skew_join(df, accounts, "user_id", "left")
    return skew_join(
        df,
        pools.select(*aliased_columns(pool_id="id", known_pool="true")),
        "pool_id",
        "left",
    )


def _build_check_report(
    table_name: str, group_counts: DataFrame, **failure_exprs: str
) -> DataFrame:
    """Return one row per check, summing the row `count` and failure count across all groups."""
    sum_exprs = {
        check: f"coalesce(sum({failure_expr}), 0)"
        for check, failure_expr in failure_exprs.items()
    }
    return (
        group_counts.agg(
            *aliased_columns(n_rows="coalesce(sum(count), 0)", **sum_exprs)
        )
        .unpivot(["n_rows"], list(failure_exprs), "check_name", "n_failing")
        .select(
            *aliased_columns(table_name=f"'{table_name}'"),
            "check_name",
            "n_rows",
            "n_failing",
        )
    )


def _group_count_if(condition: str) -> str:
    return f"IF({condition}, count, 0)"


def check_source_quality(
    users: DataFrame, payments: DataFrame, invitations: DataFrame, pools: DataFrame
) -> DataFrame:
    """Count duplicates, missing values and referential integrity errors in one pass per table."""
    invitation_counts = invitations.groupBy("id", *MEMBERSHIP_KEYS).count()
    payment_counts = payments.groupBy(
        "id",
        "user_id",
        "created_at",
        *aliased_columns(
            pool_id="receiver_id", to_pool=IS_POOL_PAYMENT, no_amount="amount IS NULL"
        ),
    ).count()
    reports = [
        _build_check_report(
            "platform_users",
            users.groupBy("last_sign_in_at").count(),
            no_sign_in=_group_count_if("last_sign_in_at IS NULL"),
            shared_sign_in=_group_count_if("last_sign_in_at IS NOT NULL AND count > 1"),
        ),
        _build_check_report(
            "pools",
            pools.groupBy("category").count(),
            unexpected_category=_group_count_if(
                f"(category IN {CATEGORIES}) IS NOT TRUE"
            ),
        ),
        _build_check_report(
            "invitations",
            _with_reference_flags(invitation_counts, users, pools),
            repeated_row="count - 1",
            missing_key=_group_count_if("user_id IS NULL OR pool_id IS NULL"),
            unknown_user=_group_count_if("user_id IS NOT NULL AND known_user IS NULL"),
            unknown_pool=_group_count_if("pool_id IS NOT NULL AND known_pool IS NULL"),
        ),
        _build_check_report(
            "payments",
            _with_reference_flags(payment_counts, users, pools),
            repeated_row="count - 1",
            unknown_user=_group_count_if("known_user IS NULL"),
            unknown_pool=_group_count_if("to_pool AND known_pool IS NULL"),
            no_amount=_group_count_if("no_amount"),
            undated=_group_count_if("created_at IS NULL"),
            before_sign_up=_group_count_if("created_at < signed_up_at"),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def payment_attrition(
    users: DataFrame, payments: DataFrame, invitations: DataFrame, pools: DataFrame
) -> DataFrame:
    """Aggregate rows, payers and amounts by attrition outcome. Every payment row is counted once."""
    invited_members = filter_valid_invitations(invitations).select(
        *MEMBERSHIP_KEYS, *aliased_columns(is_invited="true")
    )
    flagged_payments = _with_reference_flags(
        payments.withColumnRenamed("receiver_id", "pool_id"), users, pools
    )
    user_totals = (
        skew_join(flagged_payments, invited_members.distinct(), MEMBERSHIP_KEYS, "left")
        .groupBy(*aliased_columns(fate=first_match(PAYMENT_ATTRITION_RULES)), "user_id")
        .agg(*aliased_columns(n="count(*)", amount="sum(amount)"))
    )
    all_outcomes = create_small_dataframe(
        users.sparkSession, zip(PAYMENT_ATTRITION_RULES), "fate string"
    )
    return (
        user_totals.unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("fate")
        .agg(
            *aliased_columns(
                n_rows="coalesce(sum(n), 0)",
                n_users="count(user_id)",
                total_amount=total("amount"),
            )
        )
    )


def user_attrition(
    users: DataFrame, payments: DataFrame, histories: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Find the first stage that drops each user. `labelled` needs `pool_users` and `in_model`."""
    attrition_rules = {
        "no_pool_payment": "has_paid IS NULL",
        "never_invited": "n_rows IS NULL",
        "no_featured_row": "n_rows = 0",
        "violation": "offends",
        "shared_sign_in": "pool_users IS NULL",
        "alone": "pool_users = 0",
        "missing_feature": "NOT in_model",
        "modelled": "true",
    }
    payers = (
        filter_pool_payments(payments)
        .groupBy("user_id")
        .agg(*aliased_columns(has_paid="true"))
    )
    return (
        select_user_ids(users)
        .join(payers, "user_id", "left")
        .join(
            histories.select(
                "user_id", "n_rows", *aliased_columns(offends=HAS_VIOLATION)
            ),
            "user_id",
            "left",
        )
        .join(labelled.select("user_id", "pool_users", "in_model"), "user_id", "left")
        .select("user_id", *aliased_columns(fate=first_match(attrition_rules)))
    )


def spend_inflation(payments: DataFrame) -> DataFrame:
    """Return users whose payments are duplicated in activity, with their counted and actual spend.

    `payments` has one row per source payment row, with its `n_invitations`.
    """
    payment_counts = payments.groupBy("user_id", "pay_id", "pay_amount").agg(
        *aliased_columns(n="sum(n_invitations)")
    )
    return (
        payment_counts.groupBy("user_id")
        .agg(
            *aliased_columns(
                n_rows="sum(n)",
                n_payments="count(*)",
                counted_spent=total("pay_amount * n"),
                true_spent=total("pay_amount"),
            )
        )
        .where("n_rows > n_payments")
        .select(
            "*",
            *aliased_columns(excess_spent=cast_to_total("counted_spent - true_spent")),
        )
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find pool payments with different ids but the same payer, pool, timestamp and amount."""
    return (
        filter_dated_pool_payments(payments)
        .groupBy(*MEMBERSHIP_KEYS, "pay_created_at", "pay_amount")
        .agg(
            *aliased_columns(
                first_pay_id="min(pay_id)", n_payments="count(DISTINCT pay_id)"
            )
        )
        .where("n_payments > 1")
        .select(
            "*",
            *aliased_columns(
                excess_amount=cast_to_total("pay_amount * (n_payments - 1)")
            ),
        )
    )
