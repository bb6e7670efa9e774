"""Label users as engaged or not based on their activity history.

The label column is called `churn`, and **1 means engaged**.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from poolpulse.functions.columns import aliased_columns, quoted
from poolpulse.functions.durations import MONTH
from poolpulse.operators.activity import (
    filter_valid_invitations,
    filter_pool_payments,
    prefix_columns,
)
from poolpulse.operators.features import LIFETIME_SPEND
from poolpulse.operators.sieve import possible_matches
from poolpulse.operators.skew import first_per_group, skew_join

# Maps each rule name to its violation condition and the column to report. Distinct invitation
# times always differ, so the invitation gap needs no rule.
VIOLATION_RULES = {
    "payment_gap": (
        "invited_from < invited_until AND payment_gap_micros <= 0",
        "dtime_pay",
    ),
    "span": ("n_rows > 1 AND span_micros <= 0", "max_tseries"),
}
HAS_VIOLATION = " OR ".join(
    f"({condition})" for condition, _ in VIOLATION_RULES.values()
)
IS_VALID = f"n_rows > 0 AND ({HAS_VIOLATION}) IS NOT TRUE"

_REPEAT_PAYMENTS = f"({LIFETIME_SPEND['num_trans']} - 2)"


class GapViolationError(ValueError):
    """Raised in strict mode when a user has a non-positive time gap."""


@dataclass(frozen=True)
class Thresholds:
    """Thresholds an engaged user must exceed: repeat payments per month and span in months."""

    min_frequency: float = 0.25
    min_span: float = 1.0

    def exceeded(self) -> str:
        """Build the SQL predicate, using integer arithmetic so that boundary values never pass."""
        frequency = Fraction(str(self.min_frequency))
        span = Fraction(str(self.min_span))
        exceeds_frequency = (
            f"{_REPEAT_PAYMENTS} * {MONTH * frequency.denominator}BD"
            f" > span_micros * {frequency.numerator}BD"
        )
        return f"coalesce(n_rows > 1 AND {exceeds_frequency} AND span_micros > {span * MONTH // 1}, false)"


def violations(
    histories: DataFrame, rules: tuple[str, ...] = tuple(VIOLATION_RULES)
) -> DataFrame:
    """Return one row per user and violated rule, with the invalid gap in months."""
    checks = ", ".join(
        f"'{rule}', {VIOLATION_RULES[rule][0]}, {VIOLATION_RULES[rule][1]}"
        for rule in rules
    )
    return (
        histories.selectExpr(
            "user_id",
            f"stack({len(rules)}, {checks}) AS (rule_name, is_broken, gap_months)",
        )
        .where("is_broken")
        .drop("is_broken")
    )


def require_no_violations(violations_df: DataFrame) -> None:
    """Enforce strict mode: raise `GapViolationError` for the first violation, if any."""
    for violation in violations_df.orderBy("user_id", "rule_name").take(1):
        raise GapViolationError(
            f"User {violation.user_id} breaks rule '{violation.rule_name}': "
            f"{violation.gap_months} months is not positive."
        )


def with_label(
    histories: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add `freq_churn` (payments after the first two, per month of span) and the `churn` label."""
    return histories.select(
        "*",
        *aliased_columns(
            freq_churn=f"IF(n_rows > 1, try_divide({_REPEAT_PAYMENTS}, max_tseries), 0D)",
            churn=f"INT({thresholds.exceeded()})",
        ),
    )


def label_valid_users(
    histories: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Label users with at least one featured row and no rule violations."""
    return with_label(histories.where(IS_VALID), thresholds)


def one_per_sign_in(labelled: DataFrame) -> DataFrame:
    """Deduplicate on last sign-in time, keeping the lowest user id. Null times form one group."""
    return first_per_group(labelled, ["date_out"], ["user_id"])


def sign_in_groups(labelled: DataFrame) -> DataFrame:
    """Map each user to the user that `one_per_sign_in` retains from their sign-in group."""
    sign_ins = labelled.selectExpr("user_id", "date_out AS last_sign_in_at")
    duplicate_groups = (
        sign_ins.groupBy("last_sign_in_at")
        .agg(*aliased_columns(n="count(*)", least_id="min(user_id)"))
        .where("n > 1")
    )
    return skew_join(sign_ins, duplicate_groups, "last_sign_in_at", "left").select(
        "user_id",
        "last_sign_in_at",
        *aliased_columns(
            group_size="coalesce(n, 1)",
            kept_user_id="coalesce(least_id, user_id)",
            is_kept="coalesce(least_id = user_id, true)",
        ),
    )


def with_source_columns(
    labelled: DataFrame,
    users: DataFrame,
    payments: DataFrame,
    invitations: DataFrame,
    pools: DataFrame,
) -> DataFrame:
    """Join the remaining source columns to each user's first featured row, using its four ids."""
    candidate_invitations = possible_matches(
        filter_valid_invitations(invitations), labelled.select("lb_id")
    )
    candidate_payments = possible_matches(
        filter_pool_payments(payments), labelled.select("pay_id")
    )
    sources = {
        "user_id": prefix_columns(users, "user_"),
        "lb_id": candidate_invitations.dropDuplicates(["lb_id"]),
        "pay_id": candidate_payments.dropDuplicates(["pay_id"]),
    }
    for join_key, source in sources.items():
        labelled = labelled.join(
            _select_new_columns(source, labelled, join_key), join_key
        )
    pool_attributes = _select_new_columns(
        prefix_columns(pools, "pool_"), labelled, "pool_id"
    )
    return skew_join(labelled, pool_attributes, "pool_id")


def _select_new_columns(
    source: DataFrame, target: DataFrame, join_key: str
) -> DataFrame:
    return source.select(
        join_key,
        *(quoted(name) for name in source.columns if name not in target.columns),
    )
